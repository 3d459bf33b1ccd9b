"""Streaming order deadline verdicts and login burst alerts, corrected as late records arrive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import elapsed, saturating_add
from shopsignal.operators.arrival import with_high_water_mark
from shopsignal.plans.logins import BURST_SPAN, get_login_attempts, detect_bursts
from shopsignal.plans.orders import PAYMENT_TIMEOUT, decide_deadlines
from shopsignal.session import cached, new_scratch_path
from shopsignal.sources.catalog import ALLOWED_LATENESS, table_path
from shopsignal.sources.feeds import parse_feed
from shopsignal.sources.lines import LineFormat
from shopsignal.sources.outputs import with_keys_of
from shopsignal.streaming.event_time import UNBOUNDED_LATENESS
from shopsignal.streaming.holding import DueInterval, BufferPolicy
from shopsignal.streaming.job import Schedule, StreamJob

RECORD = "seq bigint, subject_id bigint, event_type string, event_time bigint"
RESULT_KEY = ["subject_id", "start_time"]
RESULTS = (
    "detector string, subject_id bigint, start_time bigint, on_time_msg string, final_msg string, "
    "change_kind string"
)


@dataclass(frozen=True)
class Detector:
    """A detector whose timers fire after ``delay`` seconds.

    ``decide`` returns ``(subject, start time, firing time, message)`` rows.
    """

    name: str
    feed: str
    subject: str
    delay: int
    decide: Callable[[DataFrame], DataFrame]


def _detect_order_verdicts(orders: DataFrame) -> DataFrame:
    deadline = saturating_add("create_time", PAYMENT_TIMEOUT)
    return decide_deadlines(orders).select(
        "order_id", "create_time", deadline, "result_msg"
    )


def _detect_login_bursts(logins: DataFrame) -> DataFrame:
    bursts = detect_bursts(get_login_attempts(logins))
    return bursts.select("user_id", "first_fail_time", "fired_at", "warning_msg")


DEADLINE = Detector(
    "deadline", "order", "order_id", PAYMENT_TIMEOUT, _detect_order_verdicts
)
BURST = Detector("burst", "login", "user_id", BURST_SPAN, _detect_login_bursts)


def run_corrections(
    spark: SparkSession,
    order_source: str,
    login_source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    order_lateness: int = ALLOWED_LATENESS["order"],
    login_lateness: int = ALLOWED_LATENESS["login"],
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Maintain each verdict and alert, computed both with and without late records.

    A row is upserted into ``deadline`` or ``burst`` when its timer fires, and again when a late
    record changes it. A null ``change_kind`` is a tombstone. Records that trail an earlier arrival
    by more than the allowed lateness are written to ``late_order`` and ``late_login``.

    A run that reads all of its input in one micro-batch fires all its timers together.
    """
    lateness_options = {
        "order_lateness": order_lateness,
        "login_lateness": login_lateness,
    }
    job = StreamJob(spark, output, schedule, **lateness_options)
    _start_detector_stream(
        job, DEADLINE, job.read_lines(order_source, source_format), order_lateness
    )
    _start_detector_stream(
        job, BURST, job.read_lines(login_source, source_format), login_lateness
    )
    return job.start()


def _start_detector_stream(
    job: StreamJob, detector: Detector, lines: DataFrame, lateness: int
) -> None:
    parsed = parse_feed(lines, detector.feed)
    job.append(f"quarantine_{detector.feed}", parsed.rejected)
    events = parsed.accepted.withColumns(
        {"subject_id": F.col(detector.subject), "clock": F.col("event_time")}
    )
    history = job.table(f"{detector.feed}_records", f"{RECORD}, is_late boolean")
    late_table = job.table(f"late_{detector.feed}", f"feed string, {RECORD}")
    results = job.table(detector.name, RESULTS, keys=RESULT_KEY)

    def recompute_results(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        """Recompute the results for subjects with new records or a firing timer."""
        affected = buffered.filter(
            due.holds("clock") | due.holds(saturating_add("clock", detector.delay))
        )
        with (
            cached(affected.select("subject_id").distinct()) as subjects,
            cached(
                with_keys_of(history.read(), subjects, ["subject_id"], unique=True)
            ) as records,
        ):
            existing = results.read()
            if results.batches():
                existing = with_keys_of(existing, subjects, ["subject_id"], unique=True)
            results.upsert(
                _find_changed_results(detector, records, existing, due), batch_id
            )

    # Recomputing reads the history, so single-batch runs defer it to the end of the input.
    is_single_batch = job.schedule.until == "end" and not job.schedule.files_per_batch
    policy = BufferPolicy(
        recompute_results,
        detector.delay,
        UNBOUNDED_LATENESS if is_single_batch else lateness,
        keep_late=True,
    )
    buffer = job.holding(
        detector.name, events.select("subject_id", "clock"), policy, late=None
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        job.require_arrival_order(detector.name, batch, batch_id)
        max_event_time = F.greatest("high_water", F.lit(buffer.newest).cast("long"))
        is_late = (elapsed("event_time", max_event_time) > lateness).eqNullSafe(True)
        flagged = with_high_water_mark(batch, "event_time").withColumn(
            "is_late", is_late
        )
        # Cluster late records together so that reading them back can skip other Parquet pages.
        history.append(flagged.sortWithinPartitions("is_late", "subject_id"), batch_id)
        stored = history.read_batches([batch_id])
        late_table.append(
            stored.filter("is_late").withColumn("feed", F.lit(detector.feed)), batch_id
        )
        buffer.take(batch.select("subject_id", "clock"), batch_id)

    job.each_batch(detector.name, events, process_batch)


def _find_changed_results(
    detector: Detector, records: DataFrame, existing: DataFrame, due: DueInterval
) -> DataFrame:
    """Return the results whose timers have fired and that differ from the ``existing`` results."""

    def run_detector(df: DataFrame, message_col: str) -> DataFrame:
        detections = detector.decide(
            df.withColumnRenamed("subject_id", detector.subject)
        )
        renamed = detections.toDF(*RESULT_KEY, "fired_at", message_col)
        return renamed.filter(F.col("fired_at") <= due.stop - 1).drop("fired_at")

    on_time_msg = F.col("on_time_msg")
    final_msg = F.col("final_msg")
    change_kind = (
        F.when(on_time_msg.isNull(), F.when(final_msg.isNotNull(), "added"))
        .when(final_msg.isNull(), "withdrawn")
        .when(on_time_msg != final_msg, "changed")
        .otherwise("unchanged")
    )
    previous_messages = existing.select(
        *RESULT_KEY, F.struct(on_time_msg, final_msg).alias("was")
    )
    return (
        run_detector(records.filter(~F.col("is_late")), "on_time_msg")
        .join(run_detector(records, "final_msg"), RESULT_KEY, "full")
        .join(previous_messages, RESULT_KEY, "full")
        .filter(~F.col("was").eqNullSafe(F.struct(on_time_msg, final_msg)))
        .withColumns({"detector": F.lit(detector.name), "change_kind": change_kind})
    )


def late_event_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order verdicts and login burst alerts, computed with and without late records."""
    sources = table_path(data_dir, "order_lines"), table_path(data_dir, "login_lines")
    output = new_scratch_path(spark, "corrections")
    job = run_corrections(spark, *sources, output, source_format="table")
    return job.read("deadline").union(job.read("burst")).dropna(subset="change_kind")
