"""Streaming jobs on the web access log: sessionization and URL inactivity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    MIN_EPOCH_SECONDS,
    SECONDS_PER_MINUTE,
    elapsed,
    saturating_add,
    to_seconds,
)
from shopsignal.operators.sequences import label_runs, trailing_totals
from shopsignal.operators.timeline import Timeline, nearest_non_null
from shopsignal.plans.navigation import VISIT_GAP
from shopsignal.plans.urls import hits
from shopsignal.session import cached, new_scratch_path
from shopsignal.sources.catalog import ACCESS_EVENT_SCHEMA, ALLOWED_LATENESS, table_path
from shopsignal.streaming.event_time import (
    BACKFILL,
    UNBOUNDED_LATENESS,
    MAX_CLOCK_SECONDS,
)
from shopsignal.streaming.holding import DueInterval, BufferPolicy
from shopsignal.streaming.job import Schedule, StreamJob

SESSION_SCHEMA = "ip string, start_ms bigint, end_ms bigint, hits bigint, entry_url string, exit_url string"
SILENCE_ALERT_SCHEMA = (
    "url string, last_hit_ms bigint, alert_ms bigint, recent_hits bigint"
)


def run_visits(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap: int = VISIT_GAP,
    lateness: int = ALLOWED_LATENESS["access"],
    earliest: int = 0,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Sessionize parsed requests by IP address, writing each session to ``visits`` when it closes.

    A session closes after more than ``gap`` seconds of inactivity. The watermark starts at
    ``earliest`` (epoch seconds), so sessions that end before then are always treated as late.
    """
    job = StreamJob(spark, output, schedule, gap=gap, earliest=earliest)
    requests = hits(job.read_table(source, ACCESS_EVENT_SCHEMA)).dropna(subset="ip")
    limit = F.lit(MAX_CLOCK_SECONDS * 1000)
    relative_ms = F.greatest(
        F.least(saturating_add("event_time_ms", -earliest * 1000), limit), -limit
    )
    watermarked = job.with_watermark(
        requests, F.timestamp_millis(relative_ms), lateness
    )
    request = F.struct("event_time_ms", "seq", "url")
    # Out-of-range timestamps all clamp to the limit, so group them by raw time and merge later.
    out_of_range_ms = F.when(F.abs(relative_ms) == limit, F.col("event_time_ms")).alias(
        "beyond"
    )
    sessions = watermarked.groupBy(
        "ip", out_of_range_ms, F.session_window("clock", f"{gap} seconds")
    ).agg(
        F.min("event_time_ms").alias("start_ms"),
        F.max("event_time_ms").alias("end_ms"),
        F.count("url").alias("hits"),
        F.min(request)["url"].alias("entry_url"),
        F.max(request)["url"].alias("exit_url"),
    )
    visits = job.table("visits", SESSION_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        all_in_range = batch.dropna(subset="beyond").isEmpty()
        visits.append(
            batch if all_in_range else _merge_partial_sessions(batch, gap), batch_id
        )

    job.each_batch(
        "visits", sessions.filter(F.col("hits") > 0).drop("session_window"), write_batch
    )
    return job.start()


def _merge_partial_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    timeline = Timeline.of(sessions, ["ip"], ["start_ms"]).before(
        paused_at=nearest_non_null("end_ms")
    )
    runs = label_runs(
        timeline, elapsed("paused_at", "start_ms") <= gap * 1000, F.col("start_ms")
    )
    return runs.groupBy("ip", F.col("run").alias("start_ms")).agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("hits").alias("hits"),
        F.min_by("entry_url", "end_ms").alias("entry_url"),
        F.max_by("exit_url", "end_ms").alias("exit_url"),
    )


def run_url_silence(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quiet: int = 10 * SECONDS_PER_MINUTE,
    min_hits: int = 5,
    lateness: int = ALLOWED_LATENESS["access"],
    publish_every: int = 1,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Read parsed requests and write to ``alerts`` when an active URL is idle for ``quiet`` seconds.

    A URL is active if it had at least ``min_hits`` hits in the ``quiet`` seconds up to its last
    hit. Event time only advances with other traffic, so the end of the input alone raises no alerts.
    """
    job = StreamJob(spark, output, schedule, quiet=quiet)
    alerts = job.table("alerts", SILENCE_ALERT_SCHEMA)
    keys = ["url"]
    time_col = "event_time_ms"
    timeout_ms = quiet * 1000

    def write_alerts(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        hit_counts = buffered.groupBy(*keys, time_col).agg(
            F.sum("copies").alias("copies")
        )
        is_due = due.holds(to_seconds("alert_ms"))
        if due.is_last:
            is_due &= F.col("alert_ms") < buffered.agg(F.max(time_col)).first()[0]
        with_next_hit = (
            Timeline.of(hit_counts, keys, [time_col])
            .after(next_hit=nearest_non_null(time_col))
            .rows
        )
        is_idle = F.isnull("next_hit") | (F.col("next_hit") > F.col("alert_ms"))
        gaps = with_next_hit.withColumn(
            "alert_ms", saturating_add(time_col, timeout_ms)
        ).filter(is_idle & is_due)
        with cached(gaps):
            with_totals = trailing_totals(
                gaps, hit_counts, keys, time_col, timeout_ms, weight="copies"
            )
            new_alerts = with_totals.filter(F.col("recent") >= min_hits)
            column_renames = {time_col: "last_hit_ms", "recent": "recent_hits"}
            alerts.append(new_alerts.withColumnsRenamed(column_renames), batch_id)

    def aggregate_hits(requests: DataFrame) -> DataFrame:
        return requests.groupBy(*keys, time_col, "clock").agg(
            F.count("*").alias("copies")
        )

    requests = hits(job.read_table(source, ACCESS_EVENT_SCHEMA)).select(
        "seq", "url", time_col
    )
    policy = BufferPolicy(
        write_alerts,
        2 * quiet,
        lateness,
        publish_every,
        keep_late=True,
        condense=aggregate_hits,
    )
    job.apply("alerts", requests, to_seconds(time_col), policy)
    return job.start()


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the web requests and return the sessions for each client IP address."""
    source = table_path(data_dir, "access_events")
    output = new_scratch_path(spark, "visits")
    return run_visits(
        spark, source, output, lateness=UNBOUNDED_LATENESS, earliest=MIN_EPOCH_SECONDS
    ).read("visits")


def stream_url_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the web requests and return alerts for active URLs that went idle for ten minutes."""
    source = table_path(data_dir, "access_events")
    output = new_scratch_path(spark, "silence")
    return run_url_silence(spark, source, output, **BACKFILL).read("alerts")
