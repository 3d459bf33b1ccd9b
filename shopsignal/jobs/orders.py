"""Streaming jobs for order timeouts, payment reconciliation and current order status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import saturating_add
from shopsignal.plans.orders import (
    PAYMENT_TIMEOUT,
    format_deadline_outcomes,
    filter_valid_order_events,
    is_create,
    is_pay,
    reconciliation_status,
    reconciliation_aggregates,
    match_payments,
)
from shopsignal.session import cached, new_scratch_path
from shopsignal.sources.catalog import ALLOWED_LATENESS, ORDER_EVENT_SCHEMA, table_path
from shopsignal.sources.feeds import parse_orders
from shopsignal.sources.lines import LineFormat
from shopsignal.streaming.deadlines import DEADLINE_STATE_SCHEMA, evaluate_due_deadlines
from shopsignal.streaming.event_time import BACKFILL
from shopsignal.streaming.holding import DueInterval, BufferPolicy
from shopsignal.streaming.job import Schedule, StreamJob

ORDER_RESULT_SCHEMA = (
    "order_id bigint, create_time bigint, status string, result_msg string"
)
PAYMENT_MATCH_SCHEMA = (
    "order_id bigint, creates bigint, pays bigint, create_time bigint, pay_time bigint, "
    "wait_seconds bigint, status string"
)
ORDER_STATUS_SCHEMA = (
    "order_id bigint, create_time bigint, pay_time bigint, last_event_type string, "
    "last_event_time bigint, paid_in_time boolean, last_is_live boolean, last_seq bigint"
)


def run_order_outcomes(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    timeout: int = PAYMENT_TIMEOUT,
    lateness: int = ALLOWED_LATENESS["order"],
    publish_every: int = 1,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Route create events from a table of typed order events to ``paid`` or ``timeout``.

    Each outcome is due at the payment time or when the timeout expires, whichever comes first.
    """
    job = StreamJob(spark, output, schedule, timeout=timeout)
    outputs = {
        status: job.table(status, ORDER_RESULT_SCHEMA) for status in ("paid", "timeout")
    }

    def route_outcomes(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        is_due = due.holds(
            F.least("next_pay_time", saturating_add("create_time", timeout))
        )
        with cached(match_payments(buffered, timeout).filter(is_due)) as outcomes:
            for status, table in outputs.items():
                table.append(outcomes.filter(F.col("status") == status), batch_id)

    policy = BufferPolicy(
        route_outcomes, timeout, lateness, publish_every, keep=is_create() | is_pay()
    )
    job.apply(
        "outcomes",
        filter_valid_order_events(job.read_table(source, ORDER_EVENT_SCHEMA)),
        "event_time",
        policy,
    )
    return job.start()


def run_order_deadlines(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    timeout: int = PAYMENT_TIMEOUT,
    lateness: int = ALLOWED_LATENESS["order"],
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write each order's payment outcome to ``verdicts`` when its deadline is reached.

    Late create events still produce an outcome, and late payments count until it is emitted.
    """
    job = StreamJob(spark, output, schedule, timeout=timeout)
    outcomes_table = job.table("verdicts", ORDER_RESULT_SCHEMA)
    state_table = job.table("watches", DEADLINE_STATE_SCHEMA, keys=["key"])

    def process_deadlines(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        def write_outcomes(outcomes: DataFrame) -> None:
            outcomes_table.append(format_deadline_outcomes(outcomes), batch_id)

        events = buffered.withColumns({"key": F.col("order_id"), "opens": is_create()})
        evaluate_due_deadlines(
            events, due, batch_id, state_table, timeout, write_outcomes
        )

    policy = BufferPolicy(
        process_deadlines,
        timeout,
        lateness,
        keep=is_create() | is_pay(),
        keep_late=True,
    )
    parsed = parse_orders(job.read_lines(source, source_format))
    job.apply_to_lines("verdicts", parsed, lambda df: df.drop("ts"), policy)
    return job.start()


def run_pay_match(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    timeout: int = PAYMENT_TIMEOUT,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Reconcile each order's first create event and first payment into one row in ``matches``.

    Every event upserts its order's row on arrival, regardless of lateness, so the two may arrive in
    either order. ``unpaid`` means that no payment has been received yet.
    """
    job = StreamJob(spark, output, schedule, timeout=timeout)
    matches = job.table("matches", PAYMENT_MATCH_SCHEMA, keys=["order_id"])

    def upsert_matches(events: DataFrame, batch_id: int) -> None:
        orders = events.groupBy("order_id").agg(*reconciliation_aggregates())
        totals = (
            orders.unionByName(matches.read(matching=events).select(*orders.columns))
            .groupBy("order_id")
            .agg(
                *(F.sum(name).alias(name) for name in ("creates", "pays")),
                *(F.min(name).alias(name) for name in ("create_time", "pay_time")),
            )
        )
        wait_seconds = F.try_subtract("pay_time", "create_time")
        matched = totals.withColumns(
            {"wait_seconds": wait_seconds, "status": reconciliation_status(timeout)}
        )
        matches.upsert(matched, batch_id)

    events = _read_orders(job, source, source_format).filter(is_create() | is_pay())
    job.each_batch("matches", events, upsert_matches)
    return job.start()


def run_order_status(
    spark: SparkSession,
    history: str,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    timeout: int = PAYMENT_TIMEOUT,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Upsert each order's state into ``status``, bootstrapped from the typed events in ``history``.

    Late events are never dropped. An order's last event is the latest by event time; ties prefer
    the live feed, then the later arrival. ``last_is_live`` and ``last_seq`` store the tie-breakers.
    """
    job = StreamJob(spark, output, schedule, timeout=timeout)
    table = job.table("status", ORDER_STATUS_SCHEMA, keys=["order_id"])
    if not table.batches():
        history_df = spark.read.schema(ORDER_EVENT_SCHEMA).parquet(history).dropna()
        table.upsert(
            _merge_statuses(_events_to_statuses(history_df, is_live=False), timeout),
            batch=0,
        )

    def upsert_statuses(updates: DataFrame, batch_id: int) -> None:
        existing = table.read(matching=updates).select(*updates.columns)
        table.upsert(
            _merge_statuses(updates.unionByName(existing), timeout), batch_id + 1
        )

    events = _read_orders(job, source, source_format)
    job.each_batch("status", _events_to_statuses(events, is_live=True), upsert_statuses)
    return job.start()


def _events_to_statuses(events: DataFrame, is_live: bool) -> DataFrame:
    """Map each event to a partial order status based on that event alone."""
    return events.select(
        "order_id",
        F.when(is_create(), F.col("event_time")).alias("create_time"),
        F.when(is_pay(), F.col("event_time")).alias("pay_time"),
        F.col("event_type").alias("last_event_type"),
        F.col("event_time").alias("last_event_time"),
        F.lit(is_live).alias("last_is_live"),
        F.col("seq").alias("last_seq"),
    )


def _merge_statuses(statuses: DataFrame, timeout: int) -> DataFrame:
    last_event = F.max(
        F.struct("last_event_time", "last_is_live", "last_seq", "last_event_type")
    )
    return (
        statuses.groupBy("order_id")
        .agg(
            *(F.min(name).alias(name) for name in ("create_time", "pay_time")),
            last_event.alias("last"),
        )
        .select("order_id", "create_time", "pay_time", "last.*")
        .withColumn("paid_in_time", reconciliation_status(timeout) == "paid")
    )


def _read_orders(job: StreamJob, source: str, source_format: LineFormat) -> DataFrame:
    parsed = parse_orders(job.read_lines(source, source_format))
    job.append("quarantine", parsed.rejected)
    return parsed.accepted


def order_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events and return the union of paid and timed-out outcomes."""
    source = table_path(data_dir, "order_events")
    output = new_scratch_path(spark, "outcomes")
    job = run_order_outcomes(spark, source, output, **BACKFILL)
    return job.read("paid").unionByName(job.read("timeout"))


def order_deadlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines and return the payment outcome at each ten-minute deadline."""
    source = table_path(data_dir, "order_lines")
    output = new_scratch_path(spark, "deadlines")
    job = run_order_deadlines(spark, source, output, source_format="table", **BACKFILL)
    return job.read("verdicts")


def order_pay_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines and return each order's create event matched with its payment."""
    source = table_path(data_dir, "order_lines")
    output = new_scratch_path(spark, "matches")
    job = run_pay_match(spark, source, output, source_format="table")
    return job.read("matches")


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streamed order lines with historical events and return each order's status."""
    history = table_path(data_dir, "order_events")
    source = table_path(data_dir, "order_lines")
    output = new_scratch_path(spark, "status")
    job = run_order_status(spark, history, source, output, source_format="table")
    return job.read("status").drop("last_is_live", "last_seq")
