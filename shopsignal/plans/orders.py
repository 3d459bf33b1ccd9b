"""Order payment timeout detection, using two rules that can give different results.

The *pattern rule* matches each create event to the order's next payment, which must occur strictly
before the timeout. The *deadline rule* checks the order's paid flag at each deadline; see
:mod:`shopsignal.operators.deadlines`. They differ on payments at exactly the timeout, payments that
precede the create event, and repeated create events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed,
    floor_div,
    saturating_add,
    utc_day,
)
from shopsignal.operators.arrival import with_high_water_mark
from shopsignal.operators.deadlines import (
    evaluate_in_arrival_order,
    evaluate_in_event_order,
)
from shopsignal.operators.sequences import match_next_event
from shopsignal.operators.windows import SlidingWindows, explode_windows
from shopsignal.sources.catalog import ALLOWED_LATENESS, read_table

PAYMENT_TIMEOUT = 10 * SECONDS_PER_MINUTE

# Result messages for each rule, keyed by status. The format is fixed, including whitespace.
OUTCOME_MESSAGES = {"paid": "payed successfully", "timeout": "timeout"}
DEADLINE_MESSAGES = {"paid": " order payed successfully.", "timeout": " order timeout."}

RATE_WINDOWS = SlidingWindows(size=SECONDS_PER_HOUR, slide=5 * SECONDS_PER_MINUTE)
CANDIDATE_TIMEOUTS = (60, 120, 300, 600, 900, 1800, 3600)

ORDER = ("order_id",)


def is_create() -> Column:
    return F.col("event_type") == "create"


def is_pay() -> Column:
    return F.col("event_type") == "pay"


def filter_valid_order_events(events: DataFrame) -> DataFrame:
    """Drop events with a null order ID or event time."""
    return events.dropna(subset=["order_id", "event_time"])


def match_payments(
    events: DataFrame,
    timeout: int = PAYMENT_TIMEOUT,
    keys: Sequence[str] = ORDER,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply the pattern rule to get ``next_pay_time``, ``wait`` and ``status`` per create event."""
    matched = match_next_event(
        filter_valid_order_events(events), keys, is_create(), is_pay(), like
    )
    wait_times = matched.select(
        "seq",
        *keys,
        F.col("event_time").alias("create_time"),
        F.col("close_time").alias("next_pay_time"),
        elapsed("event_time", "close_time").alias("wait"),
    )
    return wait_times.withColumns(
        _result_columns(F.col("wait") < timeout, OUTCOME_MESSAGES)
    )


def match_payments_as_arrived(
    events: DataFrame,
    timeout: int = PAYMENT_TIMEOUT,
    lateness: int = ALLOWED_LATENESS["order"],
) -> DataFrame:
    """Apply the pattern rule after dropping events that arrived at or behind the watermark."""
    with_high_water = with_high_water_mark(
        filter_valid_order_events(events), "event_time"
    )
    is_on_time = F.col("high_water").isNull() | (
        elapsed("event_time", "high_water") < lateness
    )
    return match_payments(
        with_high_water.filter(is_on_time),
        timeout,
        like=filter_valid_order_events(events),
    )


def decide_deadlines(events: DataFrame, timeout: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Apply the deadline rule in event-time order."""
    valid_events = filter_valid_order_events(events)
    results = evaluate_in_event_order(
        valid_events, "order_id", is_create(), is_pay(), timeout
    )
    return format_deadline_outcomes(results)


def decide_deadlines_as_arrived(
    events: DataFrame,
    timeout: int = PAYMENT_TIMEOUT,
    lateness: int = ALLOWED_LATENESS["order"],
) -> DataFrame:
    """Apply the deadline rule in arrival order, with deadlines triggered by the watermark.

    A payment counts regardless of its event time, so the result depends on other orders' traffic.
    """
    valid_events = filter_valid_order_events(events)
    results = evaluate_in_arrival_order(
        valid_events, "order_id", is_create(), is_pay(), timeout, lateness
    )
    return format_deadline_outcomes(results)


def format_deadline_outcomes(results: DataFrame) -> DataFrame:
    """From ``(key, opened_at, closed)`` to ``(order_id, create_time, status, result_msg)``."""
    return results.withColumns(
        _result_columns(F.col("closed"), DEADLINE_MESSAGES)
    ).select(
        F.col("key").alias("order_id"),
        F.col("opened_at").alias("create_time"),
        "status",
        "result_msg",
    )


def compare_rules(events: DataFrame, timeout: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Return the orders and creation times for which the two rules disagree.

    A ``deadline_status`` of ``none`` means that no deadline was set.
    """
    join_keys = ["order_id", "create_time"]
    pattern_outcomes = (
        match_payments(events, timeout)
        .groupBy(*join_keys)
        .agg(F.min_by("status", "seq").alias("pattern_status"))
    )
    return (
        pattern_outcomes.join(decide_deadlines(events, timeout), join_keys, "left")
        .select(
            *pattern_outcomes.columns,
            F.ifnull("status", F.lit("none")).alias("deadline_status"),
        )
        .filter(F.col("pattern_status") != F.col("deadline_status"))
    )


def reconciliation_aggregates() -> list[Column]:
    """Return aggregates for the count and earliest time of an order's create and pay events."""
    return [
        F.count_if(is_create()).alias("creates"),
        F.count_if(is_pay()).alias("pays"),
        F.min(F.when(is_create(), F.col("event_time"))).alias("create_time"),
        F.min(F.when(is_pay(), F.col("event_time"))).alias("pay_time"),
    ]


def reconciliation_status(timeout: int = PAYMENT_TIMEOUT) -> Column:
    """Classify an order by comparing its ``pay_time`` with its ``create_time``."""
    wait_seconds = elapsed("create_time", "pay_time")
    return (
        F.when(F.col("create_time").isNull(), "pay_without_create")
        .when(F.col("pay_time").isNull(), "unpaid")
        .when(wait_seconds < 0, "paid_before_create")
        .when(wait_seconds < timeout, "paid")
        .otherwise("paid_late")
    )


def reconcile(events: DataFrame, timeout: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Return one reconciliation row per order, including payments both timeout rules ignore."""
    create_and_pay_events = filter_valid_order_events(events).filter(
        is_create() | is_pay()
    )
    totals = create_and_pay_events.groupBy("order_id").agg(*reconciliation_aggregates())
    return totals.withColumn("status", reconciliation_status(timeout))


def timeout_rates(
    outcomes: DataFrame, windows: SlidingWindows = RATE_WINDOWS
) -> DataFrame:
    """Compute the timeout rate and mean latency of on-time payments per creation-time window."""
    is_paid = F.col("status") == "paid"
    spans = (
        windows.spanned(outcomes, "create_time")
        .groupBy("first", "last")
        .agg(
            F.count("*").alias("creates"),
            F.count_if(~is_paid).alias("timeouts"),
            F.sum(F.when(is_paid, F.col("wait"))).alias("waited"),
        )
    )
    creates = F.sum("creates")
    timeouts = F.sum("timeouts")
    return (
        explode_windows(spans)
        .groupBy(windows.end_ms())
        .agg(
            creates.alias("creates"),
            timeouts.alias("timeouts"),
            (timeouts / creates).alias("timeout_rate"),
            F.try_divide(F.sum("waited"), creates - timeouts).alias("mean_pay_seconds"),
        )
    )


def timeouts_by_limit(
    outcomes: DataFrame, limits: Sequence[int] = CANDIDATE_TIMEOUTS
) -> DataFrame:
    """Compute timeout counts and rates for each candidate in ``limits``, per UTC creation day."""
    paid_counts = (
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.count_if(F.col("wait") < limit).alias("paid"),
        )
        for limit in limits
    )
    return (
        outcomes.groupBy(utc_day("create_time").alias("day"))
        .agg(F.count("*").alias("creates"), F.array(*paid_counts).alias("tallies"))
        .select("day", "creates", F.inline("tallies"))
        .select("day", "limit_seconds", "creates", "paid")
        .withColumn("timeouts", F.col("creates") - F.col("paid"))
        .withColumn("timeout_rate", F.col("timeouts") / F.col("creates"))
    )


def count_backlog(
    outcomes: DataFrame, timeout: int = PAYMENT_TIMEOUT, step: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Count the create events not yet paid or timed out at each multiple of ``step``."""
    open_until = F.least("next_pay_time", saturating_add("create_time", timeout))
    first_step = floor_div(saturating_add("create_time", -1), step) + 1
    last_step = floor_div(saturating_add(open_until, -1), step)
    return (
        outcomes.filter(first_step <= last_step)
        .withColumn(
            "at_time",
            F.explode(F.sequence(first_step * step, last_step * step, F.lit(step))),
        )
        .groupBy("at_time")
        .agg(
            F.count("*").alias("open_creates"),
            F.count_distinct("order_id").alias("open_orders"),
            (F.col("at_time") - F.min("create_time")).alias("oldest_wait_seconds"),
        )
    )


def wait_percentiles(
    outcomes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate payment latency percentiles per UTC creation day, with at most 0.01% rank error."""
    estimates = F.percentile_approx(
        "wait", [percent / 100 for percent in percentiles], 10_000
    )
    return (
        outcomes.dropna(subset="wait")
        .groupBy(utc_day("create_time").alias("day"))
        .agg(
            F.count("*").alias("waits"),
            *(
                estimates[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def _result_columns(is_paid: Column, messages: Mapping[str, str]) -> dict[str, Column]:
    return {
        "status": F.when(is_paid, "paid").otherwise("timeout"),
        "result_msg": F.when(is_paid, messages["paid"]).otherwise(messages["timeout"]),
    }


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_payments(read_table(spark, data_dir, "order_events"))


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each create event, marked paid if the next payment follows in under ten minutes."""
    return _load_outcomes(spark, data_dir).drop("wait")


def orders_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the create events that were paid before the timeout."""
    return order_outcomes(spark, data_dir).filter(F.col("status") == "paid")


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the create events that were paid late or never paid."""
    return order_outcomes(spark, data_dir).filter(F.col("status") == "timeout")


def order_outcomes_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate streaming outcomes, where dropping late events can make a paid order time out."""
    outcomes = match_payments_as_arrived(read_table(spark, data_dir, "order_events"))
    return outcomes.select("seq", "order_id", "create_time", "status")


def order_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status at its ten-minute deadline."""
    return decide_deadlines(read_table(spark, data_dir, "order_events"))


def order_deadlines_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate streaming outcomes, counting any payment that arrives before the deadline fires."""
    outcomes = decide_deadlines_as_arrived(read_table(spark, data_dir, "order_events"))
    return outcomes.drop("result_msg")


def order_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the create events on which the pattern rule and the deadline rule disagree."""
    return compare_rules(read_table(spark, data_dir, "order_events"))


def order_pay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's first create event with its first payment."""
    return reconcile(read_table(spark, data_dir, "order_events"))


def order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timeout rate and mean payment latency over one-hour sliding windows."""
    return timeout_rates(_load_outcomes(spark, data_dir))


def order_timeout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the create events that would time out each day under each candidate timeout."""
    return timeouts_by_limit(_load_outcomes(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at one-minute intervals."""
    return count_backlog(_load_outcomes(spark, data_dir))


def approx_payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 payment latency."""
    return wait_percentiles(_load_outcomes(spark, data_dir))
