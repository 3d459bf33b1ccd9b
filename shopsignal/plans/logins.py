"""Three failed-login detectors, and queries for investigating their alerts.

The detectors intentionally give different results. *Consecutive failures* use arrival order,
*pairs* use event-time order, and *bursts* count the failures accumulated when a timer fires. For
all three, any attempt whose type is not exactly ``fail`` resets the user's failure sequence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed,
    utc_day,
)
from shopsignal.operators.graphs import connected_components
from shopsignal.operators.joins import skew_join, remap_values
from shopsignal.operators.ranking import most_frequent
from shopsignal.operators.sequences import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    label_runs,
    leading_totals,
    timed_bursts,
    with_previous,
)
from shopsignal.operators.timeline import Timeline, running_max, nearest_non_null, total
from shopsignal.operators.windows import SlidingWindows
from shopsignal.plans.shoppers import has_behavior
from shopsignal.plans.urls import hits
from shopsignal.session import materialize
from shopsignal.sources.catalog import read_table

# Time thresholds in seconds, and the minimum number of failures in a burst.
CONSECUTIVE_GAP = 2
PAIR_WITHIN = 10
BURST_SPAN = 2
BURST_MIN_COUNT = 2

# Alert message templates. Their format must not change.
CONSECUTIVE_WARNING = "在{gap}秒内连续两次登录失败。"
PAIR_WARNING = "最近2次登陆连续2次登陆失败"
BURST_WARNING = "在{span}秒之内连续登录失败%s次。"

SPRAYING_WINDOWS = SlidingWindows(
    size=10 * SECONDS_PER_MINUTE, slide=5 * SECONDS_PER_MINUTE
)

USER = ("user_id",)


def get_login_attempts(logins: DataFrame) -> DataFrame:
    """Drop logins with a null user or event time and add a ``failed`` flag."""
    valid_logins = logins.dropna(subset=["user_id", "event_time"])
    return valid_logins.withColumn("failed", F.col("event_type").eqNullSafe("fail"))


def detect_consecutive(tried: DataFrame, gap: int = CONSECUTIVE_GAP) -> DataFrame:
    """Detect consecutive failures in arrival order with an event-time delta under ``gap`` seconds.

    The delta is signed, so a second failure with an earlier event time always matches.
    """
    return _find_repeated_failures(
        tried, USER, ARRIVAL_ORDER, gap, CONSECUTIVE_WARNING.format(gap=gap)
    )


def detect_pairs(
    tried: DataFrame, within: int = PAIR_WITHIN, keys: Sequence[str] = USER
) -> DataFrame:
    """Detect consecutive failures in event-time order that are under ``within`` seconds apart."""
    return _find_repeated_failures(tried, keys, EVENT_ORDER, within, PAIR_WARNING)


def detect_bursts(
    tried: DataFrame,
    span: int = BURST_SPAN,
    min_count: int = BURST_MIN_COUNT,
    keys: Sequence[str] = USER,
) -> DataFrame:
    """Detect bursts where at least ``min_count`` failures have accumulated when a timer fires.

    Each failure sets a timer that fires ``span`` seconds later.
    """
    bursts = timed_bursts(tried, keys, F.col("failed"), span).filter(
        F.col("size") >= min_count
    )
    return bursts.select(
        *keys,
        "fired_at",
        F.col("first_time").alias("first_fail_time"),
        F.col("last_time").alias("last_fail_time"),
        F.col("size").alias("fail_count"),
        F.format_string(BURST_WARNING.format(span=span), "size").alias("warning_msg"),
    )


def compare_detectors(tried: DataFrame) -> DataFrame:
    """For each alerted user, count the alerts per detector and the detectors that fired."""
    alerts = {
        "arrival_alerts": detect_consecutive(tried),
        "pair_alerts": detect_pairs(tried),
        "burst_alerts": detect_bursts(tried),
    }
    arrival, pair, burst = (
        df.select("user_id", F.lit(name).alias("detector"))
        for name, df in alerts.items()
    )
    counts = (
        arrival.union(pair)
        .union(burst)
        .groupBy("user_id")
        .agg(*(F.count_if(F.col("detector") == name).alias(name) for name in alerts))
    )
    return counts.withColumn(
        "detectors", sum((F.col(name) > 0).cast("int") for name in alerts)
    )


def group_incidents(tried: DataFrame, within: int = PAIR_WITHIN) -> DataFrame:
    """Merge overlapping failure pairs into one row per incident.

    Each row includes the user's next attempt, regardless of how much later it occurred.
    """
    timeline = (
        Timeline.of(tried, USER, EVENT_ORDER)
        .for_many_scans()
        .after(next=nearest_non_null(F.struct("event_type", "event_time")))
        .before(previous=nearest_non_null(F.struct("failed", "event_time")))
    )
    return (
        label_runs(timeline, _is_repeated_failure(within), F.col("seq"))
        .filter("failed")
        .groupBy(F.col("run").alias("first_seq"), "user_id")
        .agg(
            F.min("event_time").alias("first_fail_time"),
            F.max("event_time").alias("last_fail_time"),
            F.count("*").alias("failures"),
            F.count_distinct("ip").alias("distinct_ips"),
            F.max_by("next.event_type", F.struct(*EVENT_ORDER)).alias(
                "next_event_type"
            ),
            F.max_by("next.event_time", F.struct(*EVENT_ORDER)).alias(
                "next_event_time"
            ),
        )
        .filter(F.col("failures") >= 2)
    )


def detect_password_spraying(
    tried: DataFrame, windows: SlidingWindows = SPRAYING_WINDOWS, min_users: int = 5
) -> DataFrame:
    """Return each IP address and window with failed logins for at least ``min_users`` accounts."""
    valid_attempts = tried.dropna(subset="ip").filter(
        F.col("event_type").isin("fail", "success")
    )
    return (
        windows.assign(valid_attempts, "event_time")
        .groupBy("ip", "window", "user_id")
        .agg(
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("successes"),
        )
        .groupBy("ip", windows.end_ms())
        .agg(
            F.count_if(F.col("failures") > 0).alias("failed_users"),
            F.sum("failures").alias("failures"),
            F.sum("successes").alias("successes"),
        )
        .filter(F.col("failed_users") >= min_users)
    )


def detect_account_takeovers(
    tried: DataFrame, min_failures: int = 3, within: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Detect successful logins that directly follow ``min_failures`` consecutive failures.

    The earliest of those failures must be less than ``within`` seconds before the success.
    """
    timeline = Timeline.of(tried, USER, EVENT_ORDER).before(
        place=total(F.lit(1)),
        interruptions=total((~F.col("failed")).cast("int")),
        last_failure=running_max(F.when(F.col("failed"), F.col("event_time"))),
    )
    candidates = timeline.rows.filter(
        F.col("failed") | (elapsed("last_failure", "event_time") < within)
    )
    # Group each failure with the attempt min_failures rows later, unless a non-failure intervenes.
    target_position = F.when(F.col("failed"), F.col("place") + min_failures).otherwise(
        F.col("place")
    )
    success = F.when(
        F.col("event_type") == "success", F.struct("seq", "ip", "event_time")
    )
    return (
        candidates.groupBy("user_id", "interruptions", target_position)
        .agg(
            F.max(success).alias("success"),
            F.max(F.when(F.col("failed"), F.col("event_time"))).alias("since"),
        )
        .filter(elapsed("since", "success.event_time") < within)
        .select("success.seq", "user_id", "success.ip", "success.event_time")
    )


def with_purchases_after(
    logins: DataFrame, events: DataFrame, span: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Add the user's ``buys`` and ``first_buy_time`` for the ``span`` seconds from each login."""
    purchases = (
        events.filter(has_behavior("buy"))
        .select("seq", "user_id", "event_time")
        .dropna()
    )
    return leading_totals(
        logins, purchases, USER, "event_time", span
    ).withColumnsRenamed(
        {"event_time": "login_time", "upcoming": "buys", "earliest": "first_buy_time"}
    )


def summarize_alert_web_activity(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize web requests for each IP address and UTC day with login alerts."""
    day = utc_day("event_time").alias("day")
    daily_alerts = (
        alerts.dropna(subset="ip")
        .groupBy("ip", day)
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("user_id").alias("alerted_users"),
        )
    )
    daily_web_activity = (
        hits(requests)
        .groupBy("ip", day, "url")
        .count()
        .groupBy("ip", "day")
        .agg(
            F.sum("count").alias("hits"),
            F.count("*").alias("distinct_urls"),
            most_frequent("url", "count").alias("top_url"),
        )
    )
    return daily_alerts.join(daily_web_activity, ["ip", "day"], "left").fillna(
        0, ["hits", "distinct_urls"]
    )


def find_rings(logins: DataFrame) -> DataFrame:
    """Find rings: connected components of users whose failed logins share IP addresses.

    A ring's ID is its minimum user ID. Each user is linked only to the minimum user ID of each IP
    address rather than to all its users, so a shared gateway adds just one edge per user.
    """
    failures = logins.filter((F.col("event_type") == "fail") & (F.col("ip") != ""))
    user_ips = failures.select("user_id", "ip").dropna().distinct()
    min_user_by_ip = user_ips.groupBy("ip").agg(F.min("user_id").alias("dst"))
    edges = materialize(
        skew_join(user_ips, min_user_by_ip, ["ip"]).select(
            F.col("user_id").alias("src"), "dst"
        )
    )
    users = edges.groupBy(
        F.col("src").alias("user_id"), F.col("src").alias("ring")
    ).agg(F.count_if(F.col("src") == F.col("dst")).alias("anchored_ips"))
    members = materialize(remap_values(users, "ring", connected_components(edges)))
    rings = members.groupBy("ring").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("anchored_ips").alias("ring_ips"),
    )
    return skew_join(members, rings, ["ring"]).select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )


def _is_repeated_failure(threshold_seconds: int) -> Column:
    is_within_threshold = (
        elapsed("previous.event_time", "event_time") < threshold_seconds
    )
    return F.col("failed") & F.col("previous.failed") & is_within_threshold


def _find_repeated_failures(
    tried: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    threshold_seconds: int,
    warning: str,
) -> DataFrame:
    """Return failures that directly follow another with a time delta under ``threshold_seconds``.

    Each row includes both failure timestamps and the warning message.
    """
    attempts_with_previous = with_previous(
        tried, keys, order_by, ["failed", "event_time"]
    )
    return attempts_with_previous.filter(
        _is_repeated_failure(threshold_seconds)
    ).select(
        *tried.columns,
        F.col("previous.event_time").alias("first_fail_time"),
        F.col("event_time").alias("last_fail_time"),
        F.lit(warning).alias("warning_msg"),
    )


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_login_attempts(read_table(spark, data_dir, "login_events"))


def consecutive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive failures per user in arrival order with a time delta under two seconds."""
    alerts = detect_consecutive(_load_attempts(spark, data_dir))
    return alerts.select(
        "seq", "user_id", "first_fail_time", "last_fail_time", "warning_msg"
    )


def failure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive failures per user in event-time order, under ten seconds apart."""
    alerts = detect_pairs(_load_attempts(spark, data_dir))
    return alerts.select(
        "seq", "user_id", "first_fail_time", "last_fail_time", "warning_msg"
    )


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins per user using a two-second timer."""
    return detect_bursts(_load_attempts(spark, data_dir)).drop("fired_at")


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per user from each of the three failure detectors."""
    return compare_detectors(_load_attempts(spark, data_dir))


def login_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rapid consecutive failures into incidents, each with the next attempt's outcome."""
    return group_incidents(_load_attempts(spark, data_dir))


def password_spraying_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins for five or more accounts in a ten-minute window."""
    return detect_password_spraying(_load_attempts(spark, data_dir))


def takeover_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins after three rapid failures and count purchases in the next hour."""
    takeovers = materialize(detect_account_takeovers(_load_attempts(spark, data_dir)))
    return with_purchases_after(
        takeovers, read_table(spark, data_dir, "behavior_events")
    )


def alert_ip_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize same-day web requests from IP addresses that triggered failure-pair alerts."""
    alerts = detect_pairs(_load_attempts(spark, data_dir))
    return summarize_alert_web_activity(
        alerts, read_table(spark, data_dir, "access_events")
    )


def login_failure_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts whose failed logins came from shared IP addresses."""
    return find_rings(read_table(spark, data_dir, "login_events"))
