"""Streaming alert jobs for the login feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_HOUR
from shopsignal.operators.joins import skew_join
from shopsignal.operators.sequences import trailing_totals
from shopsignal.plans.logins import (
    BURST_MIN_COUNT,
    BURST_SPAN,
    CONSECUTIVE_GAP,
    PAIR_WITHIN,
    USER,
    get_login_attempts,
    detect_bursts,
    detect_consecutive,
    detect_pairs,
)
from shopsignal.plans.shoppers import has_behavior
from shopsignal.session import new_scratch_path
from shopsignal.sources.catalog import (
    BEHAVIOR_EVENT_SCHEMA,
    ALLOWED_LATENESS,
    LOGIN_EVENT_SCHEMA,
    table_path,
)
from shopsignal.sources.feeds import parse_logins
from shopsignal.sources.lines import LineFormat
from shopsignal.streaming.event_time import BACKFILL
from shopsignal.streaming.holding import DueInterval, BufferPolicy
from shopsignal.streaming.job import Schedule, StreamJob
from shopsignal.streaming.repeats import deduplicate_by_key

ATTEMPT_SCHEMA = "seq bigint, user_id bigint, event_time bigint, failed boolean"
WARNING_SCHEMA = (
    "user_id bigint, first_fail_time bigint, last_fail_time bigint, warning_msg string"
)
BURST_WARNING_SCHEMA = (
    "user_id bigint, first_fail_time bigint, last_fail_time bigint, fail_count bigint, "
    "warning_msg string"
)
NEW_IP_ALERT_SCHEMA = (
    "user_id bigint, ip string, seq bigint, event_time bigint, known_ips bigint"
)
RISKY_PURCHASE_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, buy_time bigint, failures bigint, "
    "last_fail_time bigint"
)


def run_consecutive_failures(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    gap: int = CONSECUTIVE_GAP,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write a ``warning`` as soon as a user has two consecutive failed logins within ``gap``.

    Detection uses arrival order, so no event is considered late. Each micro-batch is unioned with
    its users' last attempts, which are stored in a table rather than in keyed state so that a hot
    key can still be split across tasks. Files that arrive out of ``seq`` order fail the job.
    """
    job = StreamJob(spark, output, schedule)
    warnings = job.table("warning", WARNING_SCHEMA)
    last_attempts = job.table("last_attempts", ATTEMPT_SCHEMA, keys=["user_id"])

    def process_batch(attempts: DataFrame, batch_id: int) -> None:
        job.require_arrival_order("warning", attempts, batch_id)
        combined = (
            last_attempts.read(matching=attempts).filter("failed").unionByName(attempts)
        )
        # Write warnings before updating state: a retry needs the previous attempts to rebuild them.
        warnings.append(detect_consecutive(combined, gap), batch_id)
        latest_aggs = (
            F.max_by(name, "seq").alias(name)
            for name in ("seq", "event_time", "failed")
        )
        last_attempts.upsert(attempts.groupBy("user_id").agg(*latest_aggs), batch_id)

    job.each_batch(
        "warning",
        _select_detector_columns(_read_logins(job, source, source_format)),
        process_batch,
    )
    return job.start()


def run_failure_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    within: int = PAIR_WITHIN,
    lateness: int = 0,
    publish_every: int = 1,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write a ``warning`` for two failures adjacent in event time; copy all logins to ``input``."""
    job = StreamJob(spark, output, schedule, within=within)
    logins = parse_logins(job.read_lines(source, source_format))
    warnings = job.table("warning", WARNING_SCHEMA)

    def write_warnings(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        warnings.append(
            detect_pairs(buffered, within).filter(due.holds("last_fail_time")), batch_id
        )

    policy = BufferPolicy(write_warnings, within, lateness, publish_every)
    job.apply_to_lines(
        "warning", logins, _select_detector_columns, policy, echo="input"
    )
    return job.start()


def run_failure_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    span: int = BURST_SPAN,
    min_count: int = BURST_MIN_COUNT,
    lateness: int = ALLOWED_LATENESS["login"],
    publish_every: int = 1,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write a ``warning`` when a user's timer fires with at least ``min_count`` failed logins."""
    job = StreamJob(spark, output, schedule, span=span)
    warnings = job.table("warning", BURST_WARNING_SCHEMA)

    def write_warnings(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        warnings.append(
            detect_bursts(buffered, span, min_count).filter(due.holds("fired_at")),
            batch_id,
        )

    # Retain two spans: a burst covers one, and timers set in the preceding span can truncate it.
    policy = BufferPolicy(write_warnings, 2 * span, lateness, publish_every)
    job.apply_to_lines(
        "warning",
        parse_logins(job.read_lines(source, source_format)),
        _select_detector_columns,
        policy,
    )
    return job.start()


def run_new_address_alerts(
    spark: SparkSession,
    history: str,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write to ``alerts`` on a known user's first successful login from each new IP address.

    Known users and their IPs are loaded from ``history`` on the first run and are never updated.
    """
    job = StreamJob(spark, output, schedule)
    is_success = F.col("event_type") == "success"
    key_cols = ["user_id", "ip"]
    known_ips = job.table("known_addresses", "user_id bigint, ip string")
    known_users = job.table("known_users", "user_id bigint, known_ips bigint")
    if not known_users.batches():
        history_df = spark.read.schema(LOGIN_EVENT_SCHEMA).parquet(history)
        known_ips.append(
            history_df.filter(is_success).select(*key_cols).dropna().distinct(), batch=0
        )
        known_users.append(
            known_ips.read().groupBy("user_id").agg(F.count("*").alias("known_ips"))
        )
    alerts = job.table("alerts", NEW_IP_ALERT_SCHEMA)

    def write_alerts(first_logins: DataFrame, batch_id: int) -> None:
        # Semi-join first so that, for a small batch, the history is scanned without a shuffle.
        matched_ips = known_ips.read().join(first_logins, key_cols, "left_semi")
        new_ip_logins = first_logins.join(matched_ips, key_cols, "left_anti")
        alerts.append(
            skew_join(new_ip_logins, known_users.read(), ["user_id"]), batch_id
        )

    logins = _read_logins(job, source, source_format).filter(
        is_success & (F.col("ip") != "")
    )
    job.each_batch(
        "alerts",
        deduplicate_by_key(logins, key_cols, ["seq", "event_time"]),
        write_alerts,
        mode="update",
    )
    return job.start()


def run_risky_purchases(
    spark: SparkSession,
    behavior_source: str,
    login_source: str,
    output: str,
    *,
    span: int = SECONDS_PER_HOUR,
    lateness: int = ALLOWED_LATENESS["login"],
    publish_every: int = 1,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write purchases made within ``span`` after a failed login by the same user to ``flagged``.

    Both sources are tables of typed events, each with its own watermark. A purchase is buffered
    until the minimum watermark passes it, so results do not depend on which stream is ahead.
    """
    job = StreamJob(spark, output, schedule, span=span)
    flagged = job.table("flagged", RISKY_PURCHASE_SCHEMA)
    is_purchase = F.col("feed") == "behavior"

    def flag_purchases(buffered: DataFrame, due: DueInterval, batch_id: int) -> None:
        purchases = buffered.filter(is_purchase & due.holds("event_time"))
        failure_counts = trailing_totals(
            purchases, buffered.filter(~is_purchase), USER, "event_time", span
        )
        renames = {
            "event_time": "buy_time",
            "recent": "failures",
            "latest": "last_fail_time",
        }
        flagged.append(
            failure_counts.filter(F.col("recent") > 0).withColumnsRenamed(renames),
            batch_id,
        )

    def read_feed(feed: str, source: str, schema: str) -> DataFrame:
        events = job.read_table(source, schema).dropna(subset=["user_id", "event_time"])
        return events.withColumn("feed", F.lit(feed)).drop("category_id", "ip")

    combined = read_feed(
        "behavior", behavior_source, BEHAVIOR_EVENT_SCHEMA
    ).unionByName(
        read_feed("login", login_source, LOGIN_EVENT_SCHEMA), allowMissingColumns=True
    )
    is_purchase_or_failure = has_behavior("buy") | (F.col("event_type") == "fail")
    policy = BufferPolicy(
        flag_purchases,
        span,
        lateness,
        publish_every,
        keep=is_purchase_or_failure,
        keep_late=True,
    )
    job.apply("flagged", combined, "event_time", policy, feeds=2)
    return job.start()


def _read_logins(job: StreamJob, source: str, source_format: LineFormat) -> DataFrame:
    parsed = parse_logins(job.read_lines(source, source_format))
    job.append("quarantine", parsed.rejected)
    return parsed.accepted


def _select_detector_columns(logins: DataFrame) -> DataFrame:
    """Select only the columns the detectors need, to keep streaming state small."""
    return get_login_attempts(logins).select("seq", "user_id", "event_time", "failed")


def consecutive_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login lines and return alerts for two consecutive failures in arrival order."""
    source = table_path(data_dir, "login_lines")
    output = new_scratch_path(spark, "consecutive")
    return run_consecutive_failures(spark, source, output, source_format="table").read(
        "warning"
    )


def failure_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login lines and return alerts for two failures less than ten seconds apart."""
    source = table_path(data_dir, "login_lines")
    output = new_scratch_path(spark, "pairs")
    job = run_failure_pairs(spark, source, output, source_format="table", **BACKFILL)
    return job.read("warning")


def failure_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login lines and return alerts with the failure count at each two-second timer."""
    source = table_path(data_dir, "login_lines")
    output = new_scratch_path(spark, "bursts")
    job = run_failure_bursts(spark, source, output, source_format="table", **BACKFILL)
    return job.read("warning")


def stream_new_ip_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login lines and return known users' first logins from new IP addresses."""
    history = table_path(data_dir, "login_events")
    source = table_path(data_dir, "login_lines")
    output = new_scratch_path(spark, "new-addresses")
    job = run_new_address_alerts(spark, history, source, output, source_format="table")
    return job.read("alerts")


def stream_risky_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour and login events; return purchases within an hour after a failed login."""
    sources = table_path(data_dir, "behavior_events"), table_path(
        data_dir, "login_events"
    )
    job = run_risky_purchases(
        spark, *sources, new_scratch_path(spark, "risky"), **BACKFILL
    )
    return job.read("flagged")
