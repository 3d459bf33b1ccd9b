"""Approximate audience metrics using sketches instead of lists of ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import utc_day
from shopsignal.operators.sketches import (
    BLOOM_FILTER,
    bloom_filter,
    distinct_estimate,
    distinct_sketch,
    might_contain,
)
from shopsignal.operators.windows import SlidingWindows, explode_windows
from shopsignal.plans.items import ITEM_WINDOWS, is_view
from shopsignal.plans.shoppers import has_behavior
from shopsignal.session import new_scratch_path
from shopsignal.sources.catalog import (
    ACCESS_EVENT_SCHEMA,
    BEHAVIOR_EVENT_SCHEMA,
    ALLOWED_LATENESS,
    table_path,
)
from shopsignal.sources.feeds import parse_access
from shopsignal.sources.lines import StoredFormat, read_lines
from shopsignal.sources.outputs import KeyedTable, Table
from shopsignal.streaming.event_time import BACKFILL
from shopsignal.streaming.holding import build_window_policy
from shopsignal.streaming.job import Schedule, StreamJob

WINDOW_VISITORS_SCHEMA = "window_end bigint, page_views bigint, approx_visitors bigint"
DAILY_SUMMARY_SCHEMA = "category_id int, day date, page_views bigint, users binary"


def run_window_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    lateness: int = ALLOWED_LATENESS["behavior"],
    publish_every: int | None = None,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write page views and estimated ``visitors`` per window from typed behaviour events.

    The state holds one count and one fixed-size sketch per open span of windows.
    """
    windows = SlidingWindows(size, slide)
    job = StreamJob(spark, output, schedule, size=size, slide=slide)
    visitors = job.table("visitors", WINDOW_VISITORS_SCHEMA)

    def publish_windows(closed_spans: DataFrame, batch_id: int) -> None:
        per_window = explode_windows(closed_spans).groupBy(windows.end_ms())
        totals = per_window.agg(
            F.sum("views").alias("page_views"),
            distinct_estimate("users").alias("approx_visitors"),
        )
        visitors.append(totals, batch_id)

    windowed_events = windows.spanned(
        job.read_table(source, BEHAVIOR_EVENT_SCHEMA), "event_time"
    )
    aggregations = [
        F.count("*").alias("views"),
        distinct_sketch("user_id").alias("users"),
    ]
    options = {"lateness": lateness, "every": publish_every, "keep": is_view()}
    policy = build_window_policy(publish_windows, windows, [], aggregations, **options)
    job.apply("visitors", windowed_events, "event_time", policy)
    return job.start()


def run_category_reach(
    spark: SparkSession, source: str, output: str, *, days: int = 7
) -> DataFrame:
    """Upsert daily viewer sketches into ``summaries`` and estimate reach per category.

    ``source`` is a table of typed behaviour events covering whole days. Only those days' summaries
    are replaced, so a daily run reads one day of events. Reach is estimated from all stored days.
    """
    keys = ["category_id", "day"]
    summaries = KeyedTable(spark, f"{output}/summaries", DAILY_SUMMARY_SCHEMA, keys)
    summaries.upsert(
        spark.read.schema(BEHAVIOR_EVENT_SCHEMA)
        .parquet(source)
        .filter(has_behavior("pv"))
        .select("user_id", "category_id", utc_day("event_time").alias("day"))
        .dropna()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("page_views"), distinct_sketch("user_id").alias("users")
        )
    )
    return estimate_reach(summaries.read(), days)


def estimate_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct viewers per category for each summarised day and its trailing ``days``."""
    is_same_day = F.col("age") == 0
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("category_id", F.date_add("day", "age").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("page_views"))).alias("page_views"),
            distinct_estimate(F.when(is_same_day, F.col("users"))).alias(
                "approx_day_users"
            ),
            distinct_estimate("users").alias("approx_week_users"),
        )
        .dropna(subset="page_views")
    )


def run_returning_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    history: str | None = None,
    source_format: StoredFormat = "text",
) -> DataFrame:
    """Write each IP address in the web-log lines to ``addresses`` with a ``seen_before`` flag.

    The typed requests in ``history`` are summarised as a Bloom filter in ``past_visitors``. Later
    runs can omit ``history`` to reuse the filter. There are no false negatives; the false positive
    rate is about 1 in 500.
    """
    past_visitors = Table(spark, f"{output}/past_visitors", BLOOM_FILTER)
    if history is not None:
        past_visitors.replace(
            bloom_filter(spark.read.schema(ACCESS_EVENT_SCHEMA).parquet(history), "ip")
        )
    elif not past_visitors.batches():
        raise ValueError(
            f"{output} has no summary of past visitors yet; pass the history"
        )
    requests = parse_access(read_lines(spark, source, source_format)).accepted
    hits_by_ip = requests.groupBy("ip").agg(F.count("*").alias("hits"))
    addresses = Table(
        spark, f"{output}/addresses", "ip string, hits bigint, seen_before boolean"
    )
    addresses.replace(
        might_contain(hits_by_ip, "ip", past_visitors.read(), "seen_before")
    )
    return addresses.read()


def approx_window_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per one-hour sliding window from the behaviour event stream."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "visitors")
    return run_window_visitors(spark, source, output, **BACKFILL).read("visitors")


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's daily and trailing seven-day reach."""
    source = table_path(data_dir, "behavior_events")
    return run_category_reach(spark, source, new_scratch_path(spark, "reach"))


def approx_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the IP addresses in the web-log lines that probably also occur in the archive."""
    source = table_path(data_dir, "access_lines")
    history = table_path(data_dir, "access_events")
    output = new_scratch_path(spark, "returning")
    return run_returning_visitors(
        spark, source, output, history=history, source_format="table"
    )
