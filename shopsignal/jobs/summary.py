"""Daily summary job that aggregates all four feeds into one table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import utc_day
from shopsignal.operators.ranking import most_frequent
from shopsignal.plans.logins import get_login_attempts, detect_pairs
from shopsignal.plans.orders import filter_valid_order_events, match_payments
from shopsignal.plans.shoppers import has_behavior
from shopsignal.plans.urls import hits
from shopsignal.session import materialize, new_scratch_path
from shopsignal.sources.catalog import read_table
from shopsignal.sources.outputs import KeyedTable

SUMMARY_SCHEMA = (
    "day date, page_views bigint, top_item_id bigint, web_hits bigint, top_url string, "
    "login_alerts bigint, order_creates bigint, order_timeouts bigint"
)
COUNT_COLUMNS = (
    "page_views",
    "web_hits",
    "login_alerts",
    "order_creates",
    "order_timeouts",
)


def summarise_days(
    behavior: DataFrame, requests: DataFrame, logins: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per UTC day on which any feed has an event with a non-null key and timestamp.

    Login alerts are attributed to the day of the second failure, and timeouts to the creation day.
    """
    day = utc_day("event_time").alias("day")
    viewed_item = F.when(has_behavior("pv"), F.col("item_id")).alias("item_id")
    metric_dfs = [
        behavior.dropna(subset=["item_id", "event_time"])
        .groupBy(day, viewed_item)
        .agg(F.count_if(has_behavior("pv")).alias("count"))
        .groupBy("day")
        .agg(
            F.sum("count").alias("page_views"),
            most_frequent("item_id", "count").alias("top_item_id"),
        ),
        hits(requests)
        .groupBy(day, "url")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("web_hits"),
            most_frequent("url", "count").alias("top_url"),
        ),
        detect_pairs(get_login_attempts(logins)).select(
            day, F.lit(1).alias("login_alerts")
        ),
        match_payments(orders).select(
            utc_day("create_time").alias("day"),
            F.lit(1).alias("order_creates"),
            (F.col("status") == "timeout").cast("int").alias("order_timeouts"),
        ),
        get_login_attempts(logins).select(day),
        filter_valid_order_events(orders).select(day),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("day").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
        *(F.max(name).alias(name) for name in ("top_item_id", "top_url")),
    )


def run_daily_summary(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Aggregate the event tables in ``data_dir`` by day and upsert the rows into ``summary``."""
    table_names = ("behavior_events", "access_events", "login_events", "order_events")
    daily_metrics = summarise_days(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    summary = KeyedTable(
        spark, f"{output}/summary", SUMMARY_SCHEMA, ["day"], max_batches=1
    )
    summary.upsert(materialize(daily_metrics.dropna(subset="day")))
    return summary.read()


def daily_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top item, top URL, and traffic, login alert and order counts."""
    return run_daily_summary(spark, data_dir, new_scratch_path(spark, "summary"))
