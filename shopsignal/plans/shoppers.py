"""Shopper behavior analytics: traffic, sessions, purchase funnels and retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed,
    utc_day,
    utc_hour_of_day,
)
from shopsignal.operators.baskets import count_cooccurrences
from shopsignal.operators.sequences import EVENT_ORDER, label_runs, match_next_event
from shopsignal.operators.timeline import Timeline, running_max
from shopsignal.sources.catalog import read_table

BEHAVIORS = ("pv", "fav", "cart", "buy")
SESSION_GAP = 30 * SECONDS_PER_MINUTE
CART_TIMEOUT = SECONDS_PER_HOUR

USER_AND_ITEM = ("user_id", "item_id")


def has_behavior(*behaviors: str) -> Column:
    return F.col("behavior").isin(*behaviors)


def roll_up_traffic(events: DataFrame) -> DataFrame:
    """Count views, purchases and their exact distinct users by UTC hour, by day and overall."""
    day = utc_day("event_time").alias("day")
    hour = utc_hour_of_day("event_time").alias("hour")
    hourly = (
        events.filter(has_behavior("pv", "buy") & F.col("event_time").isNotNull())
        .groupBy(day, hour, "user_id")
        .agg(
            F.count_if(has_behavior("pv")).alias("views"),
            F.count_if(has_behavior("buy")).alias("purchases"),
        )
    )
    grouping_sets = [["day", "hour", "user_id"], ["day", "user_id"], ["user_id"]]
    grain = F.lit(["hour", "day", "total"])[F.grouping("hour") + F.grouping("day")]
    per_user = hourly.groupingSets(grouping_sets, "day", "hour", "user_id").agg(
        grain.alias("grain"),
        F.sum("views").alias("views"),
        F.sum("purchases").alias("purchases"),
    )
    day_and_hour = F.concat_ws(" ", "day", F.lpad("hour", 2, "0"))
    period = F.when(F.col("grain") == "total", "all").otherwise(day_and_hour)
    return (
        per_user.groupBy("grain", "day", "hour")
        .agg(
            F.sum("views").alias("page_views"),
            F.count(F.when(F.col("views") > 0, F.col("user_id"))).alias("visitors"),
            F.sum("purchases").alias("buys"),
            F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
        )
        .select(
            "grain", period.alias("period"), "page_views", "visitors", "buys", "buyers"
        )
    )


def count_funnel(events: DataFrame) -> DataFrame:
    """Count users per item at each funnel stage: view, add to cart and purchase, in that order."""
    funnel_events = events.filter(has_behavior("pv", "cart", "buy")).dropna(
        subset=[*USER_AND_ITEM, "event_time"]
    )
    is_cart_after_view = has_behavior("cart") & F.col("has_viewed")
    is_buy_after_cart = has_behavior("buy") & F.col("has_carted")
    timeline = Timeline.of(funnel_events, USER_AND_ITEM, EVENT_ORDER)
    return (
        timeline.before(has_viewed=running_max(has_behavior("pv")))
        .before(has_carted=running_max(is_cart_after_view))
        .rows.groupBy(*USER_AND_ITEM)
        .agg(
            F.max(has_behavior("pv")).alias("viewed"),
            F.max(is_cart_after_view).alias("carted"),
            F.max(is_buy_after_cart).alias("bought"),
        )
        .filter("viewed")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("carted").alias("carters"),
            F.count_if("bought").alias("buyers"),
        )
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )


def match_carts(events: DataFrame, timeout: int = CART_TIMEOUT) -> DataFrame:
    """Match each add-to-cart event to the same user's next purchase of that item.

    Adds ``next_buy_time`` and a ``bought`` flag for purchases made in under ``timeout`` seconds.
    """
    valid_events = events.dropna(subset=[*USER_AND_ITEM, "event_time"])
    carts = match_next_event(
        valid_events, USER_AND_ITEM, has_behavior("cart"), has_behavior("buy")
    )
    is_converted = F.coalesce(
        elapsed("event_time", "close_time") < timeout, F.lit(False)
    )
    return carts.withColumn("bought", is_converted).withColumnRenamed(
        "close_time", "next_buy_time"
    )


def sessionize(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap`` seconds."""
    valid_events = events.dropna(subset=["user_id", "event_time"])
    timeline = Timeline.of(valid_events, ["user_id"], EVENT_ORDER).for_many_scans()
    timeline = timeline.before(previous_time=running_max("event_time"))
    is_same_session = elapsed("previous_time", "event_time") <= gap
    return (
        label_runs(timeline, is_same_session, F.struct("event_time", "item_id"))
        .groupBy("user_id", F.col("run.event_time").alias("start_time"))
        .agg(
            F.max("event_time").alias("end_time"),
            F.count("*").alias("event_count"),
            F.count_if(has_behavior("pv")).alias("page_views"),
            F.count_if(has_behavior("buy")).alias("buys"),
            F.count_distinct("item_id").alias("distinct_items"),
            F.max("run.item_id").alias("entry_item_id"),
        )
    )


def count_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active UTC day."""
    valid_events = events.dropna(subset=["user_id", "event_time"])
    active_days = valid_events.select(
        "user_id", utc_day("event_time").alias("day")
    ).distinct()
    # In both window functions, each partition has at most one row per calendar day.
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def find_copurchased_items(events: DataFrame) -> DataFrame:
    """Find item pairs with at least two common buyers. ``lift`` is 1 for independent purchases."""
    purchases = (
        events.filter(has_behavior("buy"))
        .select(*USER_AND_ITEM)
        .dropna()
        .toDF("basket", "item")
    )
    total_buyers = purchases.agg(F.count_distinct("basket")).scalar()
    lift = F.col("both") / F.col("baskets_a") * total_buyers / F.col("baskets_b")
    pairs = count_cooccurrences(purchases.distinct()).withColumn("lift", lift)
    return pairs.withColumnsRenamed(
        {"both": "both_buyers", "baskets_a": "buyers_a", "baskets_b": "buyers_b"}
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, visitors, purchases and buyers by hour, by day and overall."""
    return roll_up_traffic(read_table(spark, data_dir, "behavior_events"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, add-to-cart and purchase conversion funnel for each item."""
    return count_funnel(read_table(spark, data_dir, "behavior_events"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events that are not followed by a purchase in under an hour."""
    carts = match_carts(read_table(spark, data_dir, "behavior_events"))
    return carts.filter(~F.col("bought")).select(
        "seq", *USER_AND_ITEM, F.col("event_time").alias("cart_time"), "next_buy_time"
    )


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, split on more than thirty minutes of inactivity."""
    return sessionize(read_table(spark, data_dir, "behavior_events"))


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new users."""
    return count_retention(read_table(spark, data_dir, "behavior_events"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of items purchased by the same users, with their lift."""
    return find_copurchased_items(read_table(spark, data_dir, "behavior_events"))
