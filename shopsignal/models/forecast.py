"""Day-ahead forecast of hourly views per category.

A forecast is the category's daily level times the hour's share of daily views. Hourly counts for a
single category are noisy, so both factors use shop-wide data: the level tracks the shop's recent
days, and the hourly seasonality is shrunk towards the shop-wide profile.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_div,
    to_millis,
    utc_hour_of_day,
)
from shopsignal.models.scoring import get_holdout_day
from shopsignal.plans.shoppers import has_behavior
from shopsignal.session import materialize
from shopsignal.sources.catalog import read_table

HOURS_PER_DAY = 24

# Daily exponential decay factors for view weights: one for shares, one for the shop-wide level.
SHARE_DECAY = 0.85
LEVEL_DECAY = 0.4

# Weighted view count at which a category's own seasonality counts as much as the shop-wide prior.
SEASONALITY_PRIOR_WEIGHT = 2_000


def forecast_views(views: DataFrame, forecast_day: int) -> DataFrame:
    """Forecast ``forecast_day`` (UTC, in days since the epoch) from the ``views`` before it.

    Returns the ``forecast`` for each category and hour, with the ``actual`` and ``previous_day``
    counts for comparison.
    """
    age = F.col("age")
    hourly_counts = materialize(
        views.groupBy(
            "category_id",
            utc_hour_of_day("event_time").cast("int").alias("hour"),
            (forecast_day - floor_div("event_time", SECONDS_PER_DAY)).alias("age"),
        ).count()
    )
    history = hourly_counts.filter(age >= 1)
    shop_level, shop_weight, shop_seasonality = _shop_level_and_seasonality(history)

    def sum_by_hour(value: Column) -> Column:
        return F.array(
            *(
                F.sum(F.when(F.col("hour") == hour, value))
                for hour in range(HOURS_PER_DAY)
            )
        )

    def get_hour_value(array_col: str) -> Column:
        return F.zeroifnull(F.get(array_col, "hour"))

    weight = F.when(age >= 1, _decayed_count(SHARE_DECAY))
    category_stats = hourly_counts.groupBy("category_id").agg(
        F.sum(weight).alias("weight"),
        sum_by_hour(weight).alias("weights"),
        sum_by_hour(F.when(age == 0, F.col("count"))).alias("actuals"),
        sum_by_hour(F.when(age == 1, F.col("count"))).alias("previous"),
    )
    seasonality = (
        get_hour_value("weights") + SEASONALITY_PRIOR_WEIGHT * F.col("shop_share")
    ) / (F.col("weight") + SEASONALITY_PRIOR_WEIGHT)
    expected_views = shop_level * F.col("weight") / shop_weight * seasonality
    hour_end = F.try_add(
        F.lit(forecast_day * SECONDS_PER_DAY).cast("long"),
        (F.col("hour") + 1) * SECONDS_PER_HOUR,
    )
    return (
        category_stats.dropna(subset="weight")
        .select("*", F.posexplode(F.lit(shop_seasonality)).alias("hour", "shop_share"))
        .select(
            "category_id",
            to_millis(hour_end).alias("window_end"),
            get_hour_value("actuals").alias("actual"),
            get_hour_value("previous").alias("previous_day"),
            _poisson_median(expected_views).alias("forecast"),
        )
    )


def _decayed_count(decay: float) -> Column:
    return F.col("count") * F.pow(F.lit(decay), F.col("age") - 1)


def _shop_level_and_seasonality(history: DataFrame) -> tuple[float, float, list[float]]:
    """Return the shop-wide daily level, total view weight and each hour's share of that weight."""
    hourly_stats = history.groupBy("hour").agg(
        F.sum(_decayed_count(LEVEL_DECAY)).alias("recent"),
        F.sum(_decayed_count(SHARE_DECAY)).alias("weight"),
        F.max("age").alias("days"),
    )
    rows = hourly_stats.collect()
    num_days = max((row.days for row in rows), default=1)
    level = (
        sum(row.recent for row in rows)
        * (1 - LEVEL_DECAY)
        / (1 - LEVEL_DECAY**num_days)
    )
    weights = {row.hour: row.weight for row in rows}
    total_weight = sum(weights.values()) or 1.0
    return (
        level,
        total_weight,
        [weights.get(hour, 0.0) / total_weight for hour in range(HOURS_PER_DAY)],
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimizes expected absolute error (Choi, 1994)."""
    return F.floor(mean + 1 / 3).cast("double")


def category_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly category views for the last UTC day from the preceding days."""
    events = read_table(spark, data_dir, "behavior_events")
    views = events.filter(has_behavior("pv")).dropna(
        subset=["category_id", "event_time"]
    )
    return forecast_views(views, get_holdout_day(views))
