"""Personalized recommendations of items that a user has not interacted with.

Shoppers tend to favour popular items within a few categories. An item's score is the user's
affinity for its category times the item's share of that category's popularity. Each category is a
candidate pool (the ``shelf`` column). An additional global pool contains all items, and every user
has a small affinity for it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_DAY, LONG_MAX, floor_div
from shopsignal.models.scoring import get_holdout_day
from shopsignal.operators.joins import skew_join
from shopsignal.operators.ranking import top_k
from shopsignal.operators.timeline import Timeline, total
from shopsignal.plans.shoppers import BEHAVIORS, USER_AND_ITEM, has_behavior
from shopsignal.session import materialize
from shopsignal.sources.catalog import read_table

# Sentinel ID for the global pool. Real category IDs are 32-bit, so they cannot collide with it.
GLOBAL_CATEGORY_ID = LONG_MAX

# Affinity for the global pool, as a pseudo-count of seen items. Matters most for cold-start users.
GLOBAL_AFFINITY = 5

POSITIONS_PER_ROW = 1_000


def recommend(events: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` top unseen items per user as ``(user_id, rank, item_id, score)``."""
    interactions = materialize(
        events.groupBy(*USER_AND_ITEM).agg(
            F.max("category_id").cast("long").alias("category")
        )
    )
    category_mode = F.mode("category", deterministic=True).alias("category")
    items = materialize(
        interactions.groupBy("item_id").agg(
            F.count("*").alias("audience"), category_mode
        )
    )
    candidates = (
        skew_join(
            _get_candidate_positions(interactions, items, n),
            _rank_pool_items(items),
            ["shelf", "place"],
        )
        .select(*USER_AND_ITEM, (F.col("interest") * F.col("share")).alias("score"))
        .join(interactions, list(USER_AND_ITEM), "left_anti")
    )
    # An item is in at most two pools, so the top 2n candidates contain the top n distinct items.
    sort_order = [F.desc("score"), "item_id"]
    top_candidates = top_k(candidates, ["user_id"], sort_order, 2 * n)
    deduplicated = top_candidates.groupBy(*USER_AND_ITEM).agg(
        F.max("score").alias("score")
    )
    return top_k(deduplicated, ["user_id"], sort_order, n).select(
        "user_id", "rank", "item_id", "score"
    )


def _explode_candidate_pools(df: DataFrame) -> DataFrame:
    pool_ids = F.array("category", F.lit(GLOBAL_CATEGORY_ID))
    return df.withColumn("shelf", F.explode(pool_ids)).dropna(subset="shelf")


def _rank_pool_items(items: DataFrame) -> DataFrame:
    """Return each item's 0-based popularity rank (``place``) and popularity ``share`` per pool."""
    pool_items = _explode_candidate_pools(items).withColumn(
        "obscurity", -F.col("audience")
    )
    ranked = Timeline.of(pool_items, ["shelf"], ["obscurity", "item_id"]).before(
        place=total(F.lit(1))
    )
    pool_totals = pool_items.groupBy("shelf").agg(
        F.sum("audience").alias("shelf_audience")
    )
    return skew_join(ranked.rows, pool_totals, ["shelf"]).select(
        "shelf",
        "place",
        "item_id",
        (F.col("audience") / F.col("shelf_audience")).alias("share"),
    )


def _get_candidate_positions(
    interactions: DataFrame, items: DataFrame, n: int
) -> DataFrame:
    """Return the first ``known + n`` positions per user and pool, covering the top ``n`` unseen."""
    seen_counts = materialize(
        _explode_candidate_pools(
            skew_join(interactions.drop("category"), items, ["item_id"])
        )
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("known"))
    )
    is_global_pool = F.col("shelf") == GLOBAL_CATEGORY_ID
    user_totals = seen_counts.filter(is_global_pool).select(
        "user_id", F.col("known").alias("all_known")
    )
    # A single item in a category may be incidental, so only additional items add affinity.
    weight = F.when(is_global_pool, GLOBAL_AFFINITY).otherwise(F.col("known") - 1)
    affinity = (weight / (F.col("all_known") + GLOBAL_AFFINITY)).alias("interest")
    # Generate positions in chunks to bound array size, even for a crawler that has seen every item.
    last_position = F.col("known") + n - 1
    chunk_starts = F.sequence(F.lit(0), last_position, F.lit(POSITIONS_PER_ROW))
    positions = F.sequence(
        "start", F.least(last_position, F.col("start") + POSITIONS_PER_ROW - 1)
    )
    return (
        skew_join(seen_counts.filter(weight > 0), user_totals, ["user_id"])
        .withColumn("start", F.explode(chunk_starts))
        .repartition("user_id", "start")
        .select("user_id", "shelf", affinity, F.explode(positions).alias("place"))
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, holding the last UTC day out of training."""
    events = read_table(spark, data_dir, "behavior_events")
    valid_events = events.filter(has_behavior(*BEHAVIORS)).dropna(
        subset=[*USER_AND_ITEM, "event_time"]
    )
    return recommend(
        valid_events.filter(
            floor_div("event_time", SECONDS_PER_DAY) < get_holdout_day(valid_events)
        )
    )
