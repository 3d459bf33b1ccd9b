"""Shopper segmentation and item community detection from behaviour events."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import elapsed
from shopsignal.models.scoring import is_night
from shopsignal.operators.communities import modularity_communities
from shopsignal.operators.joins import skew_join, remap_values
from shopsignal.operators.sequences import EVENT_ORDER, with_previous
from shopsignal.plans.items import views
from shopsignal.plans.shoppers import BEHAVIORS, SESSION_GAP, has_behavior
from shopsignal.session import materialize
from shopsignal.sources.catalog import read_table

log = logging.getLogger(__name__)

MAX_FITS = 10
MAX_ITERATIONS = 300


def segment_shoppers(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster users with k-means on their shares of fav, cart, buy and night-time events."""
    features = {
        "fav_share": has_behavior("fav"),
        "cart_share": has_behavior("cart"),
        "buy_share": has_behavior("buy"),
        "night_share": is_night("event_time"),
    }
    user_features = materialize(
        events.filter(has_behavior(*BEHAVIORS))
        .dropna(subset=["user_id", "event_time"])
        .groupBy("user_id")
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in features.items()
            )
        )
    )
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    # Many users have identical features, so deduplicate them into weighted points.
    weighted_points = materialize(user_features.groupBy(*features).count()).select(
        feature_vector, "count"
    )
    k = weighted_points.limit(num_segments).count()
    if k < 2:
        return user_features.withColumn("segment", F.lit(0))
    return (
        _fit_kmeans(weighted_points, k)
        .transform(user_features.select("*", feature_vector))
        .drop("features")
    )


def _fit_kmeans(weighted_points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(k=k, initSteps=k, weightCol="count", predictionCol="segment")
    for seed in range(MAX_FITS):
        model = kmeans.setMaxIter(MAX_ITERATIONS).setSeed(seed).fit(weighted_points)
        if all(model.summary.clusterSizes):
            if model.summary.numIter >= MAX_ITERATIONS:
                log.warning(
                    "the segments had not settled after %d iterations", MAX_ITERATIONS
                )
            return model
    raise RuntimeError(
        f"one of {k} segments stayed empty in {MAX_FITS} fits; ask for fewer"
    )


def detect_item_communities(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return ``(item_id, community_id, community_size)`` for every viewed item.

    An edge's weight is the number of users who viewed its two items consecutively, at most ``gap``
    apart. A community's ID is its lowest item ID; isolated items form singleton communities.
    """
    item_views = views(events)
    transitions = with_previous(
        item_views.dropna(subset="user_id"),
        ["user_id"],
        EVENT_ORDER,
        ["item_id", "event_time"],
    )
    item = F.col("item_id")
    previous_item = F.col("previous.item_id")
    edges = (
        transitions.filter(
            (item != previous_item)
            & (elapsed("previous.event_time", "event_time") <= gap)
        )
        .groupBy(
            F.least(item, previous_item).alias("src"),
            F.greatest(item, previous_item).alias("dst"),
        )
        .agg(F.count_distinct("user_id").alias("weight"))
    )
    singletons = item_views.select(item, item.alias("community")).distinct()
    assignments = remap_values(singletons, "community", modularity_communities(edges))
    communities = assignments.groupBy("community").agg(
        F.min(item).alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(assignments, communities, ["community"]).drop("community")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four segments based on how and when they shop."""
    return segment_shoppers(read_table(spark, data_dir, "behavior_events"))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to a community of items that are often viewed consecutively."""
    return detect_item_communities(read_table(spark, data_dir, "behavior_events"))
