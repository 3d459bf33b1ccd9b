"""Crawler detection from request patterns.

Human traffic fetches static files, pauses between pages, revisits pages and occasionally submits
forms. Each IP is scored by how far it falls below the baseline across IPs on these features.
Volume alone is not treated as anomalous, so a gateway shared by many users is not flagged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import elapsed
from shopsignal.operators.joins import skew_join
from shopsignal.operators.timeline import Timeline, running_max
from shopsignal.plans.navigation import is_static
from shopsignal.plans.urls import hits, rank_urls
from shopsignal.session import materialize
from shopsignal.sources.catalog import read_table

BEHAVIOR_FEATURES = ("static_share", "revisit_share", "post_share", "unhurried_share")

# Minimum interval expected between two page requests from a human.
READING_TIME_MS = 3_000

# Request count at which an IP's score is weighted by a confidence of 0.5.
HALF_CONFIDENCE_REQUESTS = 20

CRAWLER_THRESHOLD = 0.5


def score_addresses(
    requests: DataFrame, threshold: float = CRAWLER_THRESHOLD
) -> DataFrame:
    """Return each IP's behaviour features, ``anomaly_score`` (0 to 1) and ``is_crawler`` flag.

    The score is the mean relative shortfall from the baseline, discounted for low-volume IPs.
    """
    profiles = materialize(_build_ip_profiles(hits(requests).dropna(subset="ip")))
    confidence = F.col("requests") / (F.col("requests") + HALF_CONFIDENCE_REQUESTS)
    # Each IP's weight is at most 1, so a high-volume crawler cannot dominate the baseline.
    baselines = profiles.agg(
        *(
            F.try_divide(F.sum(F.col(feature) * confidence), F.sum(confidence))
            for feature in BEHAVIOR_FEATURES
        )
    ).first()

    def relative_shortfall(feature: str, baseline: float | None) -> Column:
        return (
            F.greatest(1 - F.col(feature) / baseline, F.lit(0.0))
            if baseline
            else F.lit(0.0)
        )

    score = (
        confidence
        * sum(map(relative_shortfall, BEHAVIOR_FEATURES, baselines))
        / len(BEHAVIOR_FEATURES)
    )
    return profiles.withColumns(
        {"anomaly_score": score, "is_crawler": score >= threshold}
    )


def exclude_crawlers(requests: DataFrame, scores: DataFrame) -> DataFrame:
    return skew_join(
        requests, scores.filter("is_crawler").select("ip"), ["ip"], "left_anti"
    )


def _build_ip_profiles(requests: DataFrame) -> DataFrame:
    page_time = F.when(~is_static(), F.col("event_time_ms"))
    timeline = Timeline.of(requests, ["ip"], ["event_time_ms", "seq"])
    timeline = timeline.before(last_page=running_max(page_time))
    is_rapid_request = elapsed("last_page", page_time) < READING_TIME_MS
    request_count = F.count("*")
    return timeline.rows.groupBy("ip").agg(
        request_count.alias("requests"),
        (F.count_if(is_static()) / request_count).alias("static_share"),
        (1 - F.count_distinct("url") / request_count).alias("revisit_share"),
        (F.count_if(F.upper("method") == "POST") / request_count).alias("post_share"),
        (1 - F.count_if(is_rapid_request) / request_count).alias("unhurried_share"),
    )


def crawler_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each client IP's requests deviate from human browsing."""
    return score_addresses(read_table(spark, data_dir, "access_events"))


def hot_urls_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most requested URLs, excluding crawler traffic."""
    requests = read_table(spark, data_dir, "access_events")
    return rank_urls(exclude_crawlers(requests, score_addresses(requests)))
