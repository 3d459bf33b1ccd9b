"""Clickstream analysis of site navigation.

A *page* is a URL without its query string, excluding static files. Visitors are identified by IP
address. A *transition* is two consecutive page requests from one visitor, at most 30 minutes apart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed,
    to_seconds,
)
from shopsignal.operators.graphs import SaltedEdges, shortest_path_lengths, pagerank
from shopsignal.operators.joins import skew_join
from shopsignal.operators.ranking import top_k
from shopsignal.operators.sequences import with_previous
from shopsignal.operators.windows import tumbling
from shopsignal.session import materialize
from shopsignal.sources.catalog import read_table

STATIC_FILES = "/static/"
HOME_PAGE = "/"
CHECKOUT_PAGE = "/checkout"
VISIT_GAP = 30 * SECONDS_PER_MINUTE


def is_static() -> Column:
    return F.col("url").startswith(STATIC_FILES)


def page_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.dropna(subset=["ip", "url", "event_time_ms"]).filter(
        ~is_static()
    )
    page = F.substring_index("url", "?", 1).alias("page")
    return valid_requests.select("seq", "ip", "event_time_ms", page)


def rank_pages(
    requests: DataFrame, window_size: int = SECONDS_PER_HOUR, n: int = 5
) -> DataFrame:
    """Return the top ``n`` pages by distinct visitors per tumbling window.

    Ties are broken by hit count (descending), then by page name.
    """
    windows = tumbling(window_size)
    counts = (
        windows.assign(page_requests(requests), to_seconds("event_time_ms"))
        .groupBy("window", "page")
        .agg(F.count_distinct("ip").alias("visitors"), F.count("*").alias("hits"))
    )
    ranked = top_k(counts, ["window"], [F.desc("visitors"), F.desc("hits"), "page"], n)
    return ranked.select(windows.end_ms(), "rank", "page", "visitors", "hits")


def count_transitions(requests: DataFrame, session_gap: int = VISIT_GAP) -> DataFrame:
    """Aggregate transitions into ``(from_page, to_page, moves, mean_seconds)``.

    ``mean_seconds`` is the mean dwell time on ``from_page`` before the transition.
    """
    requests_with_previous = with_previous(
        page_requests(requests),
        ["ip"],
        ["event_time_ms", "seq"],
        ["page", "event_time_ms"],
    )
    dwell_time_ms = elapsed("previous.event_time_ms", "event_time_ms")
    return (
        requests_with_previous.filter(dwell_time_ms <= session_gap * 1000)
        .groupBy(
            F.col("previous.page").alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(
            F.count("*").alias("moves"),
            (F.avg(dwell_time_ms) / 1000).alias("mean_seconds"),
        )
    )


def compute_transition_shares(requests: DataFrame) -> DataFrame:
    """Compute each page pair's share of all outgoing transitions from its source page."""
    transitions = materialize(count_transitions(requests))
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("departures")
    )
    share = (F.col("moves") / F.col("departures")).alias("share")
    return skew_join(transitions, outgoing_totals, ["from_page"]).select(
        "from_page", "to_page", "moves", share, "mean_seconds"
    )


def build_site_graph(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return page nodes ``(page, hits, node)`` and transition edges ``(src, dst, weight)``.

    URLs can be thousands of characters long, so iterative algorithms use numeric node IDs instead.
    """
    page_hits = page_requests(requests).groupBy("page").agg(F.count("*").alias("hits"))
    pages = materialize(page_hits.withColumn("node", F.monotonically_increasing_id()))
    transitions = count_transitions(requests)
    for page_col, node_col in (("from_page", "src"), ("to_page", "dst")):
        transitions = skew_join(
            transitions,
            pages.select("page", "node").toDF(page_col, node_col),
            [page_col],
        )
    return pages, materialize(
        transitions.select("src", "dst", F.col("moves").alias("weight"))
    )


def score_pages(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank with edges weighted by transition count. The scores sum to 1."""
    return pagerank(*build_site_graph(requests), iterations, damping).select(
        "page", "score"
    )


def compute_click_depth(requests: DataFrame, start_page: str = HOME_PAGE) -> DataFrame:
    """Compute the shortest path length from ``start_page`` to each page, or null if unreachable.

    A path may combine transitions from different visitors.
    """
    pages, transitions = build_site_graph(requests)
    distances = shortest_path_lengths(
        transitions, pages.filter(F.col("page") == start_page)
    )
    return pages.join(distances, "node", "left").select(
        "page", F.col("distance").alias("depth")
    )


def compute_reach_probability(
    requests: DataFrame, target_page: str = CHECKOUT_PAGE, max_steps: int = 10
) -> DataFrame:
    """Compute each page's probability of reaching ``target_page`` within ``max_steps`` transitions.

    Navigation is modelled as a Markov chain. A transition's probability is its count divided by
    the source page's hits, and the remainder is the exit probability. Probabilities propagate
    along reversed edges from the target, which is an absorbing state.
    """
    pages, transitions = build_site_graph(requests)
    is_target = F.col("page") == target_page
    outgoing_edges = skew_join(
        transitions, pages.filter(~is_target).withColumnRenamed("node", "src"), ["src"]
    )
    reversed_edges = outgoing_edges.select(
        "dst", "src", F.col("weight") / F.col("hits")
    )
    initial_values = pages.filter(is_target).select("node", F.lit(1.0).alias("value"))
    edges = reversed_edges.union(initial_values.select("node", "node", "value")).toDF(
        "src", "dst", "weight"
    )
    return pages.join(
        SaltedEdges(edges).spread(initial_values, max_steps), "node", "left"
    ).select("page", "hits", F.zeroifnull("value").alias("probability"))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages with the most distinct visitors in each one-hour tumbling window."""
    return rank_pages(read_table(spark, data_dir, "access_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and mean dwell time of each page-to-page transition."""
    return compute_transition_shares(read_table(spark, data_dir, "access_events"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's weighted PageRank after twenty iterations."""
    return score_pages(read_table(spark, data_dir, "access_events"))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page."""
    return compute_click_depth(read_table(spark, data_dir, "access_events"))


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reaching checkout from each page within ten transitions."""
    return compute_reach_probability(read_table(spark, data_dir, "access_events"))
