"""Louvain community detection on a weighted, undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import skew_join, remap_values
from shopsignal.session import materialize

# The percentage of nodes that may move to a smaller community in one sweep.
MOVE_ELIGIBLE_PERCENT = 70

# Simultaneous moves can cancel out, so stop only after this many consecutive sweeps without a gain.
MAX_STALLED_SWEEPS = 2


def modularity_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return ``(node, community)`` from ``(src, dst, weight)`` edges, each given in one direction.

    In each sweep, nodes move in parallel to the neighbouring community with the highest modularity
    gain. When sweeps gain less than ``tolerance``, each community is collapsed into one node and
    the process repeats, until a whole level also gains less (Blondel et al., 2008). Modularity
    discounts the edges expected by chance, so a hub does not merge the graph into one community.
    """
    src = F.col("src")
    dst = F.col("dst")
    weight = F.col("weight").cast("double").alias("weight")
    both_directions = F.array(
        F.struct(src, dst), F.struct(dst.alias("src"), src.alias("dst"))
    )
    symmetric_edges = materialize(edges.select(F.inline(both_directions), weight))
    assignments = materialize(
        symmetric_edges.groupBy(src.alias("node"), src.alias("community")).agg(
            F.sum("weight").alias("degree")
        )
    )
    total_weight = assignments.agg(F.sum("degree")).first()[0]
    labels = assignments.select("node", "community")
    while not symmetric_edges.isEmpty():
        assignments, gain = _optimize_modularity(
            assignments, symmetric_edges, total_weight, tolerance
        )
        mapping = assignments.select("node", "community")
        labels = materialize(remap_values(labels, "community", mapping))
        if gain < tolerance:
            break
        external_edges = remap_values(
            remap_values(symmetric_edges, "src", mapping), "dst", mapping
        ).filter(src != dst)
        symmetric_edges = materialize(
            external_edges.groupBy(src, dst).agg(F.sum("weight").alias("weight"))
        )
        by_community = assignments.groupBy(
            F.col("community").alias("node"), "community"
        )
        assignments = materialize(by_community.agg(F.sum("degree").alias("degree")))
    return labels


def _optimize_modularity(
    assignments: DataFrame, edges: DataFrame, total_weight: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run sweeps until they stall, and return the best assignments and their modularity gain."""
    best_assignments, stalled_sweeps = assignments, 0
    initial_modularity = best_modularity = _compute_modularity(
        assignments, edges, total_weight
    )
    for sweep in count():
        assignments = materialize(
            _reassign_nodes(assignments, edges, total_weight, sweep)
        )
        modularity = _compute_modularity(assignments, edges, total_weight)
        stalled_sweeps = (
            0 if modularity >= best_modularity + tolerance else stalled_sweeps + 1
        )
        if modularity > best_modularity:
            best_assignments = assignments
            best_modularity = modularity
        if stalled_sweeps == MAX_STALLED_SWEEPS:
            break
    return best_assignments, best_modularity - initial_modularity


def _compute_modularity(
    assignments: DataFrame, edges: DataFrame, total_weight: float
) -> float:
    """Compute modularity, omitting the constant contribution of edges inside collapsed nodes."""
    mapping = assignments.select("node", "community")
    internal_edges = remap_values(
        remap_values(edges, "src", mapping), "dst", mapping
    ).filter(F.col("src") == F.col("dst"))
    null_model_terms = assignments.groupBy("community").agg(
        (-F.sum("degree") ** 2).alias("term")
    )
    terms = null_model_terms.select("term").union(
        internal_edges.select(F.col("weight") * total_weight)
    )
    return terms.agg(F.sum("term")).first()[0] / total_weight**2


def _reassign_nodes(
    assignments: DataFrame, edges: DataFrame, total_weight: float, sweep: int
) -> DataFrame:
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = skew_join(assignments, volumes, ["community"])
    src_communities = nodes_with_volume.select(
        F.col("node").alias("src"),
        F.col("community").alias("option"),
        F.col("volume").alias("size"),
    )
    self_loops = assignments.select("node", "node", F.lit(0.0)).toDF(*edges.columns)
    candidates = (
        skew_join(edges.union(self_loops), src_communities, ["src"])
        .groupBy(F.col("dst").alias("node"), "option", "size")
        .agg(F.sum("weight").alias("pull"))
    )
    is_current_community = F.col("option") == F.col("community")
    volume_without_node = F.col("size") - F.when(
        is_current_community, F.col("degree")
    ).otherwise(0)
    gain = F.col("pull") - F.col("degree") * volume_without_node / total_weight
    # Restrict simultaneous moves, or two neighbours could swap communities indefinitely.
    is_larger_community = F.struct("size", "option") > F.struct("volume", "community")
    hash_bucket = F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(100))
    can_move_to_smaller = hash_bucket < (MOVE_ELIGIBLE_PERCENT if sweep else 0)
    return (
        skew_join(candidates, nodes_with_volume, ["node"])
        .filter(is_current_community | is_larger_community | can_move_to_smaller)
        .groupBy("node", "degree")
        .agg(F.max(F.struct(gain, "option"))["option"].alias("community"))
    )
