"""Graph algorithms implemented as iterative joins.

Nodes are 64-bit integers. Edges are ``(src, dst, weight)`` and values are ``(node, value)``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import skew_join, remap_values
from shopsignal.operators.timeline import SKEW_THRESHOLD_BLOCKS, target_block_rows
from shopsignal.session import materialize

# Steps run in a single plan before the lineage is truncated. Each plan shuffles the edges once.
STEPS_PER_STAGE = 5
MAX_STEPS_PER_STAGE = 20

# Stop path doubling at this length; a cycle with no incoming edges could be doubled indefinitely.
MAX_FOLDED_HOPS = 2**20

BASE_NODE = -1

# Number of parent pointers followed per contraction round in connected components.
CHOICES_FOLLOWED = 3


class SaltedEdges:
    """Edges materialized and salted for iterative message passing.

    The outgoing edges of a hub (a high-degree node) are distributed over several salt values, and
    the hub's value is replicated to each. A hub accounts for most of one task's share of the edges,
    so the number of hubs is roughly bounded by the number of tasks.
    """

    def __init__(self, edges: DataFrame):
        self.edges = materialize(edges)
        block_rows = target_block_rows(self.edges, self.edges.count())
        salt_counts = self.edges.groupBy("src").agg(
            F.ceil(F.count("*") / block_rows).alias("lanes")
        )
        hubs = salt_counts.filter(F.col("lanes") > SKEW_THRESHOLD_BLOCKS).collect()
        map_entries = ", ".join(f"{hub.src}L, {hub.lanes}" for hub in hubs)
        num_salts = F.expr(f"ifnull(map({map_entries})[src], 1)") if hubs else F.lit(1)
        self._on = ["src", "lane"] if hubs else ["src"]
        self._laned = self.edges.withColumn("lane", F.pmod(F.hash("dst"), num_salts))
        self._every_lane = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")

    def step(self, values: DataFrame, message: Column, agg_func: Callable) -> DataFrame:
        """Aggregate ``message``, an expression of value and weight, by destination node."""
        salted_values = values.toDF("src", "value").select("*", self._every_lane)
        joined = self._laned.join(salted_values, self._on)
        return joined.groupBy(F.col("dst").alias("node")).agg(
            agg_func(message).alias("value")
        )

    def spread(self, values: DataFrame, num_steps: int) -> DataFrame:
        """Propagate weighted sums ``num_steps`` times, dropping nodes that receive no message."""
        contribution = F.col("value") * F.col("weight")
        for iteration in range(1, num_steps + 1):
            values = self.step(values, contribution, F.sum)
            if iteration % STEPS_PER_STAGE == 0 or iteration == num_steps:
                values = materialize(values)
        return values


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add each node's weighted PageRank as ``score``. Node IDs must be non-negative.

    Dangling nodes distribute their score uniformly, so each score is the sum of its incoming
    contributions and a base score shared by all nodes. The base score is stored on a virtual node
    to avoid a separate aggregation in each iteration.
    """
    node_count = max(nodes.count(), 1)
    base_node = F.lit(BASE_NODE).cast("long")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    link_edges = skew_join(edges, out_weights, ["src"]).select(
        "src", "dst", (damping * F.col("weight") / F.col("outgoing")).alias("weight")
    )
    teleport_weight = (
        F.when(F.isnull("outgoing"), 1.0).otherwise(1.0 - damping) / node_count
    )
    teleport_edges = (
        nodes.select(F.col("node").alias("src"))
        .join(out_weights, "src", "left")
        .select("src", base_node.alias("dst"), teleport_weight.alias("weight"))
    )
    # Every score includes the base score, so it must also be propagated along every edge.
    transitions = (
        link_edges.unionByName(teleport_edges)
        .withColumn("src", F.explode(F.array("src", base_node)))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    # A literal node ID would be constant-folded, leaving the first join without a join key.
    initial_values = nodes.sparkSession.range(BASE_NODE, BASE_NODE + 1).select(
        "id", F.lit(1.0 / node_count)
    )
    values = SaltedEdges(transitions).spread(
        initial_values.toDF("node", "value"), iterations
    )
    base_score = values.filter(F.col("node") == base_node).select("value").scalar()
    score = (F.zeroifnull("value") + base_score).alias("score")
    return nodes.join(values, "node", "left").select(*nodes.columns, score)


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, distance)`` in hops for every node reachable from ``sources``.

    Each stage runs a few relaxation steps from the frontier, the nodes whose distance just
    improved. It then prunes edges into settled nodes and applies path doubling where no other edge
    joins a path, so a long chain, directed or bidirectional, takes a logarithmic number of stages.
    """
    src, dst, value, previous_value = map(F.col, ("src", "dst", "value", "before"))
    # A shortcut edge stores the second and second-to-last nodes of the path it represents.
    columns = "src", "dst", "weight", "second", "second_last"
    active_edges = (
        edges.filter(src != dst).select(src, dst, F.lit(1), dst, src).toDF(*columns)
    )
    distances = frontier = sources.select("node", F.lit(0).alias("value"))
    num_steps = max_settled_distance = STEPS_PER_STAGE
    while True:
        # Zero-weight self-loops preserve the distances found in earlier steps.
        salted_edges = SaltedEdges(
            active_edges.union(
                active_edges.select(dst).distinct().select(dst, dst, F.lit(0), dst, dst)
            )
        )
        reached = frontier
        for _ in range(num_steps):
            reached = salted_edges.step(reached, value + F.col("weight"), F.min)
        merged = materialize(
            reached.join(distances.toDF("node", "before"), "node", "full").select(
                "node",
                F.least(value, previous_value).alias("value"),
                (previous_value.isNull() | (value < previous_value)).alias("improved"),
            )
        )
        distances = merged.drop("improved")
        frontier = merged.filter("improved").drop("improved")
        settled = distances.filter(value <= max_settled_distance).select(
            F.col("node").alias("dst")
        )
        active_edges = materialize(
            skew_join(
                salted_edges.edges.filter(src != dst), settled, ["dst"], "left_anti"
            )
        )
        if active_edges.join(frontier, src == F.col("node"), "left_semi").isEmpty():
            return distances.withColumnRenamed("value", "distance")
        active_edges = _skip_single_entrances(active_edges)
        num_steps = min(2 * num_steps, MAX_STEPS_PER_STAGE)
        max_settled_distance += num_steps


def _skip_single_entrances(edges: DataFrame) -> DataFrame:
    """Extend each edge back over its predecessor if it has exactly one, ignoring reverse edges."""
    in_edge = F.struct("src", "weight", "second", "second_last")
    in_edges = (
        edges.groupBy("dst")
        .agg(
            F.count("*").alias("ways"),
            F.array(F.min(in_edge), F.max(in_edge)).alias("both"),
        )
        .filter(F.col("ways") <= 2)
        .select(
            F.col("dst").alias("src"),
            F.slice("both", 1, F.col("ways").cast("int")).alias("ins"),
        )
    )
    predecessors = F.filter("ins", lambda edge: edge.second_last != F.col("second"))
    sole_predecessor = F.when(
        (F.size(predecessors) == 1) & (F.get(predecessors, 0).weight < MAX_FOLDED_HOPS),
        F.get(predecessors, 0),
    )
    return (
        skew_join(edges, in_edges, ["src"], "left")
        .withColumn("via", sole_predecessor)
        .select(
            F.coalesce("via.src", "src").alias("src"),
            "dst",
            (F.col("weight") + F.zeroifnull("via.weight")).alias("weight"),
            F.coalesce("via.second", "second").alias("second"),
            "second_last",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, labelled by a component member's ID.

    Each round points every node at its lowest-hash neighbour (or itself), follows those pointers
    and contracts the graph, until no edges remain. Hash order is effectively random, so even a
    long chain shrinks by a constant factor per round.
    """
    mappings = []
    remaining_edges = materialize(_to_undirected(edges))
    while not remaining_edges.isEmpty():
        parents = _find_min_hash_neighbours(remaining_edges)
        mapping = parents
        for _ in range(CHOICES_FOLLOWED - 1):
            mapping = remap_values(mapping, "component", parents)
        mappings.append(materialize(mapping))
        contracted_edges = remap_values(
            remap_values(remaining_edges, "src", mappings[-1]), "dst", mappings[-1]
        )
        remaining_edges = materialize(_to_undirected(contracted_edges))

    components = remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = remap_values(mapping, "component", components)
    return components


def _find_min_hash_neighbours(edges: DataFrame) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("src") <= F.xxhash64("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    return (
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"), min_hash_node.alias("lower")
        )
        .groupBy("node")
        .agg(F.min_by("lower", F.xxhash64("lower")).alias("component"))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()
