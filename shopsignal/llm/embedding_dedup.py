"""Near-duplicate detection for embeddings using sorted random-projection LSH (Charikar, 2002).

Each pass sorts the vectors by a 64-bit random-hyperplane hash and compares every vector with a
sliding window of its predecessors, using exact cosine similarity in double precision. The verified
pairs (edges) from all passes are merged into connected components.

Vectors that share a hash prefix form a *run*. When a run is larger than the window, all its pairs
that are still in different components are compared in tiles. A pass therefore connects every
matching pair within a run, and recall does not depend on the distribution of the vectors. A dense
cluster of near-duplicates takes linear time; a cluster whose pairs mostly fall just below the
threshold takes quadratic time. The number of passes grows with the table size, and extra passes run
until no more components merge.

Neighbours are then counted exactly within each component, without materializing the edges. Vectors
within half the threshold angle of their component's centroid (the *core*) all match each other, so
a tight cluster of any size costs one comparison per member. Only non-core vectors are compared with
their whole component, in tiles.

Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of
different lengths never match. Rows with a null id are dropped and the rest are deduplicated by id.
Other columns are not read, and empty input gives an empty result.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import deduplicate_by_id, smallest_reachable
from shopsignal.llm.runtime import Store, make_arrow_udf, scratch_tables, store
from shopsignal.llm.text import counts_to_offsets
from shopsignal.operators.joins import skew_join, remap_values

HASH_BITS = 64
ORDER = ["pass", "length", "code", "id"]
RUN = ["pass", "length", "prefix"]

# Number of passes batched into one sort. Its shuffle files are freed before the next sort.
PASSES_PER_SORT = 3
TILE = 1024

# Approximate tile size for splitting an oversized run. Each task holds two tiles at a time.
RUN_TILE = 4096


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows by cosine similarity.

    Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector. ``recall`` is the
    minimum probability of finding a pair exactly at the threshold, regardless of local density.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1 or window < 1:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the window be 1 or more"
        )
    rows = deduplicate_by_id(vectors, "vec_id").select(
        F.col("vec_id").cast("long"), "embedding"
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    with scratch_tables(vectors.sparkSession) as keep:
        points = keep(
            rows.filter(is_finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        components = _find_components(points, threshold, window, recall, seed, keep)
        neighbor_counts = _count_neighbors(
            points.join(components, "id"), threshold, keep
        )

        exact_duplicates = keep(points.filter(F.col("copies") > 1))
        component = F.coalesce("component", "id")
        return store(
            rows.join(exact_duplicates, "embedding", "left")
            .select("vec_id", F.coalesce("id", "vec_id").alias("id"), "copies")
            .join(keep(neighbor_counts), "id", "left")
            .select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                (F.col("vec_id") == component).alias("kept"),
            )
        )


def required_passes(count: int, threshold: float, window: int, recall: float) -> int:
    """Return the passes needed for ``recall``, given that each finds pairs sharing a hash prefix."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bit_count(
        count, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _prefix_bit_count(count: int, window: int) -> int:
    """Return the hash prefix length that limits the average run to half a window of vectors."""
    return max(math.ceil(math.log2(max(2 * count, 1) / window)), 1)


def _find_components(
    points: DataFrame,
    threshold: float,
    window: int,
    recall: float,
    seed: int,
    keep: Store,
) -> DataFrame:
    """Return ``(id, component)`` for each point with at least one edge."""
    edges = points.sparkSession.range(0).select(
        F.col("id").alias("src"), F.col("id").alias("dst")
    )
    components, count = edges.toDF("id", "component"), points.count()

    def merge_components(edge_dfs: list[DataFrame]) -> bool:
        """Add the edges to the graph and return whether any components merged."""
        nonlocal edges, components
        if not edge_dfs:
            return False
        new_edges = reduce(DataFrame.union, edge_dfs)
        for endpoint in ("src", "dst"):
            new_edges = remap_values(new_edges, endpoint, components)
        new_edges = keep(new_edges.filter(F.col("src") != F.col("dst")).distinct())
        if new_edges.isEmpty():
            return False
        edges = edges.union(new_edges)
        components = smallest_reachable(edges).toDF("id", "component")
        return True

    passes = range(seed, seed + required_passes(count, threshold, window, recall))
    while True:
        pass_batches = list(batched(passes, PASSES_PER_SORT))
        merged = merge_components(
            [
                _find_sorted_neighbor_edges(points, batch, threshold, window, keep)
                for batch in pass_batches
            ]
        )
        labelled = keep(
            remap_values(
                points.withColumn("component", points.id), "component", components
            )
        )
        run_edges = [
            _find_oversized_run_edges(labelled, count, batch, threshold, window, keep)
            for batch in pass_batches
        ]
        merged |= merge_components(list(chain.from_iterable(run_edges)))
        if not merged:
            return components
        passes = range(passes.stop, passes.stop + PASSES_PER_SORT)


def _add_hash_codes(points: DataFrame, passes: Sequence[int]) -> DataFrame:
    """Return one row per point and ``pass``, with the vector's ``length`` and hash ``code``."""

    def compute_hash_codes(embeddings: pa.Array) -> pa.Array:
        vectors = _to_normalized_matrix(embeddings)
        shape = (vectors.shape[1], HASH_BITS)
        signs = [
            vectors @ np.random.default_rng(seed).standard_normal(shape) > 0
            for seed in passes
        ]
        codes = np.packbits(np.stack(signs, axis=1)).view(">i8").astype(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(passes), codes
        )

    return (
        points.withColumn(
            "codes", make_arrow_udf(compute_hash_codes, "array<long>")("embedding")
        )
        .withColumn("length", F.size("embedding"))
        .select("*", F.posexplode("codes").alias("pass", "code"))
    )


def _find_sorted_neighbor_edges(
    points: DataFrame, passes: Sequence[int], threshold: float, window: int, keep: Store
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting the sliding-window matches of the given passes."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's edges, plus its first and last rows for cross-partition matching."""
        partition_id = TaskContext.get().partitionId()
        head = None
        tail = None
        for buffer, edges in _iter_window_edges(batches, threshold, window):
            head = buffer[:window] if head is None or len(head) < window else head
            tail = buffer[-window:]
            yield from _build_task_output(edges, None, buffer.schema).to_batches()
        for side, rows in ((2 * partition_id, head), (2 * partition_id + 1, tail)):
            if rows is not None:
                yield from _build_task_output(rows, side, rows.schema).to_batches()

    def scan_boundary(rows: pa.Table) -> pa.Table:
        batches = rows.sort_by([(name, "ascending") for name in ORDER]).to_batches()
        return pa.concat_tables(
            edges for _, edges in _iter_window_edges(batches, threshold, window)
        )

    hashed = _add_hash_codes(points, passes).select(*ORDER, "embedding")
    schema = f"src long, dst long, side int, edge {hashed.schema.simpleString()}"
    sorted_points = hashed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    scan_output = keep(sorted_points.mapInArrow(scan_partition, schema))
    local_edges = scan_output.filter(F.isnull("side")).select("src", "dst")
    boundary_rows = scan_output.filter(F.isnotnull("side")).select("side", "edge.*")
    boundaries = list(
        _pair_partition_boundaries(
            dict(boundary_rows.groupBy("side").count().collect()), window
        )
    )
    if not boundaries:
        return local_edges
    boundaries = F.broadcast(
        points.sparkSession.createDataFrame(pa.Table.from_pylist(boundaries))
    )
    boundary_edges = (
        boundary_rows.join(boundaries, "side")
        .groupBy("seam")
        .applyInArrow(scan_boundary, "src long, dst long")
    )
    return local_edges.union(boundary_edges)


def _pair_partition_boundaries(
    sizes: dict[int, int], window: int
) -> Iterator[dict[str, int]]:
    """Pair each partition's head (an even ``side``) with enough preceding tails to fill a window."""
    heads = sorted(sizes)[::2]
    for index, head in enumerate(heads[1:], 1):
        yield {"side": head, "seam": head}
        remaining = window
        while index and remaining > 0:
            index -= 1
            yield {"side": heads[index] + 1, "seam": head}
            remaining -= sizes[heads[index] + 1]


def _build_task_output(
    rows: pa.Table, side: int | None, row_schema: pa.Schema
) -> pa.Table:
    """Convert edges or boundary rows to a common schema, since a task can only return one."""
    sides = pa.array([side] * len(rows), pa.int32())
    if side is None:
        columns = [*rows.columns, sides, pa.nulls(len(rows), pa.struct(row_schema))]
    else:
        columns = [pa.nulls(len(rows), pa.int64())] * 2 + [
            sides,
            rows.to_struct_array(),
        ]
    return pa.table(columns, ["src", "dst", "side", "edge"])


def _find_oversized_run_edges(
    points: DataFrame,
    count: int,
    passes: Sequence[int],
    threshold: float,
    window: int,
    keep: Store,
) -> Iterator[DataFrame]:
    """Yield ``(src, dst)`` edges between components that share a run larger than the window.

    The tiles of a run's largest component are numbered last and need no comparison with each other.
    Tile pairs are shuffled in rounds about the size of one sort, which keeps disk usage linear.
    """

    def compare_tiles(rows: pa.Table) -> pa.Table:
        vectors = _to_normalized_matrix(rows["embedding"].combine_chunks())
        tiles = rows["tile"].to_numpy()
        labels, label_indices = np.unique(
            rows["component"].to_numpy(), return_inverse=True
        )
        low, high = (
            np.flatnonzero(tiles == rows[name][0].as_py()) for name in ("low", "high")
        )
        roots = np.arange(len(labels))
        candidates = vectors[high].T
        for start in range(0, len(low), window):
            chunk = low[start : start + window]
            src, dst = np.nonzero(vectors[chunk] @ candidates >= threshold)
            row_roots = roots[label_indices]
            roots = _find_component_roots(
                len(labels), row_roots[chunk[src]], row_roots[high[dst]]
            )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(labels)))
        return pa.table({"src": labels[non_roots], "dst": labels[roots[non_roots]]})

    prefix = F.shiftrightunsigned("code", HASH_BITS - _prefix_bit_count(count, window))
    hashed = _add_hash_codes(points, passes).withColumn("prefix", prefix)
    size = F.col("size")
    largest = F.col("largest")
    tile = F.col("tile")
    outer = F.col("outer_tiles")
    inner = F.col("inner_tiles")
    oversized_runs = keep(
        hashed.groupBy(*RUN, "component")
        .agg(F.count("*").alias("rows"))
        .groupBy(*RUN)
        .agg(
            F.sum("rows").alias("size"),
            F.max(F.struct("rows", "component")).alias("largest"),
        )
        .filter((size > window) & (size > largest.rows))
        .withColumn("outer_tiles", F.ceil((size - largest.rows) / RUN_TILE))
        .withColumn("inner_tiles", F.ceil(largest.rows / RUN_TILE))
    )
    num_shuffle_rows = oversized_runs.agg(
        F.sum(size * outer + (size - largest.rows) * inner)
    ).first()[0]
    if not num_shuffle_rows:
        return
    in_largest = F.col("component") == largest.component
    id_hash = F.xxhash64("id")
    tile_id = F.when(in_largest, outer + F.pmod(id_hash, inner)).otherwise(
        F.pmod(id_hash, outer)
    )
    last_paired_tile = F.when(in_largest, outer).otherwise(outer + inner) - 1
    members = keep(
        skew_join(hashed, oversized_runs, RUN).select(
            *RUN,
            "component",
            "embedding",
            tile_id.alias("tile"),
            last_paired_tile.alias("last"),
        )
    )
    num_rounds = math.ceil(num_shuffle_rows / (PASSES_PER_SORT * count))
    for round_index in range(num_rounds):
        first = F.pmod(round_index - tile, F.lit(num_rounds))
        yield keep(
            members.filter(first <= F.col("last"))
            .withColumn(
                "partner",
                F.explode(F.sequence(first, "last", F.lit(num_rounds).cast("long"))),
            )
            .withColumns(
                {"low": F.least(tile, "partner"), "high": F.greatest(tile, "partner")}
            )
            .groupBy(*RUN, "low", "high")
            .applyInArrow(compare_tiles, "src long, dst long")
        )


def _iter_window_edges(
    batches: Iterable[pa.RecordBatch], threshold: float, window: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Slide a window over sorted rows, yielding the buffer and edges spanning its matching pairs."""
    buffer = None
    for batch in batches:
        for start in range(0, len(batch), window):
            chunk = pa.table(batch[start : start + window])
            buffer = (
                chunk if buffer is None else pa.concat_tables([buffer[-window:], chunk])
            )
            vectors = _to_normalized_matrix(buffer["embedding"].combine_chunks())
            offset = len(buffer) - len(chunk)
            earlier, later = np.nonzero(vectors @ vectors[offset:].T >= threshold)
            later += offset
            lengths = buffer["length"].to_numpy()
            ids = buffer["id"].to_numpy()
            is_valid_pair = (earlier < later) & (later - earlier <= window)
            is_valid_pair &= lengths[earlier] == lengths[later]
            roots = _find_component_roots(
                len(buffer), earlier[is_valid_pair], later[is_valid_pair]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(buffer)))
            yield buffer, pa.table(
                {"src": ids[non_roots], "dst": ids[roots[non_roots]]}
            )


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each of ``count`` nodes."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _count_neighbors(members: DataFrame, threshold: float, keep: Store) -> DataFrame:
    """Return ``(id, component, links)``; ``links`` counts matching rows, except exact duplicates."""

    def normalize(embeddings: pa.Array) -> pa.Array:
        vectors = _to_normalized_matrix(embeddings)
        lengths = pc.list_value_length(embeddings).to_numpy()
        non_padding = np.arange(vectors.shape[1]) < lengths[:, None]
        return pa.ListArray.from_arrays(
            counts_to_offsets(lengths), vectors[non_padding]
        )

    def count_tile_neighbors(tile: pa.Table) -> pa.Table:
        vectors = _to_normalized_matrix(tile["unit"].combine_chunks())
        ids, copies, in_core, is_query = (
            tile[name].to_numpy() for name in ("id", "copies", "in_core", "asks")
        )
        matches = (vectors[is_query] @ vectors[~is_query].T >= threshold) & (
            ids[is_query, None] != ids[~is_query]
        )
        counts = np.zeros(len(tile), np.int64)
        counts[is_query] = matches @ copies[~is_query]
        counts[~is_query] = (copies[is_query] @ matches) * in_core[~is_query]
        return tile.select(["id", "component"]).append_column("links", pa.array(counts))

    unit_vector = make_arrow_udf(normalize, "array<double>")("embedding").alias("unit")
    members = keep(members.select("id", "component", "copies", unit_vector))
    centroids = (
        members.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
        )
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    is_near_centroid = _dot("unit", "centre") > cos_half_angle * F.sqrt(
        _dot("centre", "centre")
    )
    with_centroids = skew_join(members, centroids, ["component"])
    members = keep(
        with_centroids.select(*members.columns, is_near_centroid.alias("in_core"))
    )
    in_core = F.col("in_core")
    sizes = members.groupBy("component").agg(
        F.sum(F.when(in_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(~in_core) / TILE).alias("rim_tiles"),
        F.ceil(F.count("*") / TILE).alias("tiles"),
    )
    members = keep(skew_join(members, sizes, ["component"]))

    def assign_tiles(
        rows: DataFrame, is_query: bool, bucket_col: str, explode_col: str
    ) -> DataFrame:
        return rows.withColumn(bucket_col, F.pmod(F.xxhash64("id"), bucket_col)).select(
            *("id", "component", "copies", "in_core", "unit", bucket_col),
            F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1)).alias(explode_col),
            F.lit(is_query).alias("asks"),
        )

    non_core_counts = (
        assign_tiles(members.filter(~in_core), True, "rim_tiles", "tiles")
        .unionByName(
            assign_tiles(
                members.filter(F.col("rim_tiles") > 0), False, "tiles", "rim_tiles"
            )
        )
        .groupBy("component", "rim_tiles", "tiles")
        .applyInArrow(count_tile_neighbors, "id long, component long, links long")
    )
    core_counts = members.filter(in_core).select(
        "id", "component", F.col("core_rows") - F.col("copies")
    )
    return (
        non_core_counts.union(core_counts)
        .groupBy("id", "component")
        .agg(F.sum("links").alias("links"))
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert valid vectors to a matrix of L2-normalized, zero-padded rows."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
