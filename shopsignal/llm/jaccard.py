"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Implements PPJoin+ (Xiao et al., 2008). With shingles sorted by ascending frequency, two similar
documents must share a shingle within a short prefix. Documents are joined on their prefix shingles,
candidate pairs are pruned by length, positional and suffix filters, and each remaining pair is
verified once.

Clustering only needs connected components, so pairs that are already connected are skipped. Each
document is first compared with one *pivot*, which connects a cluster of near-duplicates with one
comparison per member. Only pairs that still span different components are then enumerated, so no
edge between components is missed. ``find_jaccard_pairs`` does not use this optimization: it
verifies every candidate and returns every edge.

Text that is null or has no words has an empty shingle set and matches nothing. Rows with a null id
are dropped, and the rest are deduplicated by id. Other columns are not read, and empty input yields
empty output.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import (
    deduplicate_by_id,
    smallest_reachable,
    select_document_texts,
)
from shopsignal.llm.runtime import Store, make_arrow_udf, scratch_tables, store
from shopsignal.llm.shingles import summarize_shingle_sets, build_ordered_sets
from shopsignal.operators.joins import skew_join, remap_values

# Pivot rounds repeat while they find new edges and the unresolved pairs per posting exceed this.
OPEN_PAIRS_PER_POSTING = 8

# Each shingle's posting list is split into tiles of about this many documents for the self-join.
TILE = 1024
SUFFIX_DEPTH = 2

POSTING = ["doc_id", "size", "max_partner", "component"]


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest document id in the connected component.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = select_document_texts(docs)
    with scratch_tables(docs.sparkSession) as keep:
        summaries = keep(summarize_shingle_sets(texts, width))
        canonical_docs = keep(
            summaries.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), F.min("size").alias("size"))
        )
        sets = keep(
            build_ordered_sets(texts, summaries, canonical_docs, width, exact_threshold)
        )
        components = _find_components(sets, exact_threshold, keep)
        canonical_lookup = canonical_docs.select(
            "digest", F.col("doc_id").alias("original")
        )
        assignments = skew_join(summaries, canonical_lookup, ["digest"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("original", "doc_id").alias("component_id"),
        )
        return store(remap_values(assignments, "component_id", components))


def find_jaccard_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of canonical documents and a ``(doc_id, original)`` mapping.

    Pairs are ``(src, dst)`` with ``src < dst``. Documents with identical shingle sets match each
    other, and the one with the smallest id is their canonical document (``original``). A document
    with no words maps to itself. A cluster of n distinct near-duplicates has up to n^2/2 pairs.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = select_document_texts(docs)
    with scratch_tables(docs.sparkSession) as keep:
        summaries = keep(summarize_shingle_sets(texts, width))
        canonical_lookup = keep(
            summaries.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("original"), F.min("size").alias("size"))
        )
        canonical_docs = canonical_lookup.withColumnRenamed("original", "doc_id")
        sets = keep(
            build_ordered_sets(texts, summaries, canonical_docs, width, exact_threshold)
        )
        postings = keep(
            _filter_active_postings(_build_prefix_postings(sets, exact_threshold))
        )
        tested_pairs = sets.select("doc_id", "doc_id").toDF("src", "dst").limit(0)
        candidates = keep(
            _generate_remaining_pairs(postings, tested_pairs, exact_threshold)
        )
        assignments = skew_join(
            summaries, canonical_lookup.drop("size"), ["digest"], "left"
        ).select("doc_id", F.coalesce("original", "doc_id").alias("original"))
        return store(_verify(candidates, sets, exact_threshold)), store(assignments)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    clusters = cluster_by_jaccard(docs, width, threshold)
    duplicate_ids = store(
        clusters.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return unique_docs.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def suffix_bound(left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_DEPTH) -> int:
    """Return an upper bound on the overlap of two sorted sets.

    Both sets are split recursively at the median of ``left``.
    """
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(left) // 2
    split = int(right.searchsorted(left[mid]))
    found = int(split < len(right) and right[split] == left[mid])
    head_bound = suffix_bound(left[:mid], right[:split], depth - 1)
    return (
        head_bound
        + found
        + suffix_bound(left[mid + 1 :], right[split + found :], depth - 1)
    )


def _find_components(sets: DataFrame, threshold: Fraction, keep: Store) -> DataFrame:
    """Return ``(node, component)`` for each shingle set with at least one match."""
    empty_edges = sets.sparkSession.range(0).select(
        F.col("id").alias("src"), F.col("id").alias("dst")
    )
    tested_pairs, edges, components = (
        empty_edges,
        empty_edges,
        empty_edges.toDF("node", "component"),
    )

    def verify_and_merge(pairs: DataFrame) -> bool:
        """Verify new pairs, merge the components they connect and return whether any matched."""
        nonlocal tested_pairs, edges, components
        pairs = keep(pairs)
        if pairs.isEmpty():
            return False
        new_edges = keep(_verify(pairs, sets, threshold))
        tested_pairs = tested_pairs.union(pairs.select("src", "dst"))
        if new_edges.isEmpty():
            return False
        edges = edges.union(new_edges)
        components = smallest_reachable(edges)
        return True

    postings = keep(_filter_active_postings(_build_prefix_postings(sets, threshold)))
    pair_budget = OPEN_PAIRS_PER_POSTING * postings.count()
    while verify_and_merge(_generate_pivot_pairs(postings, tested_pairs, threshold)):
        postings = keep(
            _filter_active_postings(remap_values(postings, "component", components))
        )
        if (
            _exclude_pivot_component(postings).agg(F.sum("members")).first()[0] or 0
        ) <= pair_budget:
            break
    verify_and_merge(_generate_remaining_pairs(postings, tested_pairs, threshold))
    return components


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one posting per document and prefix shingle.

    The overlap of two sets is at most the number of shingles from their first shared shingle
    onwards. ``max_partner`` is the largest set size for which that overlap can still meet the
    threshold, and is used by the positional filter.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.col("size")
    min_overlap = F.call_function(
        "div", size * numerator + denominator - 1, F.lit(denominator)
    )
    max_overlap = min_overlap + F.size("prefix") - 1 - F.col("place")
    max_partner = (
        F.call_function(
            "div", max_overlap * (numerator + denominator), F.lit(numerator)
        )
        - size
    )
    return sets.select("*", F.posexplode("prefix").alias("place", "shingle")).select(
        "shingle",
        "doc_id",
        size,
        max_partner.alias("max_partner"),
        F.col("doc_id").alias("component"),
    )


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that could still merge two components, adding their shingle's pivot and count.

    The pivot is the document in which the shingle comes earliest relative to set size, making it
    the most representative of the near-duplicates.
    """
    postings = postings.select("shingle", *POSTING)
    slack = (F.col("max_partner") / F.col("size")).alias("slack")
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            F.max(F.struct(slack, *POSTING)).alias("pivot"),
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max("max_partner").alias("largest"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    return (
        skew_join(postings, shingle_stats, ["shingle"])
        .filter(
            (F.col("smallest") <= F.col("max_partner"))
            & (F.col("size") <= F.col("largest"))
        )
        .select("shingle", *POSTING, "pivot", "members")
    )


def _exclude_pivot_component(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("component") != F.col("pivot.component"))


def _is_candidate_pair(other: Column, threshold: Fraction) -> Column:
    """Return whether two postings of the same shingle pass the length and positional filters."""
    size = F.col("size")
    min_size = F.least(size, other.size)
    max_size = F.greatest(size, other.size)
    return (
        (min_size * threshold.denominator >= max_size * threshold.numerator)
        & (other.size <= F.col("max_partner"))
        & (size <= other.max_partner)
    )


def _generate_pivot_pairs(
    postings: DataFrame, tested_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each document with the most representative untested pivot outside its component."""
    pivot = F.col("pivot")
    candidates = (
        _exclude_pivot_component(postings)
        .filter(_is_candidate_pair(pivot, threshold))
        .groupBy("doc_id", *_edge_columns(pivot))
        .agg(F.max(pivot.slack).alias("slack"), F.min("shingle").alias("shingle"))
    )
    return (
        candidates.join(tested_pairs, ["src", "dst"], "left_anti")
        .groupBy("doc_id")
        .agg(F.max(F.struct("slack", "src", "dst", "shingle")).alias("best"))
        .groupBy("best.src", "best.dst")
        .agg(F.min("best.shingle").alias("shingle"))
    )


def _generate_remaining_pairs(
    postings: DataFrame, tested_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all untested candidate pairs that span two components.

    At least one document in every such pair is outside the pivot's component.
    """
    num_tiles = F.ceil(F.col("members") / TILE)
    other = F.col("other")
    tile = F.pmod(F.xxhash64("doc_id"), num_tiles).alias("tile")
    tiled_postings = postings.select("shingle", tile, F.struct(*POSTING).alias("other"))
    # Pairs entirely outside the pivot's component appear twice; emit from the lower component only.
    should_emit = (other.component == F.col("pivot.component")) | (
        other.component > F.col("component")
    )
    return (
        _exclude_pivot_component(postings)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .join(tiled_postings, ["shingle", "tile"])
        .filter(should_emit & _is_candidate_pair(other, threshold))
        .groupBy(*_edge_columns(other))
        .agg(F.min("shingle").alias("shingle"))
        .join(tested_pairs, ["src", "dst"], "left_anti")
    )


def _edge_columns(other: Column) -> list[Column]:
    doc_ids = "doc_id", other.doc_id
    return [F.least(*doc_ids).alias("src"), F.greatest(*doc_ids).alias("dst")]


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``(src, dst)`` pairs that pass the suffix filter and meet the Jaccard threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator

    def is_similar(shingle: int, total_size: int, *packed_sets: bytes) -> bool:
        left, right = (np.frombuffer(keys, np.int64) for keys in packed_sets)
        min_overlap = -(-total_size * numerator // (numerator + denominator))
        left_pos = left.searchsorted(shingle)
        right_pos = right.searchsorted(shingle)
        if (
            min(left_pos, right_pos) + suffix_bound(left[left_pos:], right[right_pos:])
            < min_overlap
        ):
            return False
        return len(np.intersect1d(left, right, assume_unique=True)) >= min_overlap

    def verify_batch(*columns: pa.Array) -> pa.Array:
        results = [
            is_similar(*(value.as_py() for value in pair)) for pair in zip(*columns)
        ]
        return pa.array(results, pa.bool_())

    for side in ("src", "dst"):
        side_sets = sets.select("doc_id", "size", "keys").toDF(
            side, f"{side}_size", f"{side}_keys"
        )
        pairs = pairs.join(side_sets, side)
    total_size = F.col("src_size") + F.col("dst_size")
    is_match = make_arrow_udf(verify_batch, "boolean")(
        "shingle", total_size, "src_keys", "dst_keys"
    )
    return pairs.filter(is_match).select("src", "dst")
