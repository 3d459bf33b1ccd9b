"""Build each document's set of word shingles, ordered by ascending document frequency.

A shingle is identified by a 56-bit hash. Its *key* prefixes the hash with the log of its document
frequency, so sorting keys puts the rarest first. Shingles unique to one document cannot be in any
intersection; they count towards its set size but are not stored.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.packets import (
    BLOCK_BYTES,
    PACKETS,
    ShuffleRoute,
    bucket_count,
    gather,
)
from shopsignal.llm.text import (
    WordSpans,
    count_flags,
    counts_to_offsets,
    parent_indices,
    run_offsets,
    mix64,
    slice_texts,
)

HASH_BITS = 56
SHINGLES_PER_BUCKET = 1 << 19

# Sample one in PROBE_EVERY shingles to detect hot keys that would skew a bucket. These are spread
# over all buckets and ranked by sampled frequency. This affects load balancing, never the results.
PROBE_EVERY = 256
MIN_PROBES = 4
MAX_HOT_SHINGLES = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, or none if empty.
    """
    words = WordSpans(pc.ascii_lower(texts))
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    hashes = (words.windows(width, counts)[1] >> np.uint64(64 - HASH_BITS)).view(
        np.int64
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_starts = run_offsets(hashes, parent_indices(counts))[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, size, digest, probes)``. Digests match if and only if the sets are equal."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _iter_shingle_blocks(batches, width):
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(hashes[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            is_probe = (
                hashes.view(np.uint64) + np.repeat(mix64(ids), sizes)
            ) % PROBE_EVERY == 0
            probes = pa.ListArray.from_arrays(
                counts_to_offsets(count_flags(is_probe, offsets)), hashes[is_probe]
            )
            columns = [ids, sizes, pa.array(digests, pa.binary()), probes]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "probes"])

    return docs.mapInArrow(
        summarize_batches, "doc_id long, size long, digest binary, probes array<long>"
    )


def build_ordered_sets(
    docs: DataFrame,
    summaries: DataFrame,
    selected_docs: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return ``(doc_id, size, keys, prefix)`` for the ``selected_docs`` that may have a near-duplicate.

    ``keys`` holds the sorted keys of the shingles shared with other documents, as 64-bit integers.
    Any two sets that meet the similarity threshold share a key in their ``prefix``.
    """
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    buckets = bucket_count(docs, total_shingles, SHINGLES_PER_BUCKET)
    route = ShuffleRoute(buckets)
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(summaries)
    )

    def get_hot_frequencies(hashes: np.ndarray) -> np.ndarray:
        hot_hashes, frequencies = hot_shingles.value
        indices = np.searchsorted(hot_hashes, hashes)
        return np.where(hot_hashes[indices] == hashes, frequencies[indices], 0)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _iter_shingle_blocks(batches, width):
            order = np.argsort(hashes)
            hashes = hashes[order]
            ids = np.repeat(ids, np.diff(offsets))[order]
            target_buckets = hashes % buckets
            is_hot = get_hot_frequencies(hashes) > 0
            target_buckets[is_hot] = _hash_to_bucket(ids[is_hot], buckets)
            yield from route.send(target_buckets, hashes, ids).to_batches()

    def rank_shared_shingles(packets: pa.Table) -> pa.Table:
        (hashes, ids), _ = gather(packets)
        order = np.argsort(hashes)
        hashes, ids = hashes[order], ids[order]
        runs = run_offsets(hashes)
        estimate = get_hot_frequencies(hashes[runs[:-1]])
        counts = np.diff(runs)
        frequency = np.repeat(np.where(estimate > 0, estimate, counts), counts)
        shared = np.flatnonzero(frequency > 1)
        rank = np.minimum(3 * np.log2(frequency[shared]), 127).astype(np.int64)
        return route.send(
            _hash_to_bucket(ids[shared], buckets), hashes[shared], ids[shared], rank
        )

    def assemble_sets(packets: pa.Table, documents: pa.Table) -> pa.Table:
        schema = {"doc_id": pa.int64(), "size": pa.int64(), "keys": pa.binary()}
        schema = pa.schema(schema | {"prefix": pa.list_(pa.int64())})
        if not len(packets):
            return schema.empty_table()
        (hashes, ids, rank), _ = gather(packets)
        order = np.argsort(ids)
        keys = (rank << HASH_BITS | hashes)[order]
        ids = ids[order]
        doc_ids = documents["doc_id"].to_numpy()
        sizes = documents["size"].to_numpy()
        starts = np.searchsorted(ids, doc_ids)
        ends = np.searchsorted(ids, doc_ids, "right")
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = ends - starts - min_overlap + 1
        candidates = np.flatnonzero(prefix_lengths > 0)
        key_sets = [np.sort(keys[starts[index] : ends[index]]) for index in candidates]
        prefixes = [
            key_set[:length]
            for key_set, length in zip(key_sets, prefix_lengths[candidates])
        ]
        packed = [key_set.tobytes() for key_set in key_sets]
        return pa.table(
            [doc_ids[candidates], sizes[candidates], packed, prefixes], schema=schema
        )

    shuffled = route.deliver(docs.mapInArrow(partition_shingles, PACKETS))
    shared = route.deliver(
        shuffled.groupBy("bucket").applyInArrow(rank_shared_shingles, PACKETS)
    )
    documents = selected_docs.select(
        _hash_to_bucket(F.col("doc_id"), buckets).alias("bucket"), "doc_id", "size"
    )
    return (
        shared.groupBy("bucket")
        .cogroup(documents.groupBy("bucket"))
        .applyInArrow(
            assemble_sets, "doc_id long, size long, keys binary, prefix array<long>"
        )
    )


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in slice_texts(batch["text"], BLOCK_BYTES):
            texts = batch["text"][block]
            hashes, offsets = zip(
                *(shingle_sets(texts[chunk], width) for chunk in slice_texts(texts))
            )
            sizes = np.concatenate(list(map(np.diff, offsets)))
            yield batch["doc_id"][block].to_numpy(), np.concatenate(
                hashes
            ), counts_to_offsets(sizes)


def _find_frequent_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and estimated frequencies of hot shingles, with a trailing sentinel."""
    hot_shingles = (
        summaries.select(F.explode("probes").alias("hash"))
        .groupBy("hash")
        .count()
        .filter(F.col("count") >= MIN_PROBES)
        .orderBy(F.desc("count"), "hash")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("hash")
    )
    hashes, probe_counts = (column.to_numpy() for column in hot_shingles.columns)
    return np.append(hashes, 1 << HASH_BITS), np.append(probe_counts * PROBE_EVERY, 0)


def _hash_to_bucket[Ids: (Column, np.ndarray)](ids: Ids, buckets: int) -> Ids:
    """Hash document ids to buckets, with identical results in Spark and NumPy."""
    prime = 2**31 - 1
    return (ids % prime + prime) * 950_706_376 % prime % buckets
