import math

import numpy as np
import pyarrow as pa

from shopsignal.llm import embedding_dedup
from shopsignal.llm.embedding_dedup import cluster_embeddings, required_passes
from shopsignal.llm.runtime import store
from tests.llm.corpora import min_component_ids, add_conflicting_columns
from tests.support import assert_same_rows, settings


def create_embeddings_df(spark, records):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    labels = min_component_ids(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(n, int(adjacency[n].sum()), labels[n], labels[n] == n) for n in labels]


def test_clusters_and_neighbor_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 50)
    randn = np.random.default_rng(3).standard_normal
    base_vectors = randn((1200, 32))
    angles = np.arange(12)[:, None] * 0.25
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:200] + 0.32 * randn((200, 32)),
            base_vectors[200] + 0.05 * randn((300, 32)),
            base_vectors[201] + 0.22 * randn((150, 32)),
            np.repeat(base_vectors[199:203], 40, axis=0),
            np.cos(angles) * base_vectors[204] + np.sin(angles) * base_vectors[205],
        ]
    ).astype(np.float32)
    expected = brute_force_dedup(vectors)
    result = cluster_embeddings(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        window=64,
        recall=0.9999,
    )
    assert_same_rows(result, expected)


def test_finds_edges_in_dense_region_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RUN_TILE", 60)
    randn = np.random.default_rng(5).standard_normal
    vectors = np.concatenate([randn((2000, 64)), 3 + randn((1000, 64))]).astype(
        np.float32
    )
    expected = brute_force_dedup(vectors)
    assert sum(not is_canonical for *_, is_canonical in expected) > 20
    result = cluster_embeddings(
        create_embeddings_df(spark, enumerate(vectors.tolist())), window=16
    )
    assert_same_rows(result, expected)


def test_window_spans_multiple_small_range_partitions(spark):
    randn = np.random.default_rng(7).standard_normal
    base_vectors = randn((60, 64))
    rows = enumerate(
        np.concatenate([base_vectors, base_vectors + 0.2 * randn((60, 64))]).tolist()
    )
    embeddings_df = spark.createDataFrame(rows, "id long, embedding array<double>")
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        edges = embedding_dedup._find_sorted_neighbor_edges(
            embeddings_df, [0], 0.95, 120, store
        ).collect()
    assert {tuple(sorted(edge)) for edge in edges} == {(n, n + 60) for n in range(60)}


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    records = [
        *enumerate(2 * invalid),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
    ]
    records += [
        (21, [1e-30, 0.0]),
        (22, [3e38, 1e37]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24)]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert_same_rows(cluster_embeddings(create_embeddings_df(spark, records)), expected)


def test_required_passes_grow_slowly_with_row_count():
    passes = [required_passes(10**power, 0.95, 256, 0.99) for power in (3, 6, 9)]
    assert passes == sorted(set(passes)) and passes[-1] < 60


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).collect() == []
