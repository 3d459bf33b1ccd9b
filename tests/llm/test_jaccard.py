import random
from itertools import combinations

import numpy as np
import pytest

from shopsignal.llm import jaccard, packets, queries, queries_sql, shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    min_component_ids,
    prose,
    read_sample_table,
    query_documents,
    split_words,
)
from tests.support import assert_same_rows


def build_shingles_and_edges(
    texts: dict[int, str | None], width: int, percent: int
) -> tuple[dict, list]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(min(len(words), max(len(words) - width + 1, 1)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return shingle_sets, edges


def brute_force_dedup(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    shingle_sets, edges = build_shingles_and_edges(texts, width, percent)
    component_ids = min_component_ids(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"edit{rng.randrange(3)}"]
    return " ".join(words)


def test_sample_clusters_match_sql(spark, shop_dir):
    expected = query_documents(
        read_sample_table(shop_dir), queries_sql.SIMILAR_DOCUMENTS
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(queries.similar_documents(spark, shop_dir), expected)


@pytest.mark.parametrize(
    "width, percent, relayed", [(4, 85, False), (2, 80, False), (5, 80, True)]
)
def test_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, percent, relayed
):
    if relayed:
        monkeypatch.setattr(packets, "FAN_OUT", 4)
        monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 4000)
    monkeypatch.setattr(jaccard, "TILE", 7)
    monkeypatch.setattr(shingles, "MIN_PROBES", 1)
    rng = random.Random(width)
    texts = [prose(seed, length) for seed, length in enumerate([30, 60, 90, 90, 150])]
    for _ in range(400):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 4), rng))
    texts = {7 * i - 900: text for i, text in enumerate(texts + 2 * EDGE_CASE_TEXTS)}
    result = jaccard.cluster_by_jaccard(
        documents(spark, texts.items()), width, percent / 100
    )
    assert_same_rows(result, brute_force_dedup(texts, width, percent))


def test_each_pair_of_canonical_documents_is_listed_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 7)
    rng = random.Random(0)
    # Synthetic data: randomly edited prose that forms chains, cliques and exact duplicates.
    texts = [prose(seed, length) for seed, length in enumerate([30, 90, 150])]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    texts += [f"{texts[2]} own{i}" for i in range(30)]
    texts = {7 * i - 900: text for i, text in enumerate(texts + 2 * EDGE_CASE_TEXTS)}
    sets, edges = build_shingles_and_edges(texts, 5, 80)
    canonical_ids = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    expected = [
        (a, b) for a, b in edges if canonical_ids[a] == a and canonical_ids[b] == b
    ]
    assert len(texts) < len(expected) < len(edges)
    pairs, members = jaccard.find_jaccard_pairs(documents(spark, texts.items()))
    assert_same_rows(pairs, expected)
    assert_same_rows(members, list(canonical_ids.items()))


def test_empty_input_returns_no_pairs(spark):
    assert [
        df.collect() for df in jaccard.find_jaccard_pairs(documents(spark, []))
    ] == [[], []]


def test_large_near_duplicate_cluster_verifies_about_one_pair_per_document(
    spark, monkeypatch
):
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.select("src", "dst").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    words = prose(1, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(3000)
    ]
    clusters = jaccard.cluster_by_jaccard(documents(spark, enumerate(texts)))
    assert_same_rows(clusters.groupBy("component_id").count(), [(0, 3000)])
    assert len(verified_pairs) == len(set(verified_pairs)) < 2 * len(texts)


def test_exact_threshold_and_duplicate_ids(spark):
    letters = list("abcdefghij")
    texts = [
        (1, letters),
        (2, letters[:8]),
        (3, letters[3:]),
        (3, letters[3:]),
        (None, letters),
    ]
    docs = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in texts])
    deduplicated = jaccard.drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), [(1,), (3,)])


def test_suffix_bound_is_a_selective_upper_bound_on_overlap():
    rng = np.random.default_rng(0)
    for _ in range(300):
        left, right = (
            np.unique(rng.integers(40, size=rng.integers(30))) for _ in range(2)
        )
        assert jaccard.suffix_bound(left, right) >= len(np.intersect1d(left, right))
    assert jaccard.suffix_bound(np.arange(100), np.arange(100, 200)) < 30


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).collect() == []
