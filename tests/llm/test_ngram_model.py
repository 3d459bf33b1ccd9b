import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from shopsignal.llm import ngram_model, packets, queries, queries_sql
from shopsignal.llm.elias_fano import EliasFano, build_trie, walk_trie
from shopsignal.llm.ngram_model import PROBABILITIES, NgramModel, quantise
from shopsignal.llm.runtime import bucketed_tables
from shopsignal.llm.text import distinct_rows
from shopsignal.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    query_documents,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, rows, settings


def reference_scores(
    train_texts: list, texts: list, discount: float, strength: float
) -> list[float]:
    """Score texts with a dictionary-based reference implementation of the n-gram model."""

    def extract_ngrams(text):
        tokens = [None, None, *split_words(text, lower=True), None]
        return [
            (((b,), (a, b)), word) for a, b, word in zip(tokens, tokens[1:], tokens[2:])
        ]

    counts = Counter()
    successors = defaultdict(Counter)
    for contexts, word in (
        ngram for text in train_texts for ngram in extract_ngrams(text)
    ):
        counts[word] += 1
        for context in contexts:
            successors[context][word] += 1
    smoothed_total = counts.total() + len(counts) + 1

    def probability(contexts, word):
        result = (counts[word] + 1) / smoothed_total
        for seen in filter(None, map(successors.get, contexts)):
            terms = np.array(
                [max(seen[word], 1) - discount, strength + discount * len(seen)]
            )
            discounted_prob, backoff = PROBABILITIES[
                quantise(terms / (seen.total() + strength))
            ]
            result = discounted_prob * (word in seen) + backoff * result
        return min(result, 1.0)

    return [
        sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


def test_sample_matches_sql_and_ngrams_outperform_unigrams_on_held_out_texts(
    spark, shop_dir
):
    table = read_sample_table(shop_dir)
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    result = queries.document_likelihoods(spark, shop_dir).toArrow()
    expected = query_documents(
        table.append_column("held_out", pa.array(is_held_out)),
        queries_sql.UNIGRAM_SCORES,
    )
    assert_same_rows(rows(result.drop_columns("score")), expected)
    held_out = result.to_pandas().query("held_out")
    assert held_out.score.sum() > held_out.base_score.sum()


@pytest.mark.parametrize("fan_out", [packets.FAN_OUT, 2], ids=["direct", "relayed"])
def test_scores_match_reference_implementation(spark, tmp_path, monkeypatch, fan_out):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    # Skewed input: one bigram is a third of the tokens, and its contexts are spread across shards.
    train_texts = [
        prose(seed, 40, 60).replace(" w1", " of the w1") for seed in range(60)
    ]
    train_texts += ["of the " * 400, *EDGE_CASE_TEXTS[:-1]]
    texts = [
        *train_texts[:5],
        prose(99, 80, 90),
        "OF THE w1 of of unseen the",
        *EDGE_CASE_TEXTS,
    ]
    model_dir = str(tmp_path / "a model")
    train_docs = documents(
        spark, [*enumerate(train_texts), (0, train_texts[0]), (None, "no id")]
    )
    NgramModel.train(train_docs, model_dir, discount=0.7, strength=1.0)
    scores = NgramModel.load(spark, model_dir).score(documents(spark, enumerate(texts)))
    expected = enumerate(reference_scores(train_texts, texts, 0.7, 1.0))
    assert_same_rows(scores.select("doc_id", "score"), expected)


@pytest.mark.parametrize("fan_out", [packets.FAN_OUT, 2], ids=["direct", "relayed"])
def test_train_writes_scores_for_training_documents(
    spark, tmp_path, monkeypatch, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    monkeypatch.setattr(ngram_model, "LOOKUP_ROWS", 100)
    texts = [prose(seed, 40, 60).replace(" w1", " of the w1") for seed in range(60)]
    texts += ["of the " * 400, None, "", *EDGE_CASE_TEXTS]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    scores_path = str(tmp_path / "its scores")
    model = NgramModel.train(
        docs, str(tmp_path / "model"), 0.7, 1.0, scores_to=scores_path
    )
    scored = spark.read.parquet(scores_path).drop("wave")
    expected = enumerate(reference_scores(texts, texts, 0.7, 1.0))
    assert_same_rows(scored.select("doc_id", "score"), expected)
    assert sorted(rows(scored)) == sorted(rows(model.score(docs)))


def test_likelihoods_tokenize_each_document_once(spark, tmp_path, monkeypatch):
    original_split = Vocabulary._split
    tokenized_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def _split(self, batches):
            for block in original_split(self, batches):
                tokenized_count.add(len(block[0]))
                yield block

    monkeypatch.setattr(ngram_model, "Vocabulary", CountingVocabulary)
    texts = [*(prose(seed, 40, 60) for seed in range(30)), None, ""]
    docs = documents(spark, [*enumerate(texts), *enumerate(texts), (None, "no id")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scored = queries.document_likelihoods(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in scored) == list(range(len(texts)))
    assert {row.held_out for row in scored} == {False, True}
    assert tokenized_count.value == len(texts)


def test_cogroup_with_replies_does_not_shuffle_token_blocks(
    spark, tmp_path, monkeypatch
):
    original_apply = PandasCogroupedOps.applyInArrow
    plans = []

    def apply_and_capture_plan(*args):
        plans.append(get_physical_plan(cogrouped := original_apply(*args)))
        return cogrouped

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_and_capture_plan)
    texts = [*(prose(seed, 40, 60) for seed in range(30)), *EDGE_CASE_TEXTS[:-1]]
    docs = documents(spark, [*enumerate(texts), *enumerate(texts), (None, "no id")])
    tables_before = spark.catalog.listTables()
    scores_path = str(tmp_path / "scores")
    # Use small batches to produce several blocks per task and per bucket.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        model = NgramModel.train(
            docs, str(tmp_path / "model"), 0.7, 1.0, scores_to=scores_path
        )
        results = [spark.read.parquet(scores_path), model.score(docs)]

    for scored in results:
        expected = enumerate(reference_scores(texts, texts, 0.7, 1.0))
        assert_same_rows(scored.select("doc_id", "score"), expected)
    # Token blocks are the left side of each cogroup, so they appear first in the plan.
    assert {re.search("Exchange|FileScan", plan)[0] for plan in plans} == {"FileScan"}
    assert spark.catalog.listTables() == tables_before


def test_bucketed_table_cleans_up_upstream_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return set(
            re.findall(r"shuffle_\w+\.data", disk_manager.getAllBlocks().mkString(" "))
        )

    files_before = list_shuffle_files()
    with bucketed_tables(spark, "id") as materialize:
        for stored in materialize(spark.range(9).repartition(2)):
            assert_same_rows(stored, zip(range(9)))
        assert list_shuffle_files() <= files_before


def test_likelihoods_return_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_likelihoods(spark, str(tmp_path)).collect() == []


def test_train_and_score_handle_empty_input(spark, tmp_path):
    model = NgramModel.train(documents(spark, []), str(tmp_path))
    assert rows(model.score(documents(spark, [(1, "a b")]))) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(documents(spark, [])).collect() == []


def test_probability_quantisation_has_bounded_relative_error():
    exact = np.logspace(-4, 0, 500)
    assert np.allclose(PROBABILITIES[quantise(exact)], exact, rtol=0.07, atol=0)


@pytest.mark.parametrize("count, top", [(1, 1), (3, 2**62), (512, 40), (5000, 10**9)])
def test_elias_fano_finds_values_and_successors(count, top):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(top, size=count))
    encoded = EliasFano.encode(values)
    assert encoded.nbytes < count * (2.5 + math.log2(max(top / count, 1))) / 8 + 64
    sequence = EliasFano(encoded)
    for size in (1, 1, 1, 2, 300):
        indices = rng.integers(count, size=size)
        targets = rng.integers(top, size=size)
        assert (sequence.take(indices) == values[indices]).all()
        expected = np.minimum(np.searchsorted(values, targets), count - 1)
        assert (
            np.stack(sequence.successor(targets)) == [expected, values[expected]]
        ).all()


@pytest.mark.parametrize("stride", [1, 2**30])
def test_trie_lookup_finds_exactly_the_stored_rows(stride):
    rng = np.random.default_rng(0)
    stored, _ = distinct_rows(stride * rng.integers(20, size=(3, 2000)))
    lookup_keys = stride * rng.integers(22, size=(3, 2000))
    row_indices = {tuple(row): index for index, row in enumerate(stored.T.tolist())}
    actual = walk_trie(build_trie(stored), lookup_keys)[-1]
    assert actual.tolist() == [
        row_indices.get(tuple(row), -1) for row in lookup_keys.T.tolist()
    ]
