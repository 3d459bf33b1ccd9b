import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.llm import mixing, queries
from shopsignal.llm.runtime import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan, rows, settings


def test_allocation_redistributes_excess_within_limits():
    weights = np.array([5.0, 2, 1, 0])
    limits = np.array([10.0, 50, 100, 9])
    assert mixing.allocate_by_weight(100, weights, limits).tolist() == [10, 50, 40, 0]
    assert mixing.allocate_by_weight(999, weights, limits).tolist() == [10, 50, 100, 0]


def test_standard_mix_meets_targets_and_is_deterministic(spark, shop_dir):
    plan = queries.source_mix(spark, shop_dir).toArrow()
    sizes = [
        (d["doc_id"], len(split_words(d["text"])))
        for d in read_sample_table(shop_dir).to_pylist()
    ]
    assert_same_rows(rows(plan.select(["doc_id", "size"])), sizes)
    table = plan.to_pandas()
    sources = table.groupby("source").agg(
        {"taken": "sum", "target": "max", "source_size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * table["size"].sum())
    assert (sources.target <= 2 * sources.source_size).all()
    assert np.allclose(sources.taken, sources.target, rtol=0.01)
    assert set(table.copies) == {0, 1, 2}

    repartitioned = spark.read.parquet(f"{shop_dir}/documents.parquet").repartition(5)
    rerun_plan = mixing.plan_mix(repartitioned, **queries.STANDARD_MIX).select(
        "doc_id", "copies"
    )
    assert_same_rows(rerun_plan, rows(plan.select(["doc_id", "copies"])))


@pytest.mark.parametrize("weight", [2.0, 2.5])
def test_sampling_rates_preserve_language_share_within_rate_cap(spark, weight):
    rng = random.Random(2)
    records = [
        (
            doc_id,
            prose(0, rng.randint(20, 60)),
            source,
            "de" if rng.random() < share else "en",
        )
        for doc_id, (source, share) in enumerate([("a", 0.7), ("b", 0.1)] * 700)
    ]
    docs = documents(spark, records)
    weight_fn = mixing.weights_by_source({"a": weight, "b": 1})
    plan = mixing.plan_mix(docs, weight_fn, balance=[F.col("lang") == "de"])
    table = plan.toArrow().to_pandas().sort_values("doc_id")
    is_german = np.array([row[3] == "de" for row in records])
    in_a = table.source == "a"
    shares = table["size"] / table["size"].sum()
    sampled_shares = shares * table.rate
    assert sampled_shares[in_a].sum() == pytest.approx(weight / (weight + 1), rel=1e-5)
    min_german_share = sampled_shares[in_a].sum() - 2 * shares[in_a & ~is_german].sum()
    expected_share = max(shares[is_german].sum(), min_german_share)
    assert sampled_shares[is_german].sum() == pytest.approx(expected_share, abs=0.01)
    assert table.rate.max() <= 2


def test_large_sources_meet_targets_and_broadcast_avoids_shuffling_text(
    spark, monkeypatch
):
    rng = random.Random(3)
    lengths = [min(int(rng.paretovariate(1.2)), 5000) for _ in range(30_000)]
    records = [
        (doc_id, "w " * size, "aab"[doc_id % 3]) for doc_id, size in enumerate(lengths)
    ]
    docs = store(documents(spark, records))
    weight_fn = mixing.cyclic_weights(1)
    plan = mixing.plan_mix(docs, weight_fn).toArrow().to_pandas()
    sampled_sizes = (plan.copies * plan["size"]).groupby(plan.source).sum()
    assert np.allclose(
        sampled_sizes, plan.groupby("source").target.max(), rtol=0, atol=2
    )
    assert ((plan.copies - plan.rate).abs() < 1).all()

    expected = [(doc_id,) for doc_id in np.repeat(plan.doc_id, plan.copies)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for broadcast_limit, is_shuffled in [(4 * mixing.BALANCERS, False), (0, True)]:
            monkeypatch.setattr(mixing, "MAX_BROADCAST_OVERRULED", broadcast_limit)
            mixed = mixing.mix_documents(docs, weight_fn).select("doc_id")
            assert ("hashpartitioning" in get_final_plan(mixed)) == is_shuffled
            assert_same_rows(mixed, expected)


def test_handles_edge_case_rows(spark):
    records = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (20, "b c", None),
        (20, "b c", None),
        (21, None, "silent"),
        (None, "no id", "a"),
    ]
    docs = documents(spark, records)
    mixed = mixing.mix_documents(docs, mixing.cyclic_weights(5, 2, 1), budget=3)
    assert mixed.columns == docs.columns
    expected = {
        (doc_id,)
        for doc_id, text, _ in records
        if doc_id is not None and split_words(text)
    }
    assert_same_rows(mixed.select("doc_id"), 2 * list(expected))


def test_copy_counts_of_identical_documents_round_both_up_and_down(spark):
    docs = documents(spark, [(doc_id, "a b c", "s") for doc_id in range(40)])
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(1), budget=1.5)
    assert_same_rows(plan.groupBy("copies").count(), [(1, 20), (2, 20)])


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.plan_mix(documents(spark, []), mixing.cyclic_weights(1)).collect() == []
    )
