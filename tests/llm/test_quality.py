import numpy as np
import pytest

from shopsignal.llm import quality, queries, queries_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    query_documents,
)
from tests.support import assert_same_rows, create_df, rows


def test_metrics_match_sql_and_clean_documents_are_kept(spark, shop_dir):
    result = queries.document_quality(spark, shop_dir).toArrow()
    expected = query_documents(
        read_sample_table(shop_dir), queries_sql.QUALITY_MEASURES
    )
    assert_same_rows(rows(result.select(range(7))), expected)
    labelled = result.join(
        read_sample_table(shop_dir, "labels"), "doc_id", join_type="inner"
    )
    for row in labelled.to_pylist():
        assert row["kept"] == (row["quality"] == 1 and not row["base_failed"])


def test_computes_metrics_for_every_edge_case_row(spark):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")])
    result = quality.evaluate_quality(docs).select(
        "doc_id", *quality.METRIC_COLUMNS[:5]
    )
    expected = query_documents(docs.toArrow(), queries_sql.QUALITY_MEASURES)
    assert_same_rows(result, [row[:6] for row in expected])


def test_host_is_blocked_only_with_sufficient_evidence(spark):
    hosts = {
        "https://www.Spam.example/a?b": (4, 60),
        "unlucky.example": (1, 2),
        None: (2, 30),
    }
    hosts |= {f"good{i}.example": (30, 2) for i in range(8)}
    texts = [
        (text, host)
        for host, (num_clean, num_spam) in hosts.items()
        for text in [prose(seed, 60) for seed in range(num_clean)]
        + ["buy now " * 40] * num_spam
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    evaluated = quality.evaluate_quality(docs)
    assert rows(evaluated.filter("host_blocked").select("host").distinct()) == [
        ("spam.example",)
    ]

    expected_ids = [
        (doc_id,)
        for doc_id, (text, host) in enumerate(texts)
        if "buy" not in text and "Spam" not in str(host)
    ]
    assert_same_rows(evaluated.filter("kept").select("doc_id"), expected_ids)
    filtered = quality.filter_quality_documents(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select("doc_id"), expected_ids)


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    hosts = create_df(
        spark, zip(sizes.tolist(), failures.tolist()), "documents bigint, failed bigint"
    )
    assert quality.fit_beta_prior(hosts) == pytest.approx((0.2, 20), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
