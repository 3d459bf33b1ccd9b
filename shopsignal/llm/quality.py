"""Rule-based document quality filtering and host blocking.

Each document is checked against a set of rules. Failures are aggregated per host, and each host's
failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so that a
host is not blocked on a small sample. A document is kept if it passes every rule and its host is
not blocked.

Null text is treated as empty and fails as too short. Rows without a host are evaluated on the
document rules only. Every row is evaluated and counted, including duplicates and rows with a null
id. Other columns are not read, and empty input produces empty output.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.runtime import apply_text_udf, store
from shopsignal.llm.text import (
    WordSpans,
    count_flags,
    hash_spans,
    parent_indices,
    mix64,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 3

# Lower and upper bounds on the prior strength, as a pseudo-count of documents per host.
PRIOR_STRENGTH_RANGE = (5.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is blocked if its smoothed failure rate, minus ``host_confidence`` standard deviations,
    exceeds both ``max_host_rate`` and the corpus-wide failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_capital_percent: int = 60
    max_mean_word_length: float = 20.0
    max_host_rate: float = 0.5
    host_confidence: float = 2.0

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Map each rule name to a predicate that is true if ``metrics`` violates the rule."""
        return {
            "too_short": metrics.n_words < self.min_words,
            "repeated_words": 100 * metrics.n_repeat_words
            > self.max_repeat_percent * metrics.n_words,
            "repeated_lines": 100 * metrics.n_dup_lines
            > self.max_dup_line_percent * metrics.n_lines,
            "symbols": metrics.n_symbols > self.max_symbols_per_word * metrics.n_words,
            "capitals": 100 * metrics.n_capitals
            > self.max_capital_percent * metrics.word_chars,
            "long_words": metrics.word_chars
            > self.max_mean_word_length * metrics.n_words,
        }

    def any_failure(self, metrics: Column) -> Column:
        return reduce(or_, self.failures(metrics).values())


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``failed_rules``, host status and ``kept``.

    ``host_col`` names a column of URLs, host names or source labels. The text is scanned once.
    """
    metrics_df = store(docs.select("doc_id", *_host_and_metric_columns(host_col)))
    host_status_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_rate", "host_blocked"
    )
    metrics = F.col("measures")
    failed_rules = [
        F.when(failed, name) for name, failed in rules.failures(metrics).items()
    ]
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return metrics_df.join(host_status_df, "host", "left").select(
        "doc_id",
        "measures.*",
        F.array_compact(F.array(*failed_rules)).alias("failed_rules"),
        "host",
        "host_rate",
        is_blocked.alias("host_blocked"),
        (~rules.any_failure(metrics) & ~is_blocked).alias("kept"),
    )


def filter_quality_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all their original columns.

    Metrics are computed twice, which is cheaper than shuffling the text to join it to the results.
    """
    host_status_df = evaluate_hosts(
        docs.select(*_host_and_metric_columns(host_col)), rules
    )
    blocked_hosts_df = store(host_status_df.where("host_blocked").select("host"))
    return (
        docs.select(F.struct("*").alias("row"), *_host_and_metric_columns(host_col))
        .where(~rules.any_failure(F.col("measures")))
        .join(blocked_hosts_df, "host", "left_anti")
        .select("row.*")
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failures by rule, ``host_rate`` and ``host_blocked``."""
    metrics = F.col("measures")
    host_counts_df = store(
        metrics_df.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(rules.any_failure(metrics)).alias("failed"),
            *(
                F.count_if(failed).alias(name)
                for name, failed in rules.failures(metrics).items()
            ),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts_df)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failed") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_confidence * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return host_counts_df.withColumns(
        {
            "host_rate": rate,
            "host_blocked": lower_bound > max(rules.max_host_rate, prior_mean),
        }
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and strength (alpha + beta).

    Uses the method of moments. Only between-host variance beyond binomial noise weakens the prior.
    """
    documents = F.col("documents").cast("double")
    failed = F.col("failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq_rates = host_counts_df.agg(
        F.count("*"),
        *map(F.sum, (documents, failed, documents**2, failed**2 / documents)),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or mean in (0.0, 1.0):
        return mean, max_strength
    excess_chi2 = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    dispersion_scale = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    if excess_chi2 <= 0 or dispersion_scale <= 0:
        return mean, max_strength
    return mean, min(
        max(dispersion_scale / excess_chi2 - 1, min_strength), max_strength
    )


def extract_host(address: Column) -> Column:
    """Extract the lower-case host from a URL or host name, without ``www.``; null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?(?:www\.)?([^/:?#]*)"
    return F.nullif(
        F.regexp_extract(F.lower(address.cast("string")), pattern, 1), F.lit("")
    )


def measure_texts(texts: pa.Array) -> pa.StructArray:
    words = WordSpans(texts)
    data, offsets = words.data, words.text_offsets
    n_lines, n_dup_lines = _count_lines(words)
    columns = [
        words.counts,
        np.diff(offsets) - count_flags(~words.in_word | (data & 0xC0 == 0x80), offsets),
        count_flags(IS_SYMBOL[data], offsets),
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
        count_flags((data >= ord("A")) & (data <= ord("Z")), offsets),
    ]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def _host_and_metric_columns(host_col: str) -> list[Column]:
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = apply_text_udf(measure_texts, sanitize_text(), schema)
    return [extract_host(F.col(host_col)).alias("host"), metrics.alias("measures")]


def _count_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.text_offsets)
    keys = hash_spans(words.data, starts, ends) + mix64(
        parent_indices(np.diff(offsets))
    )
    return np.diff(offsets), count_flags(
        pd.Series(keys).duplicated().to_numpy(), offsets
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngram_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    ngram_starts, hashes = words.windows(REPEAT_WINDOW, ngram_counts)
    keys = hashes + np.repeat(mix64(np.arange(len(ngram_counts))), ngram_counts)
    repeated_starts = ngram_starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return count_flags(is_covered, words.offsets)
