"""Detect and mask credentials, including those that can only be identified from context.

The three *base* kinds are always reported. Other matches are too weak on their own: ``pwd=x1y2`` or
a high-entropy string may be a false positive. Each match has a role in a credential (identifier,
secret or endpoint), and a weak match is reported only if a complementary match is nearby in the
same scope, that is, between the same blank lines. Endpoints are evidence only and never reported.

Span offsets are in code points and end-exclusive. Null text is treated as empty. Every row gets its
own result, including duplicate rows and rows with a null id. Other columns are not read, and empty
input gives an empty result.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.runtime import make_arrow_udf, store


class SecretPattern(NamedTuple):
    """A regex whose only capture group is the value, which needs at least ``min_length`` characters."""

    kind: str
    role: str
    expression: str
    min_length: int


IS = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_PATTERN = r"""([^\s"',;<>&\[\]]+)"""
SERVICE_PATTERN = "postgres|postgresql|mysql|mariadb|sqlserver|mongodb|redis|amqps?|ldaps?|s?ftp|ssh|smtp"

# The base kinds come first. Spans with the same start offset are listed in this order.
PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){IS}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", "identifier", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", "secret", r"([0-9a-f]{24,})", 24),
    SecretPattern(
        "named_secret",
        "secret",
        rf"(?:\b|_)(?i:password|passwd|passphrase|pass|pwd|pw|secret|key|auth){IS}{VALUE_PATTERN}",
        4,
    ),
    SecretPattern("url_password", "secret", r"://[^\s/:@]*:([^\s/@]+)@", 1),
    SecretPattern("random_string", "secret", r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
    SecretPattern(
        "account",
        "identifier",
        rf"(?:\b|_)(?i:user(?:_?name)?|login|uid|(?:client|app|account|key)_?s?id){IS}{VALUE_PATTERN}",
        2,
    ),
    SecretPattern("url_account", "identifier", r"://([^\s/:@]+):[^\s/@]+@", 1),
    SecretPattern("session_access", "identifier", r"\b(ASIA[A-Z0-9]{16})\b", 20),
    SecretPattern("service", "endpoint", rf"\b((?i:{SERVICE_PATTERN})://[^\s/]+)", 1),
    SecretPattern(
        "service", "endpoint", r"\b(https?://(?:api|auth|login|s3|[^\s/@]+@)[^\s/]+)", 1
    ),
    SecretPattern(
        "service",
        "endpoint",
        rf"(?:\b|_)(?i:host(?:name)?|server|endpoint){IS}{VALUE_PATTERN}",
        3,
    ),
)
BASE_KINDS = ("assign", "access", "hex")

# The roles that confirm a weak match of each role.
COMPLEMENTARY_ROLES = {"secret": ("identifier", "endpoint"), "identifier": ("secret",)}

SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*\n")
MIN_BITS_PER_CHARACTER = 3.5
MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "pattern": pa.int32(),
            "scope": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
            "span_start": pa.int64(),
        }
    )
)


def find_secrets(docs: DataFrame, max_distance: int = 300) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end, value_start)``, for each row.

    Spans are sorted by start. An ``assign`` span covers the whole assignment, including the name.
    Two matches are nearby if their values are at most ``max_distance`` characters apart.
    """
    span_type = "struct<kind: string, start: long, end: long, value_start: long>"
    empty_spans = F.array().cast(f"array<{span_type}>")
    return (
        docs.select("doc_id", _row_key())
        .join(_spans_by_key(docs, max_distance), "key", "left")
        .select("doc_id", F.coalesce("spans", empty_spans).alias("spans"))
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", max_distance: int = 300
) -> DataFrame:
    """Return all rows, replacing each contiguous run of detected values in ``text`` with ``mask``.

    Assignment names are kept. Texts with no candidate secret pass through unchanged, with no shuffle.
    """

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                row_spans and _mask_spans(text, row_spans, mask)
                for text, row_spans in pairs
            ],
            pa.string(),
        )

    is_candidate = make_arrow_udf(_may_contain_secrets, "boolean")(sanitize_text())
    candidates = store(docs.where(is_candidate))
    masked_text = make_arrow_udf(mask_batch, "string")(
        sanitize_text("row.text"), "spans"
    )
    masked_docs = (
        candidates.select(F.struct("*").alias("row"), _row_key())
        .join(_spans_by_key(candidates, max_distance), "key", "left")
        .select(
            F.col("row")
            .withField("text", F.coalesce(masked_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )
    return docs.where(~is_candidate).union(masked_docs)


def confirm_weak_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``max_distance``.

    Uses a binned interval join. Matches with the same role and bin are first merged into one
    bounding interval. The search window around a weak match is wider than a bin, so it overlaps
    that interval only if it overlaps one of its matches. This produces a few rows per candidate
    and avoids a quadratic join on texts with many candidates.
    """
    bin_width = max(max_distance, 1)

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / bin_width), F.floor(end / bin_width))
        ).alias("bin")

    start, end = F.col("start"), F.col("end")
    merged_intervals = (
        matches.select("*", explode_bins(start, end))
        .groupBy("key", "scope", "bin", _pattern_attribute("role").alias("role"))
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    complements = [
        F.lit(list(COMPLEMENTARY_ROLES.get(pattern.role, ()))) for pattern in PATTERNS
    ]
    return (
        matches.where(F.col("pattern") >= len(BASE_KINDS))
        .select("*", explode_bins(start - max_distance, end + max_distance))
        .withColumn("role", F.explode(F.array(*complements)[F.col("pattern")]))
        .join(merged_intervals, ["key", "scope", "bin", "role"])
        .where(
            (F.col("first") <= end + max_distance)
            & (F.col("last") >= start - max_distance)
        )
        .select(*matches.columns)
        .distinct()
    )


def find_matches(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(pattern, scope, start, end)`` per match, skipping weak ones covered by earlier ones."""
    scope_breaks = [match.end() for match in SCOPE_BREAK_PATTERN.finditer(text)]
    covered = bytearray(len(text))
    for pattern_index, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern.expression, text, re.ASCII):
            start, end = match.span(1)
            if end - start < pattern.min_length:
                continue
            if pattern.kind == "random_string" and not _has_high_entropy(match[1]):
                continue
            if pattern.role != "endpoint":
                if pattern.kind not in BASE_KINDS and covered.find(0, start, end) < 0:
                    continue
                covered[start:end] = b"\1" * (end - start)
            yield pattern_index, bisect_right(scope_breaks, start), start, end


def _find_matches_with_span_starts(text: str) -> list[tuple[int, int, int, int, int]]:
    """Return each match with its span start appended. An ``assign`` span starts at the name."""
    assignments = re.finditer(PATTERNS[0].expression, text, re.ASCII)
    name_starts = {match.start(1): match.start() for match in assignments}
    return [
        (pattern, scope, start, end, name_starts[start] if pattern == 0 else start)
        for pattern, scope, start, end in find_matches(text)
    ]


def _spans_by_key(docs: DataFrame, max_distance: int) -> DataFrame:
    def scan_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _may_contain_secrets(texts).to_pylist())
        results = [
            _find_matches_with_span_starts(text.as_py()) if is_candidate else None
            for text, is_candidate in pairs
        ]
        return pa.array(results, MATCHES_TYPE)

    scan_udf = make_arrow_udf(scan_batch, from_arrow_type(MATCHES_TYPE).simpleString())
    scanned = docs.select(_row_key(), scan_udf(sanitize_text()).alias("parts"))
    matches = store(scanned.select("key", F.inline("parts")))
    reported = matches.where(F.col("pattern") < len(BASE_KINDS)).union(
        confirm_weak_matches(matches, max_distance)
    )
    span = F.struct(
        "span_start",
        "pattern",
        "end",
        "start",
        _pattern_attribute("kind").alias("kind"),
    )
    fields = {
        "kind": "kind",
        "start": "span_start",
        "end": "end",
        "value_start": "start",
    }
    spans = F.transform(
        F.sort_array(F.collect_set(span)),
        lambda match: F.struct(
            *(match[field].alias(name) for name, field in fields.items())
        ),
    )
    return store(reported.groupBy("key").agg(spans.alias("spans")))


def _row_key() -> Column:
    """Build a join key that distinguishes different texts even if their ids are null or equal."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def _pattern_attribute(name: str) -> Column:
    return F.lit([getattr(pattern, name) for pattern in PATTERNS])[F.col("pattern")]


def _may_contain_secrets(texts: pa.Array) -> pa.Array:
    """Prefilter texts with a single linear-time regex search that has no false negatives."""
    expressions = [
        p.expression for p in PATTERNS if p.role == "secret" or p.kind in BASE_KINDS
    ]
    return pc.match_substring_regex(texts, "|".join(expressions))


def _has_high_entropy(value: str) -> bool:
    if not all(
        re.search(char_class, value) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_BITS_PER_CHARACTER


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    segments, masked_end = [], 0
    for start, end in sorted((span["value_start"], span["end"]) for span in spans):
        if start > masked_end or not segments:
            segments += [text[masked_end:start], mask]
        masked_end = max(masked_end, end)
    return "".join([*segments, text[masked_end:]])
