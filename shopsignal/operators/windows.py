"""Counts and top-N rankings over sliding windows.

An event belongs to a range of consecutive windows, called its *span*. Events are pre-aggregated by
key and span, which reduces even a skewed key to one row per slide. Totals are then computed as a
running sum over span boundaries, so rows are never shuffled once per window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import LONG_MAX, column, floor_div, saturating_add
from shopsignal.operators.ranking import top_k
from shopsignal.session import fixed_partitions

# The running sum restarts after this many window lengths to limit the rows sorted per bucket.
SPAN_LENGTHS_PER_BUCKET = 16

# At or above this many windows per event, too few spans are identical for per-span ranking to help.
WINDOW_FANOUT_THRESHOLD = 24

# Maximum number of pruning thresholds to broadcast. Buckets without one are ranked in full.
MAX_BARS = 500_000


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``size`` seconds, starting every ``slide`` seconds.

    Window index ``k`` covers ``[k * slide, k * slide + size)`` in epoch seconds.
    """

    size: int
    slide: int

    def __post_init__(self):
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, got slide {self.slide}, size {self.size}"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows an event can belong to."""
        return -(-self.size // self.slide)

    def first(self, seconds: Column | str) -> Column:
        """Return the index of the first window that ends after the given time."""
        return floor_div(saturating_add(seconds, -self.size), self.slide) + 1

    def last(self, seconds: Column | str) -> Column:
        """Return the index of the last window that starts at or before the given time."""
        return floor_div(seconds, self.slide)

    def end_ms(self, index: Column | str = "window") -> Column:
        return ((column(index) * self.slide + self.size) * 1000).alias("window_end")

    def number(self, end_ms: Column | str) -> Column:
        """Return the index of the window that ends at the given epoch millisecond."""
        return floor_div(column(end_ms) - self.size * 1000, self.slide * 1000)

    def spanned(self, df: DataFrame, seconds: Column | str) -> DataFrame:
        """Add the indices of each row's ``first`` and ``last`` window.

        Rows are dropped if their time is null or if their window ends, in milliseconds, would
        overflow 64 bits.
        """
        max_seconds = LONG_MAX // 1000 - self.size
        valid_df = df.filter(column(seconds).between(-max_seconds, max_seconds))
        return valid_df.withColumns(
            {"first": self.first(seconds), "last": self.last(seconds)}
        )

    def assign(self, df: DataFrame, seconds: Column | str) -> DataFrame:
        """Explode each row into one row per ``window``. Use only when the overlap is small."""
        return explode_windows(self.spanned(df, seconds))


def tumbling(size: int) -> SlidingWindows:
    return SlidingWindows(size, size)


def count_spans(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events per key and span as ``cnt``."""
    return events.groupBy(*keys, "first", "last").agg(F.count("*").alias("cnt"))


def explode_windows(spans: DataFrame) -> DataFrame:
    return spans.withColumn("window", F.explode(F.sequence("first", "last"))).drop(
        "first", "last"
    )


def sum_overlapping_spans(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum overlapping spans into disjoint spans, omitting those whose totals are all zero."""

    def make_delta(position: Column, sign: int) -> Column:
        return F.struct(
            position.alias("at"),
            *((F.col(name) * sign).alias(name) for name in measures),
        )

    bucketed_spans = _split_spans(spans, windows.overlap * SPAN_LENGTHS_PER_BUCKET)
    boundary_deltas = F.array(
        make_delta(F.col("first"), 1), make_delta(F.col("last") + 1, -1)
    )
    # Use a fixed partition count because this small shuffle expands into many rows downstream.
    deltas = bucketed_spans.select(
        *keys, "stretch", F.inline(boundary_deltas)
    ).repartition(fixed_partitions(spans.sparkSession), *keys, "stretch")
    window_spec = Window.partitionBy(*keys, "stretch").orderBy("at")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span_totals = deltas.select(
        *keys,
        F.col("at").alias("first"),
        (F.lead("at").over(window_spec) - 1).alias("last"),
        *(F.sum(name).over(cumulative_spec).alias(name) for name in measures),
    )
    is_nonzero = reduce(or_, (F.col(name) != 0 for name in measures))
    return span_totals.filter((F.col("first") <= F.col("last")) & is_nonzero)


def window_counts(spans: DataFrame, windows: SlidingWindows, key: str) -> DataFrame:
    """Return ``(key, window_end, cnt)`` for every window in which a key occurs."""
    return explode_windows(sum_overlapping_spans(spans, windows, [key])).select(
        key, windows.end_ms(), "cnt"
    )


def top_per_window(
    spans: DataFrame, windows: SlidingWindows, key: str, n: int
) -> DataFrame:
    """Return ``(window_end, rank, key, cnt)`` for the top ``n`` keys by count; lower keys win ties."""
    span_totals = sum_overlapping_spans(spans, windows, [key])
    order = [F.desc("cnt"), key]
    if windows.overlap < WINDOW_FANOUT_THRESHOLD:
        ranked = rank_span_totals(span_totals, order, n)
    else:
        candidates = _prune_candidates(span_totals, spans, windows.overlap // 2, key, n)
        ranked = top_k(explode_windows(candidates), ["window"], order, n)
    return ranked.select(windows.end_ms(), "rank", key, "cnt")


def rank_span_totals(
    span_totals: DataFrame, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of :func:`sum_overlapping_spans` per ``window``, with their ``rank``.

    A row outranked by ``n`` others with the same span cannot reach the top ``n`` in any of its
    windows, so it is pruned before the spans are exploded.
    """
    candidates = top_k(span_totals, ["first", "last"], order, n).drop("rank")
    return top_k(explode_windows(candidates), ["window"], order, n)


def _prune_candidates(
    span_totals: DataFrame, spans: DataFrame, bucket_size: int, key: str, n: int
) -> DataFrame:
    """Drop span totals that cannot reach the top ``n``, before they are exploded into windows.

    A span covering a whole bucket of windows counts in each of them, giving a lower bound on its
    key's count in that bucket. The n-th highest lower bound is the bucket's threshold (``bar``):
    any smaller count is outranked by ``n`` keys in every window of the bucket.
    """
    lower_bounds = (
        _split_spans(spans, bucket_size)
        .filter(F.col("last") - F.col("first") + 1 == bucket_size)
        .groupBy("stretch", key)
        .agg(F.sum("cnt").alias("bar"))
    )
    top_bounds = top_k(lower_bounds, ["stretch"], [F.desc("bar")], n)
    thresholds = (
        top_bounds.filter(F.col("rank") == n).select("stretch", "bar").limit(MAX_BARS)
    )
    joined = _split_spans(span_totals, bucket_size).join(
        F.broadcast(thresholds), "stretch", "left"
    )
    return joined.filter(F.col("cnt") >= F.zeroifnull("bar")).select(
        *span_totals.columns
    )


def _split_spans(spans: DataFrame, bucket_size: int) -> DataFrame:
    """Split spans at multiples of ``bucket_size`` and add the bucket index as ``stretch``."""
    bucket = F.col("stretch")
    bucket_range = F.sequence(
        floor_div("first", bucket_size), floor_div("last", bucket_size)
    )
    return spans.withColumn("stretch", F.explode(bucket_range)).withColumns(
        {
            "first": F.greatest("first", bucket * bucket_size),
            "last": F.least("last", (bucket + 1) * bucket_size - 1),
        }
    )
