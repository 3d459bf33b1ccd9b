"""Skew-tolerant running aggregates over each key's ordered rows.

A standard window function sorts all rows of a key in one task. This module samples the input to
detect skewed keys and range-partitions their rows into blocks of roughly equal size. The window
function runs within each block, and one partial aggregate per block carries the running value
across block boundaries. Sampling only affects where the boundaries fall, never the result.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopsignal.functions.epoch import column
from shopsignal.session import materialize, shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.shopsignal.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 2_500
SAMPLES_PER_BLOCK = 16

# Blocks are hash-partitioned, so several per partition are needed to balance the load.
BLOCKS_PER_PARTITION = 8
SKEW_THRESHOLD_BLOCKS = 5

# Limits the size of the block boundaries and partial aggregates, the only data that is broadcast.
MAX_BLOCKS = 200_000


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. ``merge`` combines two partial results, nearest to the row first."""

    value: Column
    gather: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ordered: bool = False


def nearest_non_null(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null value."""
    return RunningAggregate(
        column(value), partial(F.last, ignorenulls=True), F.coalesce, ordered=True
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(column(value), F.max, F.greatest)


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum that is 0 over an empty window frame."""
    return RunningAggregate(
        column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def target_block_rows(df: DataFrame, row_count: int) -> int:
    """Return the target number of rows per block, a fraction of the average partition size."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS)))
    num_blocks = min(BLOCKS_PER_PARTITION * shuffle_partitions(spark), MAX_BLOCKS)
    return max(min_rows, -(-row_count // num_blocks))


def constant_key(non_null_col: str) -> Column:
    """Return a constant key column ``_all`` that, unlike a literal, is not optimized away."""
    return F.isnull(non_null_col).alias("_all")


def bisect(
    df: DataFrame,
    output_col: str,
    predicate: Callable[[Column], Column],
    max_length: int,
) -> DataFrame:
    """Add the length of a sorted array's prefix that satisfies ``predicate``, using binary search.

    ``predicate`` takes an index and must be false or null past the prefix, which has at most
    ``max_length`` entries. Do not filter on the result: Spark would inline every step into the filter.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        index = F.expr(f"{output_col} + {(1 << bit) - 1}")
        df = df.withColumn(
            output_col, F.when(predicate(index), index + 1).otherwise(F.col(output_col))
        )
    return df


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys a timeline would split (fewer than ``MAX_BLOCKS``), or None if there are none."""
    boundaries, _ = _find_block_boundaries(df, keys, order=keys)
    return None if boundaries is None else boundaries.select(*keys)


@dataclass(frozen=True)
class Timeline:
    """The rows of each key in ascending ``order``. Chained scans share one shuffle."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        proxy_df: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``, whose key and order columns must not be null.

        If ``keys`` is empty, all rows form one group. The input is counted and sampled eagerly; if
        it is expensive to compute, pass a cheaper ``proxy_df`` with a similar distribution of key
        and order values.
        """
        proxy_df = df if proxy_df is None else proxy_df
        if not keys:
            df, proxy_df = (
                input_df.select("*", constant_key(order[0]))
                for input_df in (df, proxy_df)
            )
            keys = ["_all"]
        boundaries, max_boundaries = _find_block_boundaries(proxy_df, keys, order)
        if boundaries is None:
            return cls(df, tuple(keys), tuple(order), is_cut=False)
        blocked = _assign_blocks(df, keys, order, boundaries, max_boundaries)
        return cls(blocked, tuple(keys), tuple(order), is_cut=True)

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_all", "_oversized", "_block")

    def for_many_scans(self) -> "Timeline":
        """Materialize the skewed keys' rows so scans don't reread the input to aggregate blocks."""
        if not self.is_cut:
            return self
        block_defaults = {"_oversized": F.lit(False), "_block": F.lit(0)}
        non_skewed = self.blocked.filter(~F.col("_oversized")).withColumns(
            block_defaults
        )
        return replace(
            self,
            blocked=non_skewed.union(materialize(self.blocked.filter("_oversized"))),
        )

    def before(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add columns aggregated over the key's preceding rows, excluding the current row."""
        return self._scan(aggregates, F.asc, F.max_by)

    def after(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add columns aggregated over the key's following rows, excluding the current row."""
        return self._scan(aggregates, F.desc, F.min_by)

    def _scan(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable,
        last_by: Callable,
    ) -> "Timeline":
        partition_cols = (
            [*self.keys, "_oversized", "_block"] if self.is_cut else list(self.keys)
        )
        block_window = _preceding_window(partition_cols, map(direction, self.order))
        df = self.blocked.withColumns(
            {
                name: agg.gather(agg.value).over(block_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_cut:
            merged_cols = {
                name: agg.merge(F.col(name), F.lit(None))
                for name, agg in aggregates.items()
            }
            return replace(self, blocked=df.withColumns(merged_cols))

        def aggregate_block(agg: RunningAggregate) -> Column:
            if not agg.ordered:
                return agg.gather(agg.value)
            return last_by(
                agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order))
            )

        cross_block_window = _preceding_window(self.keys, [direction("_block")])
        carryover = (
            self.blocked.filter("_oversized")
            .groupBy(*partition_cols)
            .agg(
                *(aggregate_block(agg).alias(name) for name, agg in aggregates.items())
            )
            .select(
                *partition_cols,
                F.struct(
                    *(
                        agg.gather(F.col(name)).over(cross_block_window).alias(name)
                        for name, agg in aggregates.items()
                    )
                ).alias("_carried"),
            )
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        result = df.join(F.broadcast(carryover), partition_cols, "left").withColumns(
            merged_cols
        )
        return replace(self, blocked=result.select(*df.columns))


def _preceding_window(
    partition_cols: Sequence[str], order: Iterable[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _find_block_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each skewed key's sorted block boundaries and the maximum boundary count per key."""
    row_count = df.count()
    block_rows = target_block_rows(df, row_count)
    if row_count < SKEW_THRESHOLD_BLOCKS * block_rows:
        return None, 0
    stride = min(SAMPLES_PER_BLOCK, block_rows)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    boundaries = (
        df.select(*keys, F.struct(*order).alias("_position"))
        .sample(fraction=stride / block_rows, seed=0)
        .withColumn("_place", row_number)
        .filter(F.col("_place") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .filter(F.size("_cuts") >= SKEW_THRESHOLD_BLOCKS)
    )
    # Collect the boundaries once, since recomputing the sample could change them.
    arrow_table = boundaries.toArrow()
    if arrow_table.num_rows == 0:
        return None, 0
    max_boundaries = max(len(positions) for positions in arrow_table["_cuts"])
    return (
        df.sparkSession.createDataFrame(arrow_table, boundaries.schema),
        max_boundaries,
    )


def _assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a block index equal to the number of boundaries at or before it."""
    joined = df.join(F.broadcast(boundaries), list(keys), "left").withColumn(
        "_at", F.struct(*order)
    )
    blocked = bisect(
        joined,
        "_block",
        lambda index: F.get("_cuts", index) <= F.col("_at"),
        max_boundaries,
    )
    return blocked.select(
        *df.columns, F.isnotnull("_cuts").alias("_oversized"), "_block"
    )
