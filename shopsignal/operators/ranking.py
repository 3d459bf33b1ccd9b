"""Top-k ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles at
    most ``k`` rows per task.
    """
    if k < 1:
        raise ValueError(f"the number of ranks must be at least 1, not {k}")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, breaking ties by lowest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]
