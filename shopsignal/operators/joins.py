"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A lookup table that was just aggregated on the join key would skip its shuffle,
    disabling that optimization. Null-safe equality partitions on different expressions than the
    aggregation, which forces the shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def remap_values(df: DataFrame, col_name: str, mapping_df: DataFrame) -> DataFrame:
    """Remap a column using a two-column ``(old, new)`` table, leaving unmapped values unchanged."""
    joined = skew_join(df, mapping_df.toDF(col_name, "_label"), [col_name], "left")
    return joined.withColumn(col_name, F.coalesce("_label", col_name)).drop("_label")
