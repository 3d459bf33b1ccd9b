"""Probabilistic data structures: HyperLogLog sketches and Bloom filters."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each HyperLogLog sketch has 2**14 registers: at most 8 KiB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

BLOOM_FILTER = "words bigint, word bigint, bits bigint"

# About 21 bits per value, for a false positive rate below 0.2%.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 7


def distinct_sketch(value: Column | str) -> Column:
    return F.hll_sketch_agg(value, SKETCH_PRECISION)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count of the union of a group's sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def bloom_filter(df: DataFrame, col_name: str) -> DataFrame:
    """Build a blocked Bloom filter of a column's values, stored as a table of 64-bit words.

    All bits for a value fall in one word (Putze et al., 2007). The filter can therefore be built
    with an aggregation and probed with a join, and never has to fit on one machine.
    """
    values = df.select(col_name).dropna()
    cardinality = values.agg(F.approx_count_distinct(col_name)).first()[0]
    num_words = F.lit(cardinality // VALUES_PER_WORD + 1).cast("long")
    return values.groupBy(
        num_words.alias("words"), _word_index(col_name, num_words)
    ).agg(F.bit_or(_bit_mask(col_name)).alias("bits"))


def might_contain(
    df: DataFrame, col_name: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Flag Bloom filter matches in ``output_col``, with rare false positives but no false negatives."""
    size_row = bloom_df.select("words").first()
    num_words = F.lit(size_row["words"] if size_row else 1)
    is_match = (
        F.col("bits").bitwiseAND(_bit_mask(col_name)).eqNullSafe(_bit_mask(col_name))
    )
    joined = df.select("*", _word_index(col_name, num_words)).join(
        bloom_df, "word", "left"
    )
    return joined.select(*df.columns, is_match.alias(output_col))


def _word_index(col_name: str, num_words: Column) -> Column:
    return F.pmod(F.xxhash64(col_name), num_words).alias("word")


def _bit_mask(col_name: str) -> Column:
    """Set one bit per 6-bit slice of a second hash; a shift uses only the lowest six bits."""
    position_hash = F.xxhash64(col_name, F.lit(1))
    one = F.lit(1).cast("long")
    bits = (
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(position_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(BITS_PER_VALUE)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
