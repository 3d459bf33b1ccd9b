"""Feed delivery quality: late, duplicate and missing messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import elapsed, floor_div, to_millis
from shopsignal.operators.arrival import with_high_water_mark
from shopsignal.operators.timeline import Timeline, running_max, total
from shopsignal.session import materialize
from shopsignal.sources.catalog import ALLOWED_LATENESS, read_table

# Lag percentiles to report, in thousandths.
LAG_PERCENTILES = {"p95_lag_ms": 950, "p99_lag_ms": 990, "p999_lag_ms": 999}


def measure_lags(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(feed, seq, event_time_ms, lag_ms)``, measuring lag from the feed's high-water mark."""

    def normalize_feed(feed_name: str, events: DataFrame) -> DataFrame:
        has_millis = "event_time_ms" in events.columns
        event_time_ms = (
            F.col("event_time_ms") if has_millis else to_millis("event_time")
        )
        return events.select(
            F.lit(feed_name).alias("feed"), "seq", event_time_ms.alias("event_time_ms")
        )

    all_events = reduce(
        DataFrame.union, (normalize_feed(*feed) for feed in feeds.items())
    ).dropna()
    lag = F.greatest(elapsed("event_time_ms", "high_water"), F.lit(0)).alias("lag_ms")
    return with_high_water_mark(all_events, "event_time_ms", ["feed"]).select(
        *all_events.columns, lag
    )


def filter_late_events(
    lags: DataFrame, allowed_lateness: Mapping[str, int] = ALLOWED_LATENESS
) -> DataFrame:
    """Return events whose lag exceeds their feed's ``allowed_lateness``, given in seconds."""
    lateness_by_feed = F.create_map(
        *(F.lit(part) for entry in allowed_lateness.items() for part in entry)
    )
    return lags.filter(
        F.col("lag_ms") > lateness_by_feed[F.col("feed")].cast("long") * 1000
    )


def profile_lags(lags: DataFrame) -> DataFrame:
    """Compute exact lag percentiles for each feed from a cumulative histogram."""
    histogram = materialize(
        lags.groupBy("feed", "lag_ms").agg(F.count("*").alias("events"))
    )
    timeline = Timeline.of(histogram, ["feed"], ["lag_ms"])
    running_counts = (
        timeline.before(below=total("events")).after(above=total("events")).rows
    )
    lag = F.col("lag_ms")
    cumulative_count = F.col("below") + F.col("events")
    percentiles = (
        F.min(
            F.when(
                cumulative_count * 1000
                >= (cumulative_count + F.col("above")) * per_mille,
                lag,
            )
        ).alias(name)
        for name, per_mille in LAG_PERCENTILES.items()
    )
    return running_counts.groupBy("feed").agg(
        F.sum("events").alias("event_count"),
        F.sum(F.when(lag > 0, F.col("events")).otherwise(0)).alias("out_of_order"),
        *percentiles,
        F.max(lag).alias("max_lag_ms"),
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report redelivered messages, offset gaps and null values for each topic partition.

    Offsets are packed into a bitmap of 64-bit words before the shuffle. A gap is either a run of
    zeros within a word or the range between one word's last offset and the next word's first.
    """
    partition_cols = ["topic", "partition_id"]
    offset_bit = F.expr("shiftleft(1L, int(pmod(msg_offset, 64)))")
    bitmap_words = messages.groupBy(
        *partition_cols, floor_div("msg_offset", 64).alias("word")
    ).agg(
        F.count("*").alias("deliveries"),
        F.bit_or(offset_bit).alias("present"),
        F.bit_or(F.when(F.col("msg_value").isNull(), offset_bit).otherwise(0)).alias(
            "valueless"
        ),
    )
    bit_string = F.bin("present")
    trimmed_bits = F.rtrim(bit_string, F.lit("0"))
    last_offset = F.col("word") * 64 + (F.length(bit_string) - 1)
    first_offset = last_offset - (F.length(trimmed_bits) - 1)
    inner_gap_lengths = F.transform(
        F.split(trimmed_bits, "1+"), lambda zeros: F.length(zeros).cast("long")
    )
    gap_lengths = F.array_append(
        inner_gap_lengths, elapsed("previous_offset", first_offset) - 1
    )
    missing_count = F.aggregate(
        "holes", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    timeline = Timeline.of(materialize(bitmap_words), partition_cols, ["word"])
    timeline = timeline.before(previous_offset=running_max(last_offset))
    return (
        timeline.rows.withColumn(
            "holes", F.filter(gap_lengths, lambda length: length > 0)
        )
        .groupBy(*partition_cols)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.bit_count("present")).alias("messages"),
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            F.sum(missing_count).alias("missing_offsets"),
            F.sum(F.size("holes")).alias("gaps"),
            F.zeroifnull(F.max(F.array_max("holes"))).alias("longest_gap"),
            F.sum(F.bit_count("valueless")).alias("null_messages"),
        )
    )


def _load_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_lags(
        {
            feed: read_table(spark, data_dir, f"{feed}_events")
            for feed in ALLOWED_LATENESS
        }
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from all four feeds that arrived behind their feed's watermark."""
    return filter_late_events(_load_lags(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order each feed arrives, to help tune its allowed lateness."""
    return profile_lags(_load_lags(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, missing and null-valued messages for each topic partition."""
    return audit_offsets(read_table(spark, data_dir, "behavior_topic"))
