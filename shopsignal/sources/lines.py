"""Readers for raw lines from a table of ``(seq, line)`` rows, text files or a socket."""

from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shopsignal.sources.catalog import LINE_SCHEMA

StoredFormat = Literal["text", "table"]
LineFormat = Literal["text", "table", "socket"]

# A split is a file range read sequentially by one task. Sorting by these gives arrival order.
SPLIT_COLUMNS = ["modified_at", "file", "split_start"]


def read_lines(
    spark: SparkSession, source: str, source_format: StoredFormat
) -> DataFrame:
    """Read stored lines with their ``seq`` (tables) or source ``file`` (text files)."""
    if source_format == "table":
        return spark.read.schema(LINE_SCHEMA).parquet(source).select("seq", "line")
    if source_format == "text":
        return read_text_lines(spark.read, source).select("file", "line")
    raise ValueError(f"stored lines are 'text' or 'table', not {source_format!r}")


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from headerless UTF-8 files, along with their input split metadata."""
    return reader.text(path, lineSep="\n").select(
        F.unix_millis("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_socket_lines(spark: SparkSession, address: str) -> DataFrame:
    """Stream lines from ``host:port``. Sockets are not replayable, so use this only for testing."""
    host, _, port = address.rpartition(":")
    lines = spark.readStream.load(
        format="socket", host=host, port=int(port), numPartitions=1
    )
    return lines.select(
        F.lit(0).alias("modified_at"),
        F.lit(address).alias("file"),
        F.lit(0).alias("split_start"),
        F.col("value").alias("line"),
    )


def assign_sequence_numbers(lines: DataFrame, first_seq: int = 0) -> DataFrame:
    """Number freshly read lines in arrival order: by file modification time, name and position.

    Each task numbers the lines of its own splits. Only one summary row per split is collected to
    the driver, a list no longer than the one Spark already keeps to plan the scan.
    """
    lines_with_id = lines.withColumn("id", F.monotonically_increasing_id())
    split_stats = lines_with_id.groupBy(*SPLIT_COLUMNS).agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    splits = split_stats.toArrow().sort_by(
        [(name, "ascending") for name in SPLIT_COLUMNS]
    )
    line_counts = splits["lines"].to_numpy()
    offsets = (
        first_seq + line_counts.cumsum() - line_counts - splits["first_id"].to_numpy()
    )
    split_offsets = splits.select(["file", "split_start"]).append_column(
        "shift", [offsets]
    )
    joined = lines_with_id.join(
        lines.sparkSession.createDataFrame(split_offsets), ["file", "split_start"]
    )
    return joined.select((F.col("id") + F.col("shift")).alias("seq"), "line")


def fingerprint(lines: DataFrame) -> str:
    """Compute a content hash for a delivery, independent of row order and file names."""
    checksum = F.sum(F.xxhash64(*lines.drop("file").columns).cast("decimal(28, 0)"))
    count, digest = lines.agg(F.count("*"), checksum).first()
    return f"{count}:{digest}"
