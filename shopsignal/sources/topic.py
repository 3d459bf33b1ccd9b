"""Message topics, backed by a Kafka cluster or by a directory that emulates one.

An address like ``kafka://host:9092,other:9092`` refers to a cluster and requires Spark's Kafka
connector on the classpath. Any other address is a Parquet directory with ``MESSAGE_SCHEMA``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.timeline import Timeline, total
from shopsignal.sources.catalog import MESSAGE_SCHEMA

KAFKA = "kafka://"
BEHAVIOR_TOPIC = "hotitems"
KEYED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, msg_key binary"

StartingPosition = Literal["earliest", "latest"]


@dataclass(frozen=True)
class ConsumerConfig:
    """Settings for consuming a topic.

    If ``start`` is unset, bounded runs start at the earliest offset and all others at the latest.
    ``group``, ``batch_limit`` and ``properties`` (as ``name=value``) apply only to Kafka; for a
    file-backed topic, the schedule limits the batch size instead.
    """

    topic: str = BEHAVIOR_TOPIC
    start: StartingPosition | None = None
    group: str | None = None
    batch_limit: int | None = None
    properties: Sequence[str] = ()


def is_broker(address: str) -> bool:
    return str(address).startswith(KAFKA)


def producer_options(address: str, properties: Sequence[str] = ()) -> dict[str, str]:
    return _client_options(address, ["acks=all", *properties])


def consumer_options(
    address: str, config: ConsumerConfig, start: StartingPosition
) -> dict[str, str]:
    options = {
        "subscribe": config.topic,
        "startingOffsets": start,
        "kafka.group.id": config.group,
        "maxOffsetsPerTrigger": config.batch_limit,
    }
    source_options = {
        name: str(value) for name, value in options.items() if value is not None
    }
    return _client_options(address, config.properties) | source_options


def list_topic_files(spark: SparkSession, folder: str) -> list[str]:
    """List a file-backed topic's current files, with paths matching ``_metadata.file_path``."""
    return [
        file.replace(":///", ":/", 1)
        for file in _read_stored_messages(spark, folder).inputFiles()
    ]


def exclude_files(messages: DataFrame, files: Sequence[str]) -> DataFrame:
    """Prune ``files``, as returned by :func:`list_topic_files`, from the scan."""
    return (
        messages.filter(~F.col("_metadata.file_path").isin(*files))
        if files
        else messages
    )


def end_offsets(
    spark: SparkSession, folder: str, topic: str, skip: Sequence[str] = ()
) -> dict[int, int]:
    """Return the exclusive end offset of each partition of a file-backed topic.

    ``skip`` lists files whose offsets the caller already knows.
    """
    messages = exclude_files(_read_stored_messages(spark, folder), skip)
    max_offsets = (
        messages.filter(F.col("topic") == topic)
        .groupBy("partition_id")
        .max("msg_offset")
    )
    return {partition: offset + 1 for partition, offset in max_offsets.collect()}


def is_before_offsets(offsets: Mapping[int, int]) -> Column:
    """Return a predicate matching messages before the given offset for their partition."""
    return (F.col("msg_offset") < _offset_for_partition(offsets)).eqNullSafe(True)


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("appended_at"),
    )


def to_broker_records(lines: DataFrame, topic: str) -> DataFrame:
    """Convert each non-null line to a keyless record for Spark's Kafka sink."""
    return lines.dropna(subset="line").select(
        F.lit(topic).alias("topic"), F.col("line").cast("binary").alias("value")
    )


def to_stored_messages(
    lines: DataFrame, topic: str, num_partitions: int, base_offsets: Mapping[int, int]
) -> DataFrame:
    """Convert lines to keyless messages, partitioned by ``seq`` and starting at ``base_offsets``.

    As in Kafka, offsets are consecutive within a partition, regardless of gaps in ``seq``. Consumers
    keep state per block of adjacent offsets, so sparse offsets would each need their own block.
    """
    partitioned = _assign_partitions(lines, num_partitions)
    indexed = (
        Timeline.of(partitioned, ["partition_id"], ["seq"])
        .before(place=total(F.lit(1)))
        .rows
    )
    return indexed.select(
        F.lit(topic).alias("topic"),
        "partition_id",
        (F.zeroifnull(_offset_for_partition(base_offsets)) + F.col("place")).alias(
            "msg_offset"
        ),
        F.col("line").cast("binary").alias("msg_value"),
        F.current_timestamp().alias("appended_at"),
        F.lit(None).cast("binary").alias("msg_key"),
    )


def ends_after(
    lines: DataFrame, num_partitions: int, base_offsets: Mapping[int, int]
) -> dict[int, int]:
    """Return the end offsets after appending ``lines`` with :func:`to_stored_messages`."""
    partition_counts = (
        _assign_partitions(lines, num_partitions)
        .groupBy("partition_id")
        .count()
        .collect()
    )
    return {
        **base_offsets,
        **{
            partition: base_offsets.get(partition, 0) + count
            for partition, count in partition_counts
        },
    }


def message_lines(messages: DataFrame) -> DataFrame:
    """Decode messages to text, keeping partition and offset. Invalid UTF-8 becomes U+FFFD."""
    line = F.make_valid_utf8(F.col("msg_value").cast("string"))
    return messages.select("partition_id", "msg_offset", line.alias("line"))


def _read_stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder, recursiveFileLookup=True)


def _assign_partitions(lines: DataFrame, num_partitions: int) -> DataFrame:
    return lines.dropna(subset="line").withColumn(
        "partition_id", F.pmod("seq", F.lit(num_partitions))
    )


def _client_options(address: str, properties: Sequence[str]) -> dict[str, str]:
    servers = f"bootstrap.servers={address.removeprefix(KAFKA)}"
    if not all("=" in entry for entry in properties):
        raise ValueError("client properties are given as name=value")
    return dict(f"kafka.{entry}".split("=", 1) for entry in (servers, *properties))


def _offset_for_partition(offsets: Mapping[int, int]) -> Column:
    entries = (F.lit(value).cast("long") for value in chain(*offsets.items()))
    return (
        F.create_map(*entries)[F.col("partition_id")]
        if offsets
        else F.lit(None).cast("long")
    )
