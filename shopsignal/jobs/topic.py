"""Streaming jobs that publish to, consume and ingest the behaviour topic."""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.session import new_scratch_path
from shopsignal.sources.catalog import table_path
from shopsignal.sources.feeds import parse_behavior
from shopsignal.sources.folders import Folder
from shopsignal.sources.lines import LineFormat
from shopsignal.sources.outputs import IdempotentTable, BatchMetadataLog
from shopsignal.sources.topic import (
    BEHAVIOR_TOPIC,
    KEYED_MESSAGE_SCHEMA,
    ConsumerConfig,
    StartingPosition,
    end_offsets,
    ends_after,
    is_broker,
    message_lines,
    producer_options,
    to_broker_records,
    to_stored_messages,
    list_topic_files,
)
from shopsignal.streaming.job import Schedule, StreamJob
from shopsignal.streaming.repeats import deduplicate_messages

RECEIVED = (
    "group_id string, run int, partition_id bigint, msg_offset bigint, msg_value string"
)


def run_publish(
    spark: SparkSession,
    source: str,
    destination: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    topic: str = BEHAVIOR_TOPIC,
    partitions: int = 8,
    properties: Sequence[str] = (),
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Publish each input line, unchanged, as a message with no key.

    ``destination`` is a Kafka broker, or a directory that emulates one with ``partitions``
    partitions. ``output`` stores the checkpoint. Delivery is exactly-once for a directory and
    at-least-once for a broker. Multiple producers can share a topic if each has its own ``output``.
    ``properties`` are passed to the Kafka client as ``name=value`` pairs.
    """
    job = StreamJob(spark, output, schedule)
    lines = job.read_lines(source, source_format, ordered=not is_broker(destination))
    if is_broker(destination):
        writer = to_broker_records(lines, topic).writeStream
        options = producer_options(destination, properties)
        job.write("messages", writer.format("kafka").options(**options))
        return job.start()

    producer_log = BatchMetadataLog(spark, job.output.child("_producer"))
    producer_id = (
        producer_log.last() or producer_log.add(0, {"name": uuid.uuid4().hex})
    )["name"]
    table = IdempotentTable(spark, destination, KEYED_MESSAGE_SCHEMA)
    table.folder.make()
    job.offer("messages", lambda: table.read().drop("delivery"))
    offset_log = BatchMetadataLog(
        spark, table.folder.child(f"_ends/{quote(topic, safe='')}")
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        offsets, other_files = {}, []

        def build_messages() -> DataFrame:
            nonlocal offsets, other_files
            offsets, other_files = _read_end_offsets(
                spark, table.folder, topic, offset_log.last()
            )
            return to_stored_messages(batch, topic, partitions, offsets)

        if (
            batch_num := table.add_next(build_messages, f"{producer_id}-{batch_id}")
        ) is not None:
            new_offsets = list(ends_after(batch, partitions, offsets).items())
            offset_log.add(
                batch_num, {"offsets": new_offsets, "other_files": other_files}
            )

    job.each_batch("messages", lines.dropna(subset="line"), publish_batch)
    return job.start()


def _read_end_offsets(
    spark: SparkSession, folder: Folder, topic: str, noted: dict | None
) -> tuple[dict[int, int], list[str]]:
    """Return a file-backed topic's end offsets and its files outside any producer batch.

    ``noted`` is an offset log entry covering all batches up to its own and the other files it
    lists. All remaining files are scanned, so messages count even if their offsets were not logged.
    """
    noted = noted or {"batch": -1, "offsets": [], "other_files": []}
    batch_pattern = re.compile(
        rf"{re.escape(folder.uri().replace(':///', ':/', 1))}/batch=(\d+)/"
    )
    matches = {
        file: batch_pattern.match(file) for file in list_topic_files(spark, folder.path)
    }
    logged = [
        file
        for file, match in matches.items()
        if match and int(match[1]) <= noted["batch"]
    ]
    scanned = end_offsets(spark, folder.path, topic, skip=logged + noted["other_files"])
    offsets = dict(noted["offsets"])
    offsets |= {
        partition: max(end, offsets.get(partition, end))
        for partition, end in scanned.items()
    }
    return offsets, [file for file, match in matches.items() if not match]


def run_consumer(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    group: str,
    topic: str = BEHAVIOR_TOPIC,
    start: StartingPosition | None = None,
    batch_limit: int | None = None,
    properties: Sequence[str] = (),
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Write a topic to the ``messages`` table of a consumer ``group``, resuming from its checkpoint.

    Each group has its own directory under ``output``. Messages are tagged with the number of the
    run that received them. ``batch_limit`` and ``properties`` (``name=value``) are passed to the
    Kafka client.
    """
    job = StreamJob(spark, f"{output}/{group}", schedule, topic=topic)
    run_log = BatchMetadataLog(spark, job.output.child("_runs"))
    run_number = run_log.add((run_log.last() or {"batch": 0})["batch"] + 1, {})["batch"]
    messages = job.read_messages(
        source, ConsumerConfig(topic, start, group, batch_limit, properties)
    )
    received = deduplicate_messages(message_lines(messages)).withColumns(
        {"group_id": F.lit(group), "run": F.lit(run_number), "msg_value": F.col("line")}
    )
    table = job.table("messages", RECEIVED)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch.count()
        else:
            table.append(batch, batch_id)

    job.each_batch("messages", received, write_batch, reads_once=True)
    return job.start()


def run_topic_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartingPosition = "earliest",
    batch_limit: int | None = None,
    properties: Sequence[str] = (),
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Ingest each behaviour topic message exactly once into ``events`` or ``quarantine``."""
    job = StreamJob(spark, output, schedule)
    consumer_config = ConsumerConfig(
        topic, start, batch_limit=batch_limit, properties=properties
    )
    lines = message_lines(job.read_messages(source, consumer_config))
    events = job.table("events", parse_behavior(lines).accepted.schema)
    quarantine = job.table("quarantine", parse_behavior(lines).rejected.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behavior(batch)
        quarantine.append(parsed.rejected, batch_id)
        events.append(parsed.accepted, batch_id)

    job.each_batch("events", deduplicate_messages(lines), write_batch)
    return job.start()


def publish_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behaviour lines to a file-backed topic and return the stored messages."""
    output = new_scratch_path(spark, "publish")
    source = table_path(data_dir, "behavior_lines")
    job = run_publish(spark, source, f"{output}/topic", output, source_format="table")
    return job.read("messages").select(
        "topic", F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )


def stream_ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behaviour topic as a typed table, deduplicating redelivered messages."""
    source = table_path(data_dir, "behavior_topic")
    return (
        run_topic_ingest(spark, source, new_scratch_path(spark, "topic"))
        .read("events")
        .drop("ts")
    )
