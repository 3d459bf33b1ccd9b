"""Manage a job's streaming queries: sources, sinks, checkpoints and triggers."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shopsignal.functions.epoch import column
from shopsignal.sources import topic as topics
from shopsignal.sources.catalog import LINE_SCHEMA, MESSAGE_SCHEMA
from shopsignal.sources.feeds import Parsed
from shopsignal.sources.folders import Folder
from shopsignal.sources.lines import (
    LineFormat,
    assign_sequence_numbers,
    read_socket_lines,
    read_text_lines,
)
from shopsignal.sources.outputs import KeyedTable, BatchMetadataLog, Table
from shopsignal.streaming.event_time import END_MARKERS, watermarked
from shopsignal.streaming.holding import EventBuffer, BufferPolicy
from shopsignal.streaming.sessions import cached_in, build_streaming_session

log = logging.getLogger(__name__)

RunUntil = Literal["end", "caught_up", "stopped"]

ENDED = "the input of {} has ended; further events need a new output folder"

# Spark retains progress for only the last 100 micro-batches, so poll it more often than that.
BATCHES_PER_TALLY = 50


@dataclass(frozen=True)
class Schedule:
    """A job's run mode, micro-batch size and trigger interval.

    ``until="end"`` treats the input as bounded: the job processes the available data, finalizes
    all open state and terminates permanently. ``"caught_up"`` also stops after the available data,
    but retains state for the next run. ``"stopped"`` keeps triggering every ``interval`` seconds.

    Without ``files_per_batch``, all pending files form one micro-batch, in which no row is late.
    With it, files are read oldest first, so a table's files must be written in ``seq`` order.
    """

    until: RunUntil = "end"
    files_per_batch: int | None = None
    interval: int = 1

    def __post_init__(self):
        if self.until not in get_args(RunUntil):
            raise ValueError(
                f"until must be one of {get_args(RunUntil)}, not {self.until!r}"
            )


class StreamJob:
    """Register a job's streaming queries and run them concurrently.

    Outputs and checkpoints are stored under ``output``, so rerunning a job with the same ``output``
    resumes it. The ``fixed`` options affect its state and cannot change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schedule: Schedule = Schedule(),
        **fixed: object,
    ):
        self.spark = spark
        self.output = Folder(spark, output)
        _validate_options_unchanged(self.output, fixed)
        self.schedule = schedule
        self._session = build_streaming_session(spark, self.output.is_on_local_disk())
        self._end_of_input = Folder(spark, self.output.child("_end_of_input"))
        self._has_ended = self._end_of_input.has("reached")
        if self._has_ended and schedule.until != "end":
            raise ValueError(ENDED.format(output))
        self._landings: list[DataStreamWriter] = []
        self._writers: list[DataStreamWriter] = []
        self._running: list[StreamingQuery] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._holdings: list[EventBuffer] = []
        self._has_watermark = False
        self._dropped: dict[tuple[str, int], int] = {}

    @property
    def late_rows(self) -> int:
        """Number of events that arrived behind the watermark in this run."""
        return sum(self._dropped.values()) + sum(
            buffer.late_events for buffer in self._holdings
        )

    def read_table(self, path: str, schema: str) -> DataFrame:
        """Stream a Parquet file, or a directory that receives new files."""
        rows = self._reader().schema(schema).parquet(self._watchable(path))
        return rows.select(*StructType.fromDDL(schema).names)

    def read_lines(
        self, source: str, source_format: LineFormat, ordered: bool = True
    ) -> DataFrame:
        """Stream ``(seq, line)`` rows, or ``(file, line)`` for text that is not ``ordered``."""
        if source_format == "table":
            return self.read_table(source, LINE_SCHEMA)
        if source_format == "socket":
            if self.schedule.until != "stopped":
                raise ValueError(
                    "a socket has no backlog to catch up with; run until 'stopped'"
                )
            return self._land(read_socket_lines(self._session, source))
        if source_format == "text":
            lines = read_text_lines(self._reader(), self._watchable(source))
            return self._land(lines) if ordered else lines.select("file", "line")
        raise ValueError(
            f"lines come as one of {get_args(LineFormat)}, not {source_format!r}"
        )

    def read_file_names(self, path: str) -> DataFrame:
        """Stream the ``path`` of each Parquet file committed under a directory, of any schema."""
        Folder(self.spark, path).make()
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = self._reader().option("recursiveFileLookup", True).schema(schema)
        return (
            reader.option("pathGlobFilter", "*.parquet")
            .load(path, "binaryFile")
            .select("path")
        )

    def read_messages(self, address: str, consumer: topics.ConsumerConfig) -> DataFrame:
        """Stream a topic's messages. ``start`` applies only to the first run; later runs resume."""
        start = consumer.start or (
            "earliest" if self.schedule.until == "end" else "latest"
        )
        if topics.is_broker(address):
            options = topics.consumer_options(address, consumer, start)
            records = self._session.readStream.load(format="kafka", **options)
            return topics.from_broker_records(records)
        reader = (
            self._reader().option("recursiveFileLookup", True).schema(MESSAGE_SCHEMA)
        )
        messages = reader.parquet(self._watchable(address)).filter(
            F.col("topic") == consumer.topic
        )
        metadata_log = BatchMetadataLog(self.spark, self.output.child("_started_at"))
        if not metadata_log.has(0):
            skip_backlog = start == "latest"
            # List the files first, so that all their messages precede the end offsets.
            files = topics.list_topic_files(self.spark, address) if skip_backlog else []
            end_offsets = (
                topics.end_offsets(self.spark, address, consumer.topic)
                if skip_backlog
                else {}
            )
            metadata_log.add(0, {"offsets": list(end_offsets.items()), "files": files})
        start_position = metadata_log.last()
        new_messages = topics.exclude_files(messages, start_position.get("files", []))
        return new_messages.filter(
            ~topics.is_before_offsets(dict(start_position["offsets"]))
        )

    def with_watermark(
        self, events: DataFrame, clock: Column, lateness: int
    ) -> DataFrame:
        """Apply :func:`watermarked` with this job's end-of-input markers."""
        self._end_of_input.make()
        self._has_watermark = True
        return watermarked(
            events.withColumn("clock", clock), self._end_of_input.path, lateness
        )

    def holding(
        self,
        name: str,
        events: DataFrame,
        policy: BufferPolicy,
        feeds: int = 1,
        late: str | None = "late",
    ) -> EventBuffer:
        """Add an :class:`EventBuffer`, closed at end of input. ``late`` names its late output."""
        late_events = self.table(
            late or f"_held/{name}/late", events.drop("clock").schema
        )
        folder = Folder(self.spark, self.output.child(f"_held/{name}"))
        self._holdings.append(EventBuffer(folder, events, policy, late_events, feeds))
        return self._holdings[-1]

    def apply(
        self,
        name: str,
        events: DataFrame,
        time_col: Column | str,
        policy: BufferPolicy,
        feeds: int = 1,
    ) -> None:
        """Apply a buffer policy to a stream, with ``time_col`` as event time in epoch seconds."""
        timed_events = events.withColumn("clock", column(time_col))
        self.each_batch(
            name, timed_events, self.holding(name, timed_events, policy, feeds).take
        )

    def apply_to_lines(
        self,
        name: str,
        lines: Parsed,
        to_events: Callable[[DataFrame], DataFrame],
        policy: BufferPolicy,
        echo: str | None = None,
    ) -> None:
        """Convert a feed's records to events with an ``event_time`` and apply a buffer policy.

        Each line is read and parsed once. Malformed lines are written to ``quarantine``, and all
        valid records to the output named by ``echo``, if given.
        """
        quarantine = self.table("quarantine", lines.rejected.schema)
        echo_table = echo and self.table(echo, lines.accepted.schema)

        def to_timed_events(parsed: Parsed) -> DataFrame:
            return to_events(parsed.accepted).withColumn("clock", F.col("event_time"))

        buffer = self.holding(name, to_timed_events(lines), policy)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            parsed = replace(lines, rows=batch)
            quarantine.append(parsed.rejected, batch_id)
            if echo_table:
                echo_table.append(parsed.accepted, batch_id)
            buffer.take(to_timed_events(parsed), batch_id)

        self.each_batch(name, lines.slim_rows, process_batch)

    def require_arrival_order(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Raise unless every ``seq`` in a micro-batch exceeds those of all earlier batches."""
        metadata_log = BatchMetadataLog(
            self.spark, self.output.child(f"_arrivals/{name}")
        )
        if metadata_log.has(batch_id):
            return
        min_seq, max_seq = rows.agg(F.min("seq"), F.max("seq")).first()
        if (previous := metadata_log.last()) and min_seq <= previous["seq"]:
            raise ValueError(
                f"files are out of seq order: {min_seq} came after {previous['seq']}"
            )
        metadata_log.add(batch_id, {"seq": max_seq})

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the output ``name`` with exactly-once semantics."""
        path = self.output.child(name)
        self.offer(name, lambda: self.spark.read.schema(rows.schema).parquet(path))
        self.write(name, rows.writeStream.format("parquet").option("path", path))

    def offer(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register the function that :meth:`read` uses to load an output."""
        self._readers[name] = reader

    def write(self, name: str, writer: DataStreamWriter) -> None:
        """Register a query with an arbitrary sink to run as part of this job."""
        self._writers.append(self._checkpointed(name, writer))

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> Table:
        """Create an output table written per batch. With ``keys``, it supports upserts."""
        path = self.output.child(name)
        if keys:
            table = KeyedTable(self.spark, path, schema, keys)
        else:
            table = Table(self.spark, path, schema)
        self.offer(name, table.read)
        return table

    def each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: Literal["append", "update"] = "append",
        reads_once: bool = False,
    ) -> None:
        """Call ``handler`` with each non-empty micro-batch and its batch ID.

        After a failure, a batch may be replayed with the same ID. With ``reads_once``, the handler
        receives uncached batches, including empty ones, and must consume each one in full.
        """
        if reads_once:
            writer = rows.writeStream.foreachBatch(handler)
        else:
            writer = self._batch_writer(rows, handler)
        self.write(name, writer.outputMode(mode))

    def start(self) -> "StreamJob":
        """Run the queries as scheduled. A live job keeps running in the background."""
        # No-data micro-batches are only useful when an advancing watermark can emit results.
        config_key = "spark.sql.streaming.noDataMicroBatches.enabled"
        self._session.conf.set(config_key, self._has_watermark)
        if self.schedule.until == "stopped":
            interval = f"{self.schedule.interval} seconds"
            self._launch(self._landings + self._writers, processingTime=interval)
            return self
        self._catch_up(self._landings)
        if self.schedule.until == "end" and self._has_watermark:
            self._run_to_end()
        elif self.schedule.until == "end" and self._holdings:
            self._run_and_close()
        else:
            self._catch_up(self._writers)
        return self

    def wait(self) -> None:
        """Block while a live job runs. If one of its queries fails, stop the rest and raise."""
        try:
            if self._running:
                self._session.streams.awaitAnyTermination()
        finally:
            self.stop()

    def process_available(self) -> None:
        """Block until a live job has processed all available input."""
        for query in self._running:
            query.processAllAvailable()

    def stop(self) -> None:
        queries, self._running = self._running, []
        for query in reversed(queries):
            query.stop()
        self._tally_dropped(queries)
        if queries and self.late_rows:
            log.warning("%s has had %d late events", self.output.path, self.late_rows)

    def read(self, name: str) -> DataFrame:
        """Return the rows written to an output so far."""
        return self._readers[name]()

    def _reader(self) -> DataStreamReader:
        reader = self._session.readStream
        # Once end of input is marked, all remaining files must be in the same batch as the marker.
        if self.schedule.files_per_batch and not self._has_ended:
            return reader.option("maxFilesPerTrigger", self.schedule.files_per_batch)
        return reader

    def _watchable(self, path: str) -> str:
        """Convert a single file's path to a glob, as Spark only monitors directories and globs."""
        path = str(path)
        return (
            f"{path[:-1]}[{path[-1]}]" if Folder(self.spark, path).is_file() else path
        )

    def _land(self, lines: DataFrame) -> DataFrame:
        """Stage lines with sequence numbers, so all queries and reruns see one arrival order."""
        landing_table = self.table("lines", LINE_SCHEMA)
        landing_table.folder.make()

        def append_with_seq(batch: DataFrame, batch_id: int) -> None:
            previous = islice(
                filter(landing_table.has_batch, reversed(range(batch_id))), 1
            )
            last_seq = (
                landing_table.read_batches(list(previous)).agg(F.max("seq")).first()[0]
            )
            landing_table.append(
                assign_sequence_numbers(batch, 0 if last_seq is None else last_seq + 1),
                batch_id,
            )

        self._landings.append(
            self._checkpointed("lines", self._batch_writer(lines, append_with_seq))
        )
        reader = self._session.readStream.schema(LINE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(landing_table.folder.path)

    def _tally_dropped(self, queries: Sequence[StreamingQuery]) -> None:
        for progress in (
            progress for query in queries for progress in query.recentProgress
        ):
            if dropped := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                self._dropped[progress.name, progress.batchId] = dropped

    def _checkpointed(self, name: str, writer: DataStreamWriter) -> DataStreamWriter:
        checkpoint = self.output.child(f"_checkpoints/{name}")
        return writer.queryName(name).option("checkpointLocation", checkpoint)

    def _batch_writer(self, rows: DataFrame, handler: Callable) -> DataStreamWriter:
        def process_if_nonempty(batch: DataFrame, batch_id: int) -> None:
            if batch_id % BATCHES_PER_TALLY == 0:
                self._tally_dropped(list(self._running))
            with cached_in(self.spark, batch) as cached_batch:
                # count() evaluates every partition, which Spark requires to commit its state.
                if cached_batch.count():
                    handler(cached_batch, batch_id)

        return rows.writeStream.foreachBatch(process_if_nonempty)

    def _launch(self, writers: Sequence[DataStreamWriter], **trigger) -> None:
        try:
            for writer in writers:
                self._running.append(writer.trigger(**trigger).start())
        except BaseException:
            self.stop()
            raise

    def _run_to_end(self) -> None:
        was_closed = self._end_of_input.has("_all_closed")
        if not self._has_ended:
            if self.schedule.files_per_batch:
                self._catch_up(self._writers)
            self._end_of_input.put("reached", END_MARKERS)
        elif not was_closed:
            # After a restart, Spark runs the final batch only if there is a new file to read.
            self._end_of_input.put(f"resumed-{uuid.uuid4().hex}", "")
        self._catch_up(self._writers)
        if not was_closed:
            self._end_of_input.put("_all_closed", "")
        elif self.late_rows:
            raise ValueError(ENDED.format(self.output.path))

    def _run_and_close(self) -> None:
        self._catch_up(self._writers)
        if not self._has_ended:
            self._end_of_input.put("reached", "")
        for buffer in self._holdings:
            buffer.close()
        if self._has_ended and self.late_rows:
            raise ValueError(ENDED.format(self.output.path))

    def _catch_up(self, writers: Sequence[DataStreamWriter]) -> None:
        self._launch(writers, availableNow=True)
        try:
            for query in self._running:
                query.awaitTermination()
        finally:
            self.stop()


def _validate_options_unchanged(output: Folder, options: dict[str, object]) -> None:
    """Record the first run's options in a marker file's name, and raise if a later run differs."""
    if not options:
        return
    serialized = "-".join(f"{name}-{value}" for name, value in options.items())
    marker = "_options-" + re.sub(r"[^\w.+-]", "_", serialized)
    existing_markers = output.names("_options-*")
    if not existing_markers:
        output.put(marker, "")
    elif existing_markers != [marker]:
        raise ValueError(
            f"{output.path} was started with other options: {existing_markers[0]}"
        )
