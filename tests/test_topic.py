"""Tests for how producers and consumers read a directory-backed topic."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.jobs import topic
from shopsignal.sources.catalog import LINE_SCHEMA, MESSAGE_SCHEMA
from shopsignal.streaming import job as stream_job
from tests.support import Feed, assert_same_rows
from tests.test_restarts import TABLE_SOURCE_OPTIONS, roll_back_checkpoints


def make_message(
    partition: int, offset: int, value: bytes | None, topic_name: str = "hotitems"
) -> tuple:
    return topic_name, partition, offset, value, datetime(2024, 1, 1)


def test_files_with_known_offsets_are_not_reread(spark, tmp_path):
    topic_feed = Feed(tmp_path / "a topic", MESSAGE_SCHEMA)
    input_feed = Feed(tmp_path / "in", LINE_SCHEMA)
    topic_feed.deliver(
        [
            make_message(0, 4, b"old"),
            make_message(1, 9, None),
            make_message(0, 50, b"", "other"),
        ]
    )

    def publish(producer):
        output_dir = str(tmp_path / producer)
        topic.run_publish(
            spark,
            input_feed.path,
            topic_feed.path,
            output_dir,
            **TABLE_SOURCE_OPTIONS,
            partitions=2
        )

    def consume():
        job = topic.run_consumer(
            spark, topic_feed.path, str(tmp_path), group="live", start="latest"
        )
        return job.read("messages").drop("group_id", "run")

    input_feed.send("a", None, "a", "")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stream_job.StreamJob, "start", lambda job: job)
        consume()
    publish("first")
    # Deliberately corrupt the file so that any attempt to reread it fails.
    (topic_feed.folder / "part-000.parquet").write_bytes(b"no longer a Parquet file")
    topic_feed.deliver(
        [
            make_message(0, 4, b"old"),
            make_message(1, 20, None),
            make_message(1, 20, None),
        ]
    )
    publish("second")

    expected = [(0, offset, "a") for offset in range(5, 9)]
    assert_same_rows(consume(), [*expected, (1, 10, ""), (1, 20, None), (1, 21, "")])


def test_only_batches_without_recorded_offsets_are_scanned(
    spark, tmp_path, monkeypatch
):
    input_feed = Feed(tmp_path / "in", LINE_SCHEMA)
    topic_dir = str(tmp_path / "topic")
    input_feed.send("a", "b")
    original_end_offsets = topic.end_offsets
    scanned_offsets = []

    def spy_end_offsets(*args, **kwargs):
        scanned_offsets.append(original_end_offsets(*args, **kwargs))
        return scanned_offsets[-1]

    def publish(producer):
        output_dir = str(tmp_path / producer)
        return topic.run_publish(
            spark,
            input_feed.path,
            topic_dir,
            output_dir,
            **TABLE_SOURCE_OPTIONS,
            partitions=1
        )

    monkeypatch.setattr(topic, "end_offsets", spy_end_offsets)
    publish("first")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topic, "ends_after", lambda *_: 1 / 0)
        publish("crashing")
    job = publish("third")

    assert scanned_offsets == [{}, {}, {0: 4}]
    assert_same_rows(job.read("messages").select("msg_offset"), zip(range(6)))


def test_consumer_deduplicates_after_batch_replay_without_caching(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(stream_job, "cached_in")
    topic_feed = Feed(tmp_path / "topic", MESSAGE_SCHEMA)
    output_dir = tmp_path / "out"
    topic_feed.deliver(
        [make_message(0, 0, b"a"), make_message(0, 0, b"a"), make_message(0, 1, None)]
    )
    topic.run_consumer(spark, topic_feed.path, str(output_dir), group="all")
    roll_back_checkpoints("commits", output_dir / "all")
    topic_feed.deliver([make_message(0, 1, None), make_message(0, 2, b"")])
    job = topic.run_consumer(spark, topic_feed.path, str(output_dir), group="all")

    received_df = job.read("messages").select("run", "msg_offset", "msg_value")
    assert_same_rows(received_df, [(1, 0, "a"), (1, 1, None), (2, 2, "")])
