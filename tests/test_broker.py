"""Test how the jobs use Spark's Kafka connector, mocking the connector with Parquet files."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shopsignal.jobs import leaderboards, topic
from tests.support import Feed, assert_same_rows

BROKER_URL = "kafka://one:9092,two:9092"

# The documented schema of the Kafka source.
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


@pytest.fixture
def broker(monkeypatch, tmp_path):
    """Mock the Kafka connector and return its Parquet feed and the captured connector options."""
    feed = Feed(tmp_path / "broker", KAFKA_RECORD_SCHEMA)
    captured_options = {}
    original_format = DataStreamWriter.format

    def mock_load(reader, **options):
        captured_options.update(options)
        return reader.schema(KAFKA_RECORD_SCHEMA).parquet(feed.path)

    def mock_format(writer, name):
        if name != "kafka":
            return original_format(writer, name)
        captured_options["format"] = name
        return original_format(writer, "parquet").option("path", feed.path)

    def mock_options(writer, **options):
        captured_options.update(options)
        return writer

    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    monkeypatch.setattr(DataStreamWriter, "format", mock_format)
    monkeypatch.setattr(DataStreamWriter, "options", mock_options)
    return feed, captured_options


def test_publishes_every_line_as_keyless_record(spark, tmp_path, broker):
    feed, captured_options = broker
    (tmp_path / "views.csv").write_bytes("1,10,1,pv,5\n\n\x00é\r\n".encode())

    topic.run_publish(
        spark, str(tmp_path / "views.csv"), BROKER_URL, str(tmp_path / "out")
    )

    published = spark.read.parquet(feed.path)
    assert published.dtypes == [("topic", "string"), ("value", "binary")]
    assert_same_rows(
        published,
        [("hotitems", line.encode()) for line in ("1,10,1,pv,5", "", "\x00é\r")],
    )
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.acks": "all",
    }


def test_records_are_ranked_or_quarantined(spark, tmp_path, broker):
    feed, captured_options = broker
    values = [b"1,10,1,pv,5", b"1,20,1,pv,5", b"1,20,1,pv,5", None]
    now = datetime.now(UTC)
    feed.deliver(
        [
            (None, value, "views", 3, offset, now, 0)
            for offset, value in enumerate(values)
        ]
    )

    consumer_config = {
        "group": "board",
        "batch_limit": 500,
        "properties": ["security.protocol=SSL"],
    }
    job = leaderboards.run_hot_items_from_topic(
        spark,
        BROKER_URL,
        str(tmp_path / "out"),
        topic="views",
        size=300,
        **consumer_config,
    )

    assert_same_rows(job.read("ranking"), [(300_000, 1, 20, 2), (300_000, 2, 10, 1)])
    assert_same_rows(job.read("quarantine"), [(3, 3, None, "empty")])
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "views",
        "startingOffsets": "earliest",
        "kafka.group.id": "board",
        "maxOffsetsPerTrigger": "500",
        "kafka.security.protocol": "SSL",
    }
