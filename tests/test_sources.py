import os

import pytest

from shopsignal.jobs import ingestion, orders, topic
from shopsignal.sources.catalog import LINE_SCHEMA
from shopsignal.sources.lines import assign_sequence_numbers, read_socket_lines
from shopsignal.sources.topic import message_lines
from shopsignal.streaming.job import Schedule
from tests.support import Feed, assert_same_rows, create_df, add_seq, rows, settings


def test_text_lines_are_numbered_by_file_mtime_and_position_across_runs(
    spark, tmp_path
):
    source = tmp_path / "in"
    source.mkdir()

    def write_and_ingest(*files):
        for name, ids in files:
            (source / name).write_text("".join(f"{order},create,5\n" for order in ids))
            os.utime(source / name, (ids.start, ids.start))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            return ingestion.run_ingest(
                spark,
                str(source),
                str(tmp_path / "out"),
                feed="order",
                schedule=Schedule("caught_up"),
            )

    write_and_ingest(("z.log", range(300)), ("a.log", range(300, 450)))
    job = write_and_ingest(("m.log", range(450, 460)))

    assert_same_rows(
        job.read("events").select("seq", "order_id"), zip(range(460), range(460))
    )


def test_published_text_files_can_be_consumed_from_file_backed_topic(spark, tmp_path):
    (tmp_path / "views.csv").write_text(
        "1,10,1,pv,5\n\n1,10,1,pv,5\n2,20,1,浏览,6\n", encoding="utf-8"
    )
    destination = str(tmp_path / "topic")

    topic.run_publish(
        spark,
        str(tmp_path / "views.csv"),
        destination,
        str(tmp_path / "producer"),
        partitions=3,
    )
    job = topic.run_topic_ingest(spark, destination, str(tmp_path / "consumer"))

    assert_same_rows(
        job.read("events").select("item_id", "behavior"),
        [(10, "pv"), (10, "pv"), (20, "浏览")],
    )
    assert_same_rows(job.read("quarantine"), [(1, 0, "", "empty")])


def test_published_offsets_are_consecutive_despite_seq_gaps(
    spark, tmp_path, tiny_blocks
):
    feed = Feed(tmp_path / "in", LINE_SCHEMA)
    destination = str(tmp_path / "topic")
    seqs = [-(2**63), *(n * 10**9 + (n % 50 == 0) for n in range(-150, 150)), 2**63 - 1]
    lines = [
        (seq, None if n % 7 == 3 else f"line {n % 100}") for n, seq in enumerate(seqs)
    ]

    for batch in (lines[:200], lines[200:]):
        feed.deliver(batch[::-1])
        topic.run_publish(
            spark,
            feed.path,
            destination,
            str(tmp_path / "producer"),
            source_format="table",
        )
    job = topic.run_consumer(
        spark, destination, str(tmp_path / "consumers"), group="all"
    )

    expected = [
        (partition, offset, line)
        for partition in range(8)
        for offset, line in enumerate(
            text for seq, text in lines if text and seq % 8 == partition
        )
    ]
    assert_same_rows(job.read("messages").drop("group_id", "run"), expected)


def test_downstream_job_reads_typed_events_from_ingestion(spark, tmp_path):
    lines = ["1,create,842", "2,create,843", "2,other,845", "2,pay,850", "1,pay,1920"]
    (tmp_path / "orders.txt").write_text("\n".join(lines))
    ingestion.run_ingest(
        spark, str(tmp_path / "orders.txt"), str(tmp_path / "typed"), feed="order"
    )

    job = orders.run_order_outcomes(
        spark, str(tmp_path / "typed/events"), str(tmp_path / "out")
    )

    assert_same_rows(job.read("paid"), [(2, 843, "paid", "payed successfully")])
    assert_same_rows(job.read("timeout"), [(1, 842, "timeout", "timeout")])


def test_invalid_utf8_bytes_are_replaced_per_unicode_standard(spark):
    # Synthetic messages containing invalid UTF-8.
    values = [
        b"a\xffb",
        b"\xff\xfe",
        b"\xe6\xb5,",
        b"\xc0\xaf",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
    ]
    schema = "msg_offset bigint, partition_id bigint, msg_value binary"
    lines = message_lines(
        create_df(spark, add_seq((0, value) for value in values), schema)
    )
    expected = [value.decode(errors="replace") for value in values]
    assert [line for *_, line in sorted(rows(lines))] == expected


def test_rows_with_socket_schema_are_numbered_in_arrival_order(spark):
    socket_df = read_socket_lines(spark, "localhost:7777")
    received = [(0, "localhost:7777", 0, line) for line in "cab"]
    batch_df = spark.createDataFrame(received, socket_df.schema).coalesce(1)
    assert_same_rows(
        assign_sequence_numbers(batch_df, first_seq=5), [(5, "c"), (6, "a"), (7, "b")]
    )


def test_socket_source_requires_live_run(spark, tmp_path):
    with pytest.raises(ValueError, match="no backlog"):
        orders.run_pay_match(
            spark, "localhost:7777", str(tmp_path), source_format="socket"
        )
