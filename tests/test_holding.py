"""What the event-time jobs store, and what becomes of late events, with default options."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.functions.epoch import SECONDS_PER_DAY
from shopsignal.jobs import (
    corrections,
    leaderboards,
    logins,
    logins_sql,
    orders,
    topic,
    web,
)
from shopsignal.sources.catalog import ACCESS_EVENT_SCHEMA, LINE_SCHEMA, table_path
from shopsignal.streaming import holding
from shopsignal.streaming.job import Schedule
from tests import by_hand
from tests.support import Feed, assert_same_rows, add_seq, rows, sql, write_tables
from tests.test_restarts import TABLE_SOURCE_OPTIONS, roll_back_checkpoints

T = 20_000 * SECONDS_PER_DAY
ONE_FILE_PER_BATCH = Schedule("end", files_per_batch=1)


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def create_feed(folder: Path, lines: list[tuple], files: int) -> Feed:
    feed = Feed(folder, LINE_SCHEMA)
    size = -(-len(lines) // files)
    for start in range(0, len(lines), size):
        feed.deliver(lines[start : start + size])
    return feed


@pytest.mark.parametrize(
    "entry_point, tables, options",
    [
        (leaderboards.run_hot_urls, ["access_lines"], TABLE_SOURCE_OPTIONS),
        (leaderboards.run_hot_items_from_topic, ["behavior_topic"], {}),
        (logins.run_failure_pairs, ["login_lines"], TABLE_SOURCE_OPTIONS),
        (logins.run_failure_bursts, ["login_lines"], TABLE_SOURCE_OPTIONS),
        (logins.run_risky_purchases, ["behavior_events", "login_events"], {}),
        (orders.run_order_outcomes, ["order_events"], {}),
        (web.run_url_silence, ["access_events"], {}),
    ],
)
def test_an_event_is_held_at_most_once(
    spark,
    shop_dir,
    tmp_path_factory,
    side_by_side,
    request,
    entry_point,
    tables,
    options,
):
    def check(entry_point, tables, options):
        sources = [table_path(shop_dir, name) for name in tables]
        output = tmp_path_factory.mktemp(entry_point.__name__)
        entry_point(spark, *sources, str(output), **options)
        events = sum(pq.read_metadata(source).num_rows for source in sources)
        assert 0 < count_parquet_rows(output / "_held") <= events

    side_by_side(check, request)


def test_merging_small_batches_stores_an_event_once_more(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(holding, "BATCHES_PER_MERGE", 2)
    lines = add_seq(f"{second % 3},a,fail,{T + second}" for second in range(20))
    feed = create_feed(tmp_path / "in", lines, files=5)
    output = tmp_path / "out"
    job = logins.run_failure_pairs(
        spark,
        feed.path,
        str(output),
        **TABLE_SOURCE_OPTIONS,
        schedule=ONE_FILE_PER_BATCH,
    )
    expected = sql(
        write_tables(tmp_path, login_lines=lines), logins_sql.FAILURE_PAIRS_JOB
    )
    assert_same_rows(job.read("warning"), expected)
    assert len(lines) < count_parquet_rows(output / "_held") <= 2 * len(lines)


def test_a_late_creation_gets_one_verdict_and_late_events_are_kept(spark, tmp_path):
    feed = Feed(tmp_path / "in", LINE_SCHEMA)
    feed.send(
        f"1,pay,{T + 5}", f"3,create,{T}", f"3,pay,{T + 1}", f"4,create,{T + 1900}"
    )
    feed.send(f"1,create,{T}", f"2,create,{T}", f"3,create,{T}", f"5,other,{T + 2000}")
    feed.send(f"4,pay,{T + 1901}")
    paths = feed.path, str(tmp_path / "out")
    job = orders.run_order_deadlines(
        spark, *paths, **TABLE_SOURCE_OPTIONS, schedule=ONE_FILE_PER_BATCH
    )
    verdicts = [(1, "paid"), (2, "timeout"), (3, "paid"), (4, "paid")]
    assert_same_rows(job.read("verdicts").select("order_id", "status"), verdicts)
    assert_same_rows(job.read("late").select("seq"), [(4,), (5,), (6,), (8,)])
    assert job.late_rows == 4


def test_a_busy_order_over_many_days(spark, tmp_path, tiny_blocks):
    draw = random.Random(0)
    lines = add_seq(
        f"{draw.choice([0, time // 900, time // 2000])},{draw.choice(['create', 'pay'])},{time}"
        for time in range(T, T + 3 * SECONDS_PER_DAY, 100)
    )
    paths = create_feed(tmp_path / "in", lines, files=2).path, str(tmp_path / "out")
    job = orders.run_order_deadlines(
        spark, *paths, **TABLE_SOURCE_OPTIONS, schedule=ONE_FILE_PER_BATCH
    )
    expected = by_hand.order_deadlines_job(write_tables(tmp_path, order_lines=lines))
    assert_same_rows(job.read("verdicts"), expected)


def test_deadlines_beyond_the_64_bit_range_fire_at_the_end(spark, tmp_path):
    events = [(1, "create", 700), (2, "create", 20), (2, "create", 10), (2, "pay", 0)]
    lines = add_seq(
        f"{order},{kind},{2**63 - 1 - before}" for order, kind, before in events
    )
    paths = create_feed(tmp_path / "in", lines, files=2).path, str(tmp_path / "out")
    job = orders.run_order_deadlines(
        spark, *paths, **TABLE_SOURCE_OPTIONS, schedule=ONE_FILE_PER_BATCH
    )
    expected = by_hand.order_deadlines_job(write_tables(tmp_path, order_lines=lines))
    assert len(expected) == 3
    assert_same_rows(job.read("verdicts"), expected)


def test_a_late_payment_corrects_its_match_and_the_timeout_is_pinned(spark, tmp_path):
    feed = Feed(tmp_path / "in", LINE_SCHEMA)
    feed.send(f"1,create,{T}", f"2,other,{T + 2000}")
    feed.send(f"1,pay,{T + 5}")
    paths = feed.path, str(tmp_path / "out")
    job = orders.run_pay_match(
        spark, *paths, **TABLE_SOURCE_OPTIONS, schedule=ONE_FILE_PER_BATCH
    )
    assert rows(job.read("matches")) == [(1, 1, 1, T, T + 5, 5, "paid")]
    with pytest.raises(ValueError, match="other options"):
        orders.run_pay_match(spark, *paths, **TABLE_SOURCE_OPTIONS, timeout=60)


def test_late_records_add_change_and_withdraw_written_results(spark, tmp_path):
    order_feed = Feed(tmp_path / "orders", LINE_SCHEMA)
    login_feed = Feed(tmp_path / "logins", LINE_SCHEMA)
    paths = order_feed.path, login_feed.path, str(tmp_path / "out")
    order_feed.send(f"1,create,{T}", f"2,create,{T}", f"9,other,{T + 900}")
    login_feed.send(f"1,a,fail,{T}", f"1,a,fail,{T + 2}", f"9,a,success,{T + 900}")
    job = corrections.run_corrections(
        spark, *paths, **TABLE_SOURCE_OPTIONS, schedule=Schedule("caught_up")
    )
    assert rows(job.read("burst").select("change_kind")) == [("unchanged",)]

    roll_back_checkpoints("commits", tmp_path / "out")
    order_feed.send(f"1,pay,{T + 5}", f"3,create,{T}")
    login_feed.send(f"1,a,success,{T + 1}")
    job = corrections.run_corrections(spark, *paths, **TABLE_SOURCE_OPTIONS)
    changes = [(1, "changed"), (2, "unchanged"), (3, "added")]
    assert_same_rows(job.read("deadline").select("subject_id", "change_kind"), changes)
    assert rows(job.read("burst").select("change_kind")) == [("withdrawn",)]
    assert_same_rows(
        job.read("late_order").select("feed", "seq"), [("order", 3), ("order", 4)]
    )


def test_files_out_of_arrival_order_fail_the_job(spark, tmp_path):
    feed = Feed(tmp_path / "in", LINE_SCHEMA)
    feed.deliver([(0, "1,a,fail,10"), (2, "1,a,fail,11")])
    feed.deliver([(1, "1,a,success,10")])
    paths = feed.path, str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="out of seq order"):
        logins.run_consecutive_failures(
            spark, *paths, **TABLE_SOURCE_OPTIONS, schedule=ONE_FILE_PER_BATCH
        )


def test_the_zone_of_the_url_reports_is_pinned(spark, tmp_path):
    paths = Feed(tmp_path / "in", LINE_SCHEMA).path, str(tmp_path / "out")
    leaderboards.run_hot_urls(
        spark, *paths, **TABLE_SOURCE_OPTIONS, zone="Asia/Shanghai"
    )
    with pytest.raises(ValueError, match="other options"):
        leaderboards.run_hot_urls(spark, *paths, **TABLE_SOURCE_OPTIONS)


def test_visits_on_a_nanosecond_clock_are_split_by_their_true_times(spark, tmp_path):
    start = 1_710_000_000 * 10**9
    feed = Feed(tmp_path / "in", ACCESS_EVENT_SCHEMA)
    feed.send(
        *(("a", "-", start + ms, "GET", f"/{ms}") for ms in (0, 1_800_000, 3_600_001))
    )
    visits = web.run_visits(spark, feed.path, str(tmp_path / "out")).read("visits")
    expected = [(2, "/0", "/1800000"), (1, "/3600001", "/3600001")]
    assert_same_rows(visits.select("hits", "entry_url", "exit_url"), expected)


def test_two_producers_share_a_topic_also_after_a_crash(spark, tmp_path):
    folder = str(tmp_path / "topic")
    feeds = {name: Feed(tmp_path / name, LINE_SCHEMA) for name in ("one", "two")}
    for name, items in (("one", [1, 2]), ("two", [3, 4, 5]), ("one", [6])):
        feeds[name].send(*(f"1,{item},1,pv,{T}" for item in items))
        progress = tmp_path / f"{name}-progress"
        topic.run_publish(
            spark,
            feeds[name].path,
            folder,
            str(progress),
            **TABLE_SOURCE_OPTIONS,
            partitions=2,
        )
        roll_back_checkpoints("commits", progress)
    assert count_parquet_rows(tmp_path / "topic") == 6
    events = topic.run_topic_ingest(spark, folder, str(tmp_path / "out")).read("events")
    assert_same_rows(events.select("item_id"), zip(range(1, 7)))
