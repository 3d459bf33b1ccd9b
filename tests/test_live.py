"""Tests for output timing and late-event handling in running jobs with default options."""

from datetime import UTC, datetime

import pytest

from shopsignal.functions.epoch import SECONDS_PER_DAY, LONG_MIN
from shopsignal.jobs import behavior, leaderboards, logins, orders, web
from shopsignal.sources.catalog import (
    ACCESS_EVENT_SCHEMA,
    BEHAVIOR_EVENT_SCHEMA,
    LINE_SCHEMA,
    LOGIN_EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_EVENT_SCHEMA,
)
from shopsignal.streaming.job import Schedule
from tests.support import Feed, assert_same_rows, rows

T = 20_000 * SECONDS_PER_DAY


class RunningJob:
    """A running streaming job and its input feeds."""

    def __init__(self, job, feeds):
        self.job, self.feeds = job, feeds

    def send(self, *records, feed=0):
        self.feeds[feed].send(*records)
        self.job.process_available()

    def written(self, table_name, *columns):
        return sorted(rows(self.job.read(table_name).selectExpr(*columns)))


@pytest.fixture
def go_live(spark, tmp_path, request):
    def start_job(entry_point, *schemas, **options):
        feeds = [
            Feed(tmp_path / f"in{index}", schema)
            for index, schema in enumerate(schemas)
        ]
        if schemas == (LINE_SCHEMA,):
            options["source_format"] = "table"
        paths = [feed.path for feed in feeds] + [str(tmp_path / "out")]
        job = entry_point(
            spark, *paths, **options, schedule=Schedule("stopped", interval=0)
        )
        request.addfinalizer(job.stop)
        return RunningJob(job, feeds)

    return start_job


def test_verdict_is_emitted_at_deadline_not_on_payment(go_live):
    live = go_live(orders.run_order_deadlines, LINE_SCHEMA)
    live.send(
        f"1,create,{T}", f"2,create,{T + 1}", f"1,pay,{T + 7}", f"9000,other,{T + 608}"
    )
    assert live.written("verdicts", "order_id") == []
    live.send(f"9001,other,{T + 609}")
    assert live.written("verdicts", "order_id", "status") == [(1, "paid")]
    live.send(f"2,pay,{T + 601}", f"9002,create,{T + 610}")
    assert live.written("verdicts", "order_id", "status") == [(1, "paid"), (2, "paid")]


def test_paid_order_is_emitted_before_timeout(go_live):
    live = go_live(orders.run_order_outcomes, ORDER_EVENT_SCHEMA)
    live.send(
        (1, "create", T), (2, "create", T), (1, "pay", T + 7), (3, "other", T + 68)
    )
    assert (live.written("paid", "order_id"), live.written("timeout", "order_id")) == (
        [(1,)],
        [],
    )
    live.send((4, "create", T + 668))
    assert live.written("paid", "order_id") == [(1,)]
    assert live.written("timeout", "order_id") == [(2,)]


def test_late_payment_is_dropped_and_order_times_out(go_live):
    live = go_live(orders.run_order_outcomes, ORDER_EVENT_SCHEMA)
    live.send((1, "create", T), (2, "create", T + 100))
    live.send((1, "pay", T + 7), (3, "create", T + 668))
    assert (live.written("paid", "order_id"), live.written("timeout", "order_id")) == (
        [],
        [(1,)],
    )
    assert live.written("late", "order_id", "event_type") == [(1, "pay")]


def test_consecutive_failures_alert_immediately_regardless_of_lateness(go_live):
    live = go_live(logins.run_consecutive_failures, LINE_SCHEMA)
    live.send(f"1,a,fail,{T}", f"2,a,fail,{T}")
    live.send(f"2,a,success,{T}", "not a login")
    live.send("1,a,fail,5", f"2,a,fail,{T}")
    assert live.written("warning", "*") == [(1, T, 5, "在2秒内连续两次登录失败。")]


def test_burst_is_emitted_when_timer_fires(go_live):
    live = go_live(logins.run_failure_bursts, LINE_SCHEMA)
    live.send(f"1,a,fail,{T}", f"1,a,fail,{T + 1}", f"2,a,success,{T + 5}")
    assert live.written("warning", "user_id") == []
    live.send(f"1,a,fail,{T + 2}", f"2,a,success,{T + 6}")
    assert live.written("warning", "*") == [
        (1, T, T + 2, 3, "在2秒之内连续登录失败3次。")
    ]


def test_late_hit_is_excluded_only_from_closed_windows(go_live):
    def make_hit(second, url):
        return f"a - - {datetime.fromtimestamp(T + second, UTC):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"

    top_url_exprs = "window_end / 1000", r"regexp_extract(report, 'No1:URL=(.*)\n')"
    live = go_live(leaderboards.run_hot_urls, LINE_SCHEMA, size=15)
    live.send(make_hit(0, "/a"), make_hit(6, "/b"))
    assert live.written("reports", *top_url_exprs) == [(T + 5, "/a流量：1")]
    live.send(make_hit(1, "/late"), make_hit(1, "/late"), make_hit(11, "/b"))
    assert live.written("reports", *top_url_exprs) == [
        (T + 5, "/a流量：1"),
        (T + 10, "/late流量：2"),
    ]
    live.job.stop()
    assert live.job.late_rows == 2
    assert live.written("late", "url") == [("/late",)] * 2


def test_url_silence_alert_fires_without_new_hit_for_that_url(go_live):
    def make_hit(second, url):
        return "a", "-", (T + second) * 1000, "GET", url

    live = go_live(web.run_url_silence, ACCESS_EVENT_SCHEMA)
    live.send(
        *(make_hit(second, "/busy") for second in range(5)),
        make_hit(3, "/rare"),
        make_hit(604, "/other"),
    )
    assert live.written("alerts", "url") == []
    live.send(make_hit(606, "/other"))
    alerts = live.written("alerts", "url", "alert_ms / 1000", "recent_hits")
    assert alerts == [("/busy", T + 604, 5)]


def test_purchase_is_buffered_until_login_stream_catches_up(go_live):
    live = go_live(
        logins.run_risky_purchases, BEHAVIOR_EVENT_SCHEMA, LOGIN_EVENT_SCHEMA
    )
    live.send((1, 10, 1, "buy", T + 100), (2, 10, 1, "pv", T + SECONDS_PER_DAY))
    live.send((1, "a", "fail", T), feed=1)
    assert live.written("flagged", "user_id") == []
    live.send((1, "a", "fail", T + 100), (3, "a", "success", T + 303), feed=1)
    assert live.written("flagged", "user_id", "failures", "last_fail_time") == [
        (1, 2, T + 100)
    ]


def test_deduplication_drops_events_older_than_watermark(go_live):
    live = go_live(behavior.run_deduplication, BEHAVIOR_EVENT_SCHEMA, lateness=60)
    for offsets in ([0, 0], [100], [101], [0, 1, 50, 100]):
        live.send(*((None, 1, 1, "pv", T + offset) for offset in offsets))
    assert live.written("records", f"event_time - {T}") == [(0,), (50,), (100,), (101,)]


def test_starting_from_latest_offset_skips_backlog_only_on_first_run(spark, tmp_path):
    def make_view_message(offset):
        appended_at = datetime.fromtimestamp(T + offset, UTC)
        return "hotitems", 0, offset, f"1,{offset},1,pv,{T}".encode(), appended_at

    feed = Feed(tmp_path / "topic", MESSAGE_SCHEMA)
    output_dir = str(tmp_path / "out")
    feed.deliver([make_view_message(1)])
    leaderboards.run_hot_items_from_topic(
        spark, feed.path, output_dir, schedule=Schedule("caught_up")
    )
    feed.deliver([make_view_message(2)])
    job = leaderboards.run_hot_items_from_topic(spark, feed.path, output_dir)
    assert_same_rows(job.read("ranking").select("item_id"), [(2,)] * 12)


def test_bounded_input_is_finalized_after_last_file_and_cannot_reopen(spark, tmp_path):
    def run_job(schedule):
        return logins.run_failure_pairs(
            spark,
            feed.path,
            str(tmp_path / "out"),
            source_format="table",
            schedule=schedule,
        )

    event_times = [LONG_MIN, T, 2**62]
    feed = Feed(tmp_path / "in", LINE_SCHEMA)
    for event_time in event_times:
        feed.send(f"1,a,fail,{event_time}", f"1,a,fail,{event_time + 9}")
    run_job(Schedule("end", files_per_batch=1))

    assert_same_rows(
        run_job(Schedule("end")).read("warning").select("first_fail_time"),
        zip(event_times),
    )
    with pytest.raises(ValueError, match="has ended"):
        run_job(Schedule("caught_up"))
    feed.send(f"2,a,fail,{T}")
    with pytest.raises(ValueError, match="has ended"):
        run_job(Schedule("end"))


def test_restart_rejects_changes_to_options_that_affect_state(spark, tmp_path):
    paths = Feed(tmp_path / "in", ORDER_EVENT_SCHEMA).path, str(tmp_path / "out")
    orders.run_order_outcomes(spark, *paths, schedule=Schedule("caught_up"))
    with pytest.raises(ValueError, match="other options.*timeout-600"):
        orders.run_order_outcomes(spark, *paths, timeout=900)
