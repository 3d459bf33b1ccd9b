"""Cutting a stream into batches, crashing and restarting changes no job's final result."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.functions.epoch import SECONDS_PER_DAY, MIN_EPOCH_SECONDS
from shopsignal.jobs import (
    audience,
    behavior,
    ingestion,
    leaderboards,
    logins,
    orders,
    topic,
    web,
)
from shopsignal.jobs import (
    behavior_sql,
    ingestion_sql,
    leaderboards_sql,
    logins_sql,
    orders_sql,
)
from shopsignal.jobs import topic_sql, web_sql
from shopsignal.plans.items_sql import IS_VIEW, SLIDING_HOURS
from shopsignal.sources import feeds_sql
from shopsignal.sources.catalog import (
    LINE_SCHEMA,
    ORDER_EVENT_SCHEMA,
    SCHEMAS,
    table_path,
)
from shopsignal.sources.outputs import Table
from shopsignal.streaming.job import Schedule
from tests import by_hand
from tests.awkward import DELAYS
from tests.support import Feed, assert_same_rows, sql

TABLE_SOURCE_OPTIONS = {"source_format": "table"}
MAX_LATENESS_OPTIONS = {"lateness": max(DELAYS) + 2}


def build_quarantine_sql(checked, origin="seq"):
    return f"SELECT {origin}, line, reason FROM ({checked}) WHERE reason IS NOT NULL"


INVALID_LOGINS_SQL = build_quarantine_sql(feeds_sql.CHECKED_LOGINS)
INVALID_ORDERS_SQL = build_quarantine_sql(feeds_sql.CHECKED_ORDERS)
INVALID_MESSAGES_SQL = build_quarantine_sql(
    feeds_sql.CHECKED_MESSAGES, "partition_id, msg_offset"
)
KEYLESS_MESSAGES_SQL = (
    "SELECT 'hotitems', encode(line), NULL FROM behavior_lines WHERE line NOT NULL"
)

# Each job with the tables that it streams, its options, and what each output should hold.
JOBS = {
    ingestion.run_ingest: (
        ["login_lines"],
        TABLE_SOURCE_OPTIONS | {"feed": "login"},
        {"events": ingestion_sql.INGEST_LOGINS, "quarantine": INVALID_LOGINS_SQL},
    ),
    topic.run_publish: (
        ["behavior_lines"],
        TABLE_SOURCE_OPTIONS,
        {"messages": KEYLESS_MESSAGES_SQL},
    ),
    topic.run_topic_ingest: (
        ["behavior_topic"],
        {},
        {
            "events": f"""
                SELECT *, epoch_ms(event_time * 1000) FROM ({topic_sql.STREAM_INGEST_TOPIC})""",
            "quarantine": INVALID_MESSAGES_SQL,
        },
    ),
    leaderboards.run_hot_items_from_topic: (
        ["behavior_topic"],
        MAX_LATENESS_OPTIONS | {"start": "earliest"},
        {
            "ranking": leaderboards_sql.HOT_ITEMS_TOPIC_JOB,
            "quarantine": INVALID_MESSAGES_SQL,
        },
    ),
    leaderboards.run_hot_urls: (
        ["access_lines"],
        TABLE_SOURCE_OPTIONS | MAX_LATENESS_OPTIONS,
        {
            "reports": leaderboards_sql.HOT_URLS_JOB,
            "quarantine": build_quarantine_sql(feeds_sql.CHECKED_ACCESS),
        },
    ),
    logins.run_consecutive_failures: (
        ["login_lines"],
        TABLE_SOURCE_OPTIONS,
        {
            "warning": logins_sql.CONSECUTIVE_FAILURES_JOB,
            "quarantine": INVALID_LOGINS_SQL,
        },
    ),
    logins.run_failure_pairs: (
        ["login_lines"],
        TABLE_SOURCE_OPTIONS | MAX_LATENESS_OPTIONS,
        {"warning": logins_sql.FAILURE_PAIRS_JOB, "input": ingestion_sql.INGEST_LOGINS},
    ),
    logins.run_failure_bursts: (
        ["login_lines"],
        TABLE_SOURCE_OPTIONS | MAX_LATENESS_OPTIONS,
        {"warning": logins_sql.FAILURE_BURSTS_JOB},
    ),
    logins.run_new_address_alerts: (
        ["login_lines"],
        TABLE_SOURCE_OPTIONS,
        {"alerts": logins_sql.STREAM_NEW_IP_LOGINS},
    ),
    logins.run_risky_purchases: (
        ["behavior_events", "login_events"],
        MAX_LATENESS_OPTIONS,
        {"flagged": logins_sql.STREAM_RISKY_PURCHASES},
    ),
    orders.run_order_outcomes: (
        ["order_events"],
        MAX_LATENESS_OPTIONS,
        {
            status: f"FROM ({orders_sql.ORDER_OUTCOMES_JOB}) WHERE status = '{status}'"
            for status in ("paid", "timeout")
        },
    ),
    orders.run_order_deadlines: (
        ["order_lines"],
        TABLE_SOURCE_OPTIONS | MAX_LATENESS_OPTIONS,
        {"verdicts": by_hand.order_deadlines_job},
    ),
    orders.run_order_status: (
        ["order_lines"],
        TABLE_SOURCE_OPTIONS,
        {"status": orders_sql.STREAM_ORDER_STATUS_UPSERT},
    ),
    orders.run_pay_match: (
        ["order_lines"],
        TABLE_SOURCE_OPTIONS,
        {"matches": orders_sql.ORDER_PAY_MATCH_JOB, "quarantine": INVALID_ORDERS_SQL},
    ),
    behavior.run_deduplication: (
        ["behavior_events"],
        MAX_LATENESS_OPTIONS,
        {"records": behavior_sql.STREAM_DEDUP_BEHAVIOR},
    ),
    behavior.run_item_stats: (
        ["behavior_events"],
        {},
        {"item_stats": behavior_sql.STREAM_ITEM_STATS_UPSERT},
    ),
    web.run_visits: (
        ["access_events"],
        MAX_LATENESS_OPTIONS | {"earliest": MIN_EPOCH_SECONDS},
        {"visits": web_sql.STREAM_VISITOR_SESSIONS},
    ),
    web.run_url_silence: (
        ["access_events"],
        MAX_LATENESS_OPTIONS,
        {"alerts": web_sql.STREAM_URL_SILENCE},
    ),
    audience.run_window_visitors: (
        ["behavior_events"],
        MAX_LATENESS_OPTIONS | {"publish_every": 900},
        {"visitors": f"""
                SELECT window_end, count(*), count(DISTINCT user_id)
                FROM (SELECT *, {SLIDING_HOURS} AS window_end FROM behavior_events WHERE {IS_VIEW})
                GROUP BY window_end"""},
    ),
}

IGNORED_COLUMNS = {
    "messages": ["partition_id", "msg_offset", "appended_at"],
    "status": ["last_is_live", "last_seq"],
}


def roll_back_checkpoints(log: str, output: Path, query: str = "*") -> None:
    """Leave the checkpoints as a crash does that comes just before a log's next entry."""
    for entries in output.glob(f"_checkpoints/{query}/{log}"):
        last = max(entries.glob("[0-9]*"), key=lambda path: int(path.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def split_into_three_batches(data_dir: str, name: str) -> list[list[tuple]]:
    is_topic = name == "behavior_topic"
    arrived = sql(
        data_dir, f"FROM {name} ORDER BY {'appended_at' if is_topic else 'seq'}"
    )
    one = len(arrived) * 9 // 20
    two = len(arrived) * 13 // 20
    redelivered = arrived[::9] if is_topic else []
    return [arrived[:one][::-1], arrived[one:two], arrived[two:] + redelivered]


@pytest.mark.parametrize("entry_point", JOBS)
def test_result_survives_batching_and_a_crash(
    spark, awkward_dir, tmp_path_factory, side_by_side, request, entry_point
):
    def check(entry_point):
        tables, options, outputs = JOBS[entry_point]
        folder = tmp_path_factory.mktemp(entry_point.__name__)
        feeds = {
            Feed(folder / name, SCHEMAS[name]): split_into_three_batches(
                awkward_dir, name
            )
            for name in tables
        }
        places = {
            "history": table_path(awkward_dir, tables[0].replace("lines", "events"))
        }
        places |= {name: str(folder / name) for name in ("destination", "output")}
        paths = (feed.path for feed in feeds)
        arguments = [
            places.get(name) or next(paths)
            for name in inspect.getfullargspec(entry_point).args[1:]
        ]

        for feed, (first, second, _) in feeds.items():
            feed.deliver(first)
            feed.deliver(second)
        entry_point(
            spark,
            *arguments,
            **options,
            schedule=Schedule("caught_up", files_per_batch=1),
        )
        roll_back_checkpoints("commits", folder / "output")
        for feed, (*_, last) in feeds.items():
            feed.deliver(last)
        job = entry_point(spark, *arguments, **options, schedule=Schedule("end"))

        for name, expected in outputs.items():
            rows = (
                expected(awkward_dir)
                if callable(expected)
                else sql(awkward_dir, expected)
            )
            assert_same_rows(job.read(name).drop(*IGNORED_COLUMNS.get(name, [])), rows)

    side_by_side(check, request)


@pytest.fixture
def fail_once_on(monkeypatch):
    """Make the first write to the named output fail."""

    def arm(name):
        append = Table.append
        failures = [OSError("disk full")]

        def flaky(table, *arguments):
            if failures and table.folder.path.endswith(name):
                raise failures.pop()
            append(table, *arguments)

        monkeypatch.setattr(Table, "append", flaky)

    return arm


def test_a_failure_between_two_outputs_repeats_neither(spark, tmp_path, fail_once_on):
    feed = Feed(tmp_path / "in", ORDER_EVENT_SCHEMA)
    feed.send(
        (1, "create", SECONDS_PER_DAY),
        (2, "create", SECONDS_PER_DAY),
        (2, "pay", SECONDS_PER_DAY + 7),
    )
    fail_once_on("timeout")
    with pytest.raises(OSError, match="disk full"):
        orders.run_order_outcomes(spark, feed.path, str(tmp_path / "out"))

    job = orders.run_order_outcomes(spark, feed.path, str(tmp_path / "out"))

    assert_same_rows(
        job.read("paid"), [(2, SECONDS_PER_DAY, "paid", "payed successfully")]
    )
    assert_same_rows(job.read("timeout"), [(1, SECONDS_PER_DAY, "timeout", "timeout")])


def test_a_stop_just_before_the_closing_batch_loses_nothing(
    spark, tmp_path, fail_once_on
):
    feed = Feed(tmp_path / "in", SCHEMAS["access_events"])
    output = tmp_path / "out"
    feed.send(("a", "-", 5000, "GET", "/"))
    web.run_visits(spark, feed.path, str(output), schedule=Schedule("caught_up"))
    fail_once_on("visits")
    with pytest.raises(StreamingQueryException, match="disk full"):
        web.run_visits(spark, feed.path, str(output))
    roll_back_checkpoints("offsets", output, "visits")

    job = web.run_visits(spark, feed.path, str(output))

    assert_same_rows(job.read("visits"), [("a", 5000, 5000, 1, "/", "/")])


def test_purchases_released_by_a_batch_of_only_logins_stay_purchases(spark, tmp_path):
    purchases = Feed(tmp_path / "behavior", SCHEMAS["behavior_events"])
    attempts = Feed(tmp_path / "logins", SCHEMAS["login_events"])
    purchases.send(
        (1, 10, 1, "buy", SECONDS_PER_DAY),
        (2, 10, 1, "buy", SECONDS_PER_DAY),
        (3, 10, 1, "pv", 9 * SECONDS_PER_DAY),
    )
    for day in (1, 2, 3):
        attempts.send((1, "a", "fail", day * SECONDS_PER_DAY))

    job = logins.run_risky_purchases(
        spark,
        purchases.path,
        attempts.path,
        str(tmp_path / "out"),
        schedule=Schedule("end", 1),
    )

    assert_same_rows(
        job.read("flagged"), [(0, 1, 10, SECONDS_PER_DAY, 1, SECONDS_PER_DAY)]
    )


def test_a_failure_before_the_last_attempts_are_stored_repeats_no_alert(
    spark, tmp_path, fail_once_on
):
    feed = Feed(tmp_path / "in", LINE_SCHEMA)
    feed.send("1,a,fail,10", "1,a,fail,11")
    fail_once_on("last_attempts")
    with pytest.raises(StreamingQueryException, match="disk full"):
        logins.run_consecutive_failures(
            spark, feed.path, str(tmp_path / "out"), **TABLE_SOURCE_OPTIONS
        )
    feed.send("1,a,fail,12")

    job = logins.run_consecutive_failures(
        spark, feed.path, str(tmp_path / "out"), **TABLE_SOURCE_OPTIONS
    )

    assert_same_rows(
        job.read("warning").drop("warning_msg"), [(1, 10, 11), (1, 11, 12)]
    )
