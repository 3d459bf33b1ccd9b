import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN
from shopsignal.functions.reports import (
    ITEM_REPORT_LAYOUT,
    URL_REPORT_LAYOUT,
    render_reports,
)
from shopsignal.operators.windows import (
    SlidingWindows,
    count_spans,
    top_per_window,
    window_counts,
)
from shopsignal.plans import items, urls
from shopsignal.sources.catalog import BEHAVIOR_EVENT_SCHEMA, LINE_SCHEMA
from shopsignal.sources.feeds import parse_access
from tests.support import assert_same_rows, get_final_plan, create_df, add_seq, rows

NOON = 1_511_658_000
VIEWS = add_seq(
    [
        (1, 10, 1, "pv", NOON),
        (2, 10, 1, "pv", NOON + 10),
        (3, 20, 1, "pv", NOON + 20),
        (4, 30, 2, "pv", NOON + 299),
        (5, 40, 2, "pv", NOON + 299),
        (6, 40, 2, "buy", NOON + 299),
        (7, 40, 2, "pv", NOON + 300),
    ]
)


@pytest.mark.parametrize(
    "size, slide", [(60, 60), (60, 5), (50, 7), (120, 1), (101, 2)]
)
def test_counts_and_ranks_match_builtin_spark_windows(spark, monkeypatch, size, slide):
    rng = random.Random(size)
    data = [
        (int(rng.paretovariate(0.8)), rng.randint(-1_500, 1_500)) for _ in range(900)
    ]
    events_df = create_df(spark, data + [(999, 700)] * 30, "key bigint, time bigint")
    window = F.window(
        F.timestamp_seconds("time"), f"{size} seconds", f"{slide} seconds"
    )
    expected_counts = rows(
        events_df.groupBy("key", window)
        .count()
        .select("key", F.unix_millis("window.end"), "count")
    )
    by_window = defaultdict(list)
    for key, end, count in expected_counts:
        by_window[end].append((-count, key))
    expected_top_n = [
        (end, rank, key, -count)
        for end, entries in by_window.items()
        for rank, (count, key) in enumerate(sorted(entries)[:3], 1)
    ]

    windows = SlidingWindows(size, slide)
    spans_df = count_spans(windows.spanned(events_df, "time"), ["key"])

    assert_same_rows(window_counts(spans_df, windows, "key"), expected_counts)
    assert_same_rows(top_per_window(spans_df, windows, "key", 3), expected_top_n)
    monkeypatch.setattr("shopsignal.operators.windows.MAX_BARS", 2)
    assert_same_rows(top_per_window(spans_df, windows, "key", 3), expected_top_n)


def test_ties_break_by_lowest_item_id_and_window_end_is_exclusive(spark):
    leaderboards = {300: [(10, 2), (20, 1), (30, 1)], 3_900: [(40, 1)]}
    leaderboards |= {end: [(10, 2), (40, 2), (20, 1)] for end in range(600, 3_900, 300)}
    expected = [
        ((NOON + end) * 1000, rank, *entry)
        for end, leaderboard in leaderboards.items()
        for rank, entry in enumerate(leaderboard, 1)
    ]
    assert_same_rows(
        items.rank_items(create_df(spark, VIEWS, BEHAVIOR_EVENT_SCHEMA)), expected
    )


def test_item_report_text(spark):
    leaderboard_df = items.rank_items(
        create_df(spark, VIEWS, BEHAVIOR_EVENT_SCHEMA), n=2
    )
    assert min(rows(render_reports(leaderboard_df, ITEM_REPORT_LAYOUT)))[1] == (
        "\n===========================\n"
        "时间:2017-11-26 01:05:00.0\n"
        "No1:商品ID：10浏览量：2\n"
        "No2:商品ID：20浏览量：1\n"
        "==============================================="
    )


def test_url_report_ignores_logged_utc_offset_and_uses_configured_timezone(spark):
    lines = [
        "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a%s",
        "192.0.2.2 - - 17/05/2015:10:05:04 +0800 GET /a%s",
        "192.0.2.3 - - 17/05/2015:10:05:05 +0000 POST /b",
    ]
    requests_df = parse_access(
        create_df(spark, add_seq(lines), LINE_SCHEMA), "Asia/Shanghai"
    ).accepted
    leaderboard_df = urls.rank_urls(requests_df)

    assert leaderboard_df.count() == 240
    assert min(
        rows(render_reports(leaderboard_df, URL_REPORT_LAYOUT, "Asia/Shanghai"))
    ) == (
        1_431_828_305_000,
        "\n=========================================\n"
        "时间：2015-05-17 10:05:05.0\n"
        "No1:URL=/a%s流量：2\n"
        "=========================================\n",
    )


def test_mean_time_is_truncated_towards_zero_and_cannot_overflow(spark):
    times_by_item = {1: [10, 11], 2: [-10, -11], 3: [LONG_MAX, LONG_MAX]}
    views = add_seq(
        (0, item_id, 0, "pv", time)
        for item_id, times in times_by_item.items()
        for time in times
    )
    means_df = items.mean_view_times(create_df(spark, views, BEHAVIOR_EVENT_SCHEMA))
    assert_same_rows(means_df, [(1, 2, 10.0), (2, 2, -10.0), (3, 2, float(LONG_MAX))])


def test_leaderboard_tolerates_out_of_range_timestamps(spark):
    views = add_seq((0, 1, 0, "pv", time) for time in (LONG_MIN, 0, LONG_MAX))
    assert (
        items.rank_items(create_df(spark, views, BEHAVIOR_EVENT_SCHEMA)).count() == 12
    )


@pytest.mark.parametrize("size, slide", [(10, 0), (10, 11), (-5, -5)])
def test_rejects_invalid_window_parameters(size, slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(size, slide)


def test_leaderboard_pushes_down_filter_and_limits_before_shuffle(spark, shop_dir):
    plan = get_final_plan(items.hot_items(spark, shop_dir))
    assert "EqualTo(behavior,pv)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )
    assert "row_number(), 3, Partial" in plan
    assert "Python" not in plan
