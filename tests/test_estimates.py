"""Test that approximate queries stay within their error bounds and keep other counts exact."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_DAY
from shopsignal.functions.epoch_sql import utc_day, window_ends
from shopsignal.jobs import audience
from shopsignal.operators.sketches import bloom_filter, might_contain
from shopsignal.plans import urls
from shopsignal.plans.items_sql import IS_VIEW, SLIDING_HOURS
from shopsignal.plans.urls_sql import IS_HIT
from shopsignal.sources.catalog import table_path
from shopsignal.sources.feeds_sql import PARSED_ACCESS
from tests.support import assert_same_rows, add_seq, rows, sql, write_tables


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def assert_heavy_hitter_urls(estimated, exact_counts):
    """Assert that the estimated heavy hitters are within their error bounds.

    ``exact_counts`` maps ``(window_end, url)`` to the exact hit counts of the URL and the window.
    """
    assert {
        key
        for key, (url_hits, total_hits) in exact_counts.items()
        if url_hits > 0.01 * total_hits
    } <= {row[:2] for row in estimated}
    for window_end, url, estimated_hits, window_hits in estimated:
        url_hits, total_hits = exact_counts[window_end, url]
        assert window_hits == total_hits
        assert url_hits >= 0.005 * total_hits
        assert abs(estimated_hits - url_hits) <= 0.0025 * total_hits


def test_heavy_hitter_urls(spark, data_dir):
    exact = sql(
        data_dir,
        f"""SELECT window_end, url, count(*), sum(count(*)) OVER (PARTITION BY window_end)::BIGINT
            FROM (SELECT url, {window_ends("event_time_ms", 3600, 3600)} AS window_end
                  FROM access_events WHERE {IS_HIT})
            GROUP BY window_end, url""",
    )
    estimated = rows(urls.approx_hot_urls(spark, data_dir))
    assert_heavy_hitter_urls(estimated, {row[:2]: row[2:] for row in exact})


def test_heavy_hitter_urls_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    unique_url = F.col("id").cast("string")
    url = (
        F.when(bucket < 11, "/heavy").when(bucket < 15, "/light").otherwise(unique_url)
    )
    requests_df = spark.range(200_000).select(
        url.alias("url"), F.col("id").alias("event_time_ms")
    )
    estimated = rows(urls.find_heavy_hitter_urls(requests_df))
    assert_heavy_hitter_urls(estimated, {(3_600_000, "/heavy"): (2_200, 200_000)})


def test_window_visitors(spark, data_dir):
    exact = sql(
        data_dir,
        f"""SELECT window_end, count(*), count(DISTINCT user_id)
            FROM (SELECT *, {SLIDING_HOURS} AS window_end FROM behavior_events WHERE {IS_VIEW})
            GROUP BY window_end ORDER BY window_end""",
    )
    estimated = sorted(rows(audience.approx_window_visitors(spark, data_dir)))
    assert estimated == [
        (end, views, approx_count(users)) for end, views, users in exact
    ]


def test_category_reach(spark, data_dir):
    exact = sql(
        data_dir,
        f"""WITH viewed AS (
                SELECT category_id, {utc_day("event_time")} AS day, user_id FROM behavior_events
                WHERE behavior = 'pv' AND user_id IS NOT NULL)
            SELECT category_id, days.day, count(*) FILTER (viewed.day = days.day),
                count(DISTINCT user_id) FILTER (viewed.day = days.day), count(DISTINCT user_id)
            FROM (SELECT DISTINCT category_id, day FROM viewed) days JOIN viewed USING (category_id)
            WHERE viewed.day BETWEEN days.day - 6 AND days.day
            GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(rows(audience.approx_category_reach(spark, data_dir)))
    assert estimated == [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in exact
    ]


def test_weekly_reach_needs_only_stored_sketches_for_earlier_days(spark, tmp_path):
    for day, user_ids in enumerate([range(30_000), range(20_000, 50_000)]):
        views = add_seq(
            (user_id, 1, 1, "pv", day * SECONDS_PER_DAY) for user_id in user_ids
        )
        day_dir = write_tables(tmp_path / str(day), behavior_events=views)
        source = table_path(day_dir, "behavior_events")
        reach_df = audience.run_category_reach(spark, source, str(tmp_path / "out"))

    assert max(rows(reach_df)) == (
        1,
        date(1970, 1, 2),
        30_000,
        approx_count(30_000),
        approx_count(50_000),
    )
    sketches_df = spark.read.parquet(str(tmp_path / "out" / "summaries"))
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000


def test_returning_visitors(spark, data_dir):
    known_ips = {ip for (ip,) in sql(data_dir, "SELECT DISTINCT ip FROM access_events")}
    expected_counts = sql(
        data_dir, f"SELECT ip, count(*) FROM {PARSED_ACCESS} GROUP BY ip"
    )

    result = rows(audience.approx_returning_visitors(spark, data_dir))

    assert_same_rows([row[:2] for row in result], expected_counts)
    assert all(seen for ip, _, seen in result if ip in known_ips)
    false_positive_flags = [seen for ip, _, seen in result if ip not in known_ips]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 1


def test_later_runs_reuse_stored_visitor_summary(spark, shop_dir, tmp_path):
    def run_job(**options):
        source = table_path(shop_dir, "access_lines")
        return audience.run_returning_visitors(
            spark, source, str(tmp_path), source_format="table", **options
        )

    with pytest.raises(ValueError, match="no summary"):
        run_job()
    first_run_rows = rows(run_job(history=table_path(shop_dir, "access_events")))
    assert_same_rows(run_job(), first_run_rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).select(
        "id", F.col("id").cast("string").alias("value")
    )
    bloom = bloom_filter(values_df.filter("id < 50000"), "value")
    matched_df = might_contain(values_df, "value", bloom, "found").filter("found")
    assert matched_df.filter("id < 50000").count() == 50_000
    assert matched_df.filter("id >= 50000").count() < 0.003 * 50_000
