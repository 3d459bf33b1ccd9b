"""Test batch job outputs and how reruns affect them."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_DAY
from shopsignal.jobs import behavior, ingestion, leaderboards, summary
from shopsignal.jobs.leaderboards_sql import REFRESH_HOT_ITEMS
from shopsignal.sources.catalog import LINE_SCHEMA, table_path
from shopsignal.sources.feeds import MalformedLineError
from tests.support import assert_same_rows, create_df, add_seq, rows, sql, write_tables


def stored(spark, path):
    return spark.read.parquet(str(path)).drop("batch")


def test_ingestion_deduplicates_overlapping_batches(spark, tmp_path):
    lines = add_seq(["1,create,5", "header", "1,create,5", "2,pay,x", "2,pay,9"])
    for batch in (lines[:3], lines[:3], [], lines[1:]):
        events = ingestion.ingest(
            create_df(spark, batch, LINE_SCHEMA), "order", str(tmp_path)
        )

    assert_same_rows(events.select("seq", "order_id"), [(0, 1), (2, 1), (4, 2)])
    assert_same_rows(
        stored(spark, tmp_path / "quarantine"),
        [(1, "header", "too_few_fields"), (3, "2,pay,x", "bad_number")],
    )


def test_strict_ingestion_fails_before_writing(spark, tmp_path):
    lines = create_df(spark, add_seq(["1,create,5", "1.5,pay,6"]), LINE_SCHEMA)
    with pytest.raises(MalformedLineError, match="bad_number"):
        ingestion.ingest(lines, "order", str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


def test_strict_ingestion_reads_each_line_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda line: read_count.add(1) or line).asNondeterministic()
    lines = create_df(spark, add_seq(["1,create,5", "1,pay,6"]), LINE_SCHEMA)
    lines = lines.withColumn("line", count_reads_udf("line"))

    assert ingestion.ingest(lines, "order", str(tmp_path), strict=True).count() == 2
    assert read_count.value == 2


def test_validation_counts_sum_to_feed_totals(spark, tmp_path):
    feeds = {
        "order": ["1,create,5", None, "1,pay,6"],
        "login": ["1,a,fail,5"],
        "access": [],
    }
    tables = {
        feed: create_df(spark, add_seq(lines), LINE_SCHEMA)
        for feed, lines in feeds.items()
    }
    for _ in range(2):
        ingestion.validate(tables, str(tmp_path))

    assert_same_rows(
        stored(spark, tmp_path / "quarantine"), [("order", 1, None, "empty")]
    )
    assert_same_rows(
        stored(spark, tmp_path / "counts"),
        [("order", 2, 1), ("login", 1, 0), ("access", 0, 0)],
    )


def test_item_reports_from_text_files_overwrite_previous_output(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "a.csv").write_bytes(b"1,10,1,pv,0\r\n2,20,1,pv,1\r\nuser,item\r\n")
    (source / "b.csv").write_bytes(b"3,20,1,pv,2")
    assert leaderboards.run_hot_items(spark, str(source), str(output)).count() == 12

    leaderboards.run_hot_items(spark, str(source), str(output), size=60, slide=60, n=1)
    with pytest.raises(MalformedLineError, match="a.csv"):
        leaderboards.run_hot_items(spark, str(source), str(output), strict=True)

    [(window_end, report)] = rows(stored(spark, output / "reports"))
    assert (window_end, report.splitlines()[3:-1]) == (
        60_000,
        ["No1:商品ID：20浏览量：2"],
    )
    assert_same_rows(
        stored(spark, output / "quarantine").drop("file"),
        [("user,item\r", "too_few_fields")],
    )


def test_leaderboard_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    paths = [
        table_path(awkward_dir, name) for name in ("behavior_events", "behavior_lines")
    ]
    leaderboards.run_hot_items_refresh(
        spark, *paths, str(tmp_path / "out"), source_format="table"
    )
    files_before = set(tmp_path.rglob("*.parquet"))

    rerun_df = leaderboards.run_hot_items_refresh(
        spark, *paths, str(tmp_path / "out"), source_format="table"
    )

    assert_same_rows(
        rerun_df,
        [(*row[:-1], "unchanged") for row in sql(awkward_dir, REFRESH_HOT_ITEMS)],
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before

    (tmp_path / "more.csv").write_text("1,2,3,pv,400000\n")
    refreshed_df = leaderboards.run_hot_items_refresh(
        spark, paths[0], str(tmp_path / "more.csv"), str(tmp_path / "out")
    )
    changed_df = refreshed_df.filter("change_kind <> 'unchanged'").drop("window_end")
    assert_same_rows(changed_df, [(1, 2, 2, "updated")] * 12)


@pytest.mark.parametrize("most_days", [behavior.MAX_DAYS_TO_LIST, 0])
def test_archive_merge_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, most_days
):
    monkeypatch.setattr(behavior, "MAX_DAYS_TO_LIST", most_days)

    def run_merge():
        paths = [
            table_path(awkward_dir, name)
            for name in ("behavior_events", "behavior_lines")
        ]
        daily_counts = rows(
            behavior.run_archive_merge(
                spark, *paths, str(tmp_path), source_format="table"
            )
        )
        return daily_counts, [
            stored(spark, tmp_path / name).count() for name in ("archive", "quarantine")
        ]

    (first_counts, first_sizes), (second_counts, second_sizes) = (
        run_merge(),
        run_merge(),
    )

    assert_same_rows(
        second_counts, [(day, total, 0, total) for day, _, _, total in first_counts]
    )
    assert second_sizes == first_sizes


def test_daily_summary_overwrites_only_days_in_input(spark, tmp_path):
    for run, days in enumerate([[0, 1], [1, 1, 2]]):
        data_dir = write_tables(
            tmp_path / str(run),
            behavior_events=[],
            access_events=[],
            login_events=[],
            order_events=add_seq((1, "create", day * SECONDS_PER_DAY) for day in days),
        )
        summary.run_daily_summary(spark, data_dir, str(tmp_path / "out"))

    assert_same_rows(
        stored(spark, tmp_path / "out" / "summary").select("day", "order_creates"),
        [(date(1970, 1, 1), 1), (date(1970, 1, 2), 2), (date(1970, 1, 3), 1)],
    )
