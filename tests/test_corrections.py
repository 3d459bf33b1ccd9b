"""Tests for how often the corrections job looks up its stored records."""

import pyarrow.parquet as pq

from shopsignal.jobs import corrections
from shopsignal.sources.catalog import table_path
from tests import by_hand
from tests.support import assert_same_rows, add_seq, write_tables

T = 1_700_000_000


def test_backlog_is_looked_up_and_evaluated_once(spark, tmp_path, monkeypatch):
    # All lines, including the malformed ones, are synthetic test data.
    orders = [
        f"1,create,{T}",
        f"2,create,{T}",
        f"2,create,{T}",
        None,
        f"4,create,{T + 900}",
    ]
    orders += [f"1,pay,{T + 5}", f"3,create,{T}", "", f",pay,{T}"]
    logins = [f"1,a,fail,{T}", f"1,a,fail,{T + 2}", *2 * [f"2,a,fail,{T + 900}"], None]
    logins += [f"1,a,success,{T + 1}"]
    data_dir = write_tables(
        tmp_path, order_lines=add_seq(orders), login_lines=add_seq(logins)
    )
    original_lookup = corrections.with_keys_of
    cached_flags = []

    def spy_on_lookup(stored_df, keys_df, keys, **options):
        cached_flags.append(keys_df.is_cached)
        return original_lookup(stored_df, keys_df, keys, **options)

    monkeypatch.setattr(corrections, "with_keys_of", spy_on_lookup)
    sources = table_path(data_dir, "order_lines"), table_path(data_dir, "login_lines")
    job = corrections.run_corrections(
        spark, *sources, str(tmp_path / "out"), source_format="table"
    )

    results_df = job.read("deadline").union(job.read("burst"))
    assert_same_rows(results_df, by_hand.late_event_corrections_job(data_dir))
    assert_same_rows(job.read("late_order").select("seq"), [(5,), (6,)])
    assert_same_rows(job.read("quarantine_order").select("seq"), [(3,), (7,), (8,)])
    assert cached_flags == [True, True]
    (history_file,) = (tmp_path / "out" / "order_records").rglob("*.parquet")
    assert pq.read_table(history_file)["is_late"].to_pylist() == 4 * [False] + 2 * [
        True
    ]
