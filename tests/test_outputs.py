import pytest
from pyspark.sql import functions as F

from shopsignal.sources import outputs
from shopsignal.sources.outputs import IdempotentTable, KeyedTable, Table
from tests.support import assert_same_rows, create_df, settings

SCHEMA = "key bigint, rank string"


@pytest.fixture
def make(spark):
    return lambda *rows: create_df(spark, rows, SCHEMA)


def test_append_is_idempotent_per_batch_id(spark, tmp_path, make):
    table = Table(spark, tmp_path, SCHEMA)
    assert_same_rows(table.read(), [])
    table.append(make((1, "a")), batch=0)
    table.append(make((1, "again")), batch=0)
    table.append(make((2, "b")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_replace_is_atomic_and_retains_old_files(spark, tmp_path, make):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(make((1, "old")))
    old_files = {path.name for path in tmp_path.rglob("*.parquet")}
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(1)
            .toDF("key")
            .withColumn("rank", F.raise_error(F.lit("broken")))
        )
    assert_same_rows(table.read(), [(1, "old")])

    table.replace(make((2, "new")))

    assert_same_rows(table.read(), [(2, "new")])
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("batch"), [(2, "new")])
    assert old_files <= {path.name for path in tmp_path.rglob("*.parquet")}


def test_upserts_keep_latest_row_and_compact_old_batches(spark, tmp_path, make):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_batches=2)
    changes = [[(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, "c")], [(1, None)]]
    for batch_id in (0, 1, 2, 1, 3):
        table.upsert(make(*changes[batch_id]), batch_id)

    assert table.batches() == [2, 3]
    assert_same_rows(table.read(), [(1, None), (2, "b"), (3, "c")])
    assert_same_rows(
        table.read(matching=make((3, "x"), (3, "y"), (4, "z"))), [(3, "c")]
    )


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, tmp_path, make):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_batches=3)
    table.upsert(spark.range(0, 10**6, 1, 2).selectExpr("id AS key", "'old' AS rank"))
    for version in "abcd":
        changes = make(*((key, version) for key in range(700_000, 700_010)))
        table.upsert(changes)
    assert table.batches() == [0, 3, 4]

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(matching=changes)
        assert sorted(matched_df.collect()) == sorted(changes.collect())
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


def test_lookup_with_many_keys_uses_range_filter(spark, tmp_path, make, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_KEYS_TO_LIST", 1)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(make(*enumerate("abcde")))
    assert_same_rows(
        table.read(matching=make((1, "x"), (3, "x"))), [(1, "b"), (3, "d")]
    )


def test_add_is_idempotent_per_delivery_id(spark, tmp_path, make):
    table = IdempotentTable(spark, tmp_path, SCHEMA)
    for delivery_id in ("monday", "tuesday", "monday"):
        assert_same_rows(
            table.add(make((1, "a")), delivery_id), [(1, "a", delivery_id)]
        )
    assert table.read().count() == 2
