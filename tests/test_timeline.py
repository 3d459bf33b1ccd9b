import random

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import arrival
from shopsignal.operators.joins import skew_join
from shopsignal.operators.sequences import leading_totals, trailing_totals
from shopsignal.operators.timeline import Timeline, running_max, nearest_non_null, total
from shopsignal.plans.logins import login_incidents
from shopsignal.plans.logins_sql import LOGIN_INCIDENTS
from shopsignal.plans.shoppers import shopper_sessions
from shopsignal.plans.shoppers_sql import SHOPPER_SESSIONS
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    on_written_plans,
    settings,
    sql,
)

SCHEMA = "seq bigint, key string, time bigint, value bigint"


def random_rows(seed, count=600):
    """Generate rows with sparse values, so running aggregates must carry across all-null blocks."""
    rng = random.Random(seed)
    return [
        (
            seq,
            rng.choice(["hot"] * 6 + ["warm"] * 3 + list("abc")),
            rng.randint(-20, 20),
            rng.randint(-9, 9) if rng.random() < 0.04 else None,
        )
        for seq in rng.sample(range(10_000), count)
    ]


def reference_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        non_null[-1] if non_null else None,
        max(non_null, default=None),
        sum(non_null),
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("cut", [False, True])
def test_running_aggregates_do_not_depend_on_block_boundaries(
    spark, request, keys, cut
):
    if cut:
        request.getfixturevalue("tiny_blocks")
    data = random_rows(seed=3)
    expected = []
    for row in data:
        timeline = sorted(
            (r for r in data if not keys or r[1] == row[1]), key=lambda r: (r[2], r[0])
        )
        values = [r[3] for r in timeline]
        index = timeline.index(row)
        expected.append(
            (
                *row,
                *reference_aggregates(values[:index]),
                *reference_aggregates(values[:index:-1]),
            )
        )

    timeline = Timeline.of(create_df(spark, data, SCHEMA), keys, ["time", "seq"])
    scanned = timeline.before(
        a=nearest_non_null("value"), b=running_max("value"), c=total("value")
    ).after(d=nearest_non_null("value"), e=running_max("value"), f=total("value"))

    assert timeline.is_cut == cut
    assert_same_rows(scanned.rows, expected)


def test_hot_key_with_identical_timestamps_is_split_across_blocks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000).alias("key")
    df = spark.range(300_000).select(key, F.lit(0).alias("time"), "id")

    timeline = Timeline.of(df, ["key"], ["time", "id"])

    max_block_size = (
        timeline.blocked.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
    )
    assert max_block_size < 300_000 / 8
    indexed_df = timeline.before(place=total(F.lit(1))).rows.filter("key = -1")
    assert indexed_df.filter(F.col("place") * 3 != F.col("id")).isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("max_records, is_shuffled", [(1_000, False), (10, True)])
def test_high_water_mark_uses_lookup_below_max_records(
    spark, tmp_path, monkeypatch, keys, max_records, is_shuffled
):
    rng = random.Random(6)
    data = [
        (seq, rng.choice("ab"), seq // 150 - rng.choice([0, 0, 0, 1, 9]), None)
        for seq in range(-3_000, 3_000, 2)
    ]
    high_water_marks, expected = {}, []
    for row in data:
        key = row[1] if keys else None
        expected.append((*row, high_water_marks.get(key)))
        high_water_marks[key] = max(row[2], high_water_marks.get(key, row[2]))
    create_df(spark, rng.sample(data, len(data)), SCHEMA).write.parquet(
        str(tmp_path / "events")
    )
    monkeypatch.setattr(arrival, "MAX_RECORDS", max_records)

    result_df = arrival.with_high_water_mark(
        spark.read.parquet(str(tmp_path / "events")), "time", keys
    )

    assert_same_rows(result_df, expected)
    assert ("Window" in get_final_plan(result_df)) == is_shuffled


@pytest.mark.parametrize(
    "query, statement",
    [(login_incidents, LOGIN_INCIDENTS), (shopper_sessions, SHOPPER_SESSIONS)],
    ids=["incidents", "sessions"],
)
def test_chained_scans_over_hot_key_read_input_twice(
    spark, awkward_dir, tiny_blocks, query, statement
):
    plans = []
    with on_written_plans(plans.append):
        result_df = query(spark, awkward_dir)
    plan_lines = "\n".join([*plans, get_final_plan(result_df)]).splitlines()

    assert sum("FileScan" in line and "_block" not in line for line in plan_lines) == 2
    assert_same_rows(result_df, sql(awkward_dir, statement))


def test_trailing_and_leading_totals_per_probe(spark, tiny_blocks):
    probes = random_rows(seed=4, count=150)
    events = random_rows(seed=5, count=150)

    def get_times_in_range(probe, low, high):
        return [
            e[2] for e in events if e[1] == probe[1] and low <= e[2] - probe[2] <= high
        ]

    args = (
        create_df(spark, probes, SCHEMA),
        create_df(spark, events, SCHEMA),
        ["key"],
        "time",
        4,
    )
    assert_same_rows(
        trailing_totals(*args),
        [
            (
                *p,
                len(get_times_in_range(p, -3, 0)),
                max(get_times_in_range(p, -3, 0), default=None),
            )
            for p in probes
        ],
    )
    assert_same_rows(
        leading_totals(*args),
        [
            (
                *p,
                len(get_times_in_range(p, 0, 3)),
                min(get_times_in_range(p, 0, 3), default=None),
            )
            for p in probes
        ],
    )


def test_skew_join_with_aggregated_lookup_splits_hot_key(spark):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 40_000, numPartitions=8).select(
        key, F.sha1(F.col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            skew_join(df, df.groupBy("key").count(), ["key"])
        )
