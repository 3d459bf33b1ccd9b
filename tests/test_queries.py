"""Compare each exact query with its reference SQL or, failing that, its Python reference."""

import re
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from shopsignal.cli import discover_queries
from shopsignal.operators import arrival
from shopsignal.operators.timeline import MIN_BLOCK_ROWS_SETTING
from shopsignal.session import materialize
from tests import by_hand
from tests.support import (
    assert_same_rows,
    on_written_plans,
    get_physical_plan,
    rows,
    sql_table,
)

QUERIES = discover_queries()
COLUMNS_FILE = Path(__file__).with_name("result_columns.txt")
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in COLUMNS_FILE.read_text().splitlines()
)

UNPARTITIONED_WINDOW = (
    r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)"
)
UNSCALABLE_PLAN_PATTERN = (
    f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{UNPARTITIONED_WINDOW}"
)


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


EXACT_QUERIES = sorted(
    name for name in QUERIES if get_reference_sql(name) or hasattr(by_hand, name)
)


def check_query(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    if get_reference_sql(name):
        reference_table = sql_table(data_dir, get_reference_sql(name))
        assert result.columns == reference_table.column_names
        expected = rows(reference_table)
    else:
        expected = getattr(by_hand, name)(data_dir)
    assert expected
    assert_same_rows(result, expected)
    check_plan(get_physical_plan(result))


def check_plan(plan: str) -> None:
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked():
    """Check the plan of each write, since a job's returned DataFrame only scans its output."""
    with on_written_plans(check_plan):
        yield


@pytest.fixture(scope="module")
def unusual_session(spark):
    """Return a non-UTC session that splits hot keys into blocks and disables auto-broadcast."""
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_sample_data(spark, shop_dir, side_by_side, request, name):
    side_by_side(lambda name: check_query(spark, shop_dir, name), request)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_edge_cases(
    unusual_session, awkward_dir, side_by_side, request, name
):
    side_by_side(lambda name: check_query(unusual_session, awkward_dir, name), request)


@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if re.search("late|as_arrived", name)]
)
def test_matches_reference_with_high_water_mark_lookup(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(arrival, "MIN_EVENTS_PER_TIME", 1)
    check_query(spark, awkward_dir, name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_schema_and_no_rows(
    spark, empty_dir, side_by_side, request, name
):
    def run_query(name):
        result = QUERIES[name](spark, empty_dir)
        return ", ".join(map(" ".join, result.dtypes)), result.collect()

    assert side_by_side(run_query, request) == (EXPECTED_COLUMNS[name], [])


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT a.id FROM range(3) a, range(3) b",
        "SELECT row_number() OVER (ORDER BY id) AS place FROM range(3)",
    ],
)
def test_unscalable_write_plan_is_detected(spark, statement):
    with pytest.raises(AssertionError):
        materialize(spark.sql(statement))
