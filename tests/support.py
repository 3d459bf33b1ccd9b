"""Helpers for creating test data and comparing results."""

import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shopsignal.sources.catalog import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def to_arrow(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema))


def add_seq(records: Iterable[tuple | str | None], start: int = 0) -> list[tuple]:
    """Prepend a sequence number (``seq``) to each record or line."""
    tuples = (record if isinstance(record, tuple) else (record,) for record in records)
    return [(seq, *record) for seq, record in enumerate(tuples, start)]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_rows in tables.items():
        pq.write_table(to_arrow(table_rows, SCHEMAS[name]), table_path(data_dir, name))
    return str(data_dir)


class Feed:
    """A streaming source directory that receives one new Parquet file per batch."""

    def __init__(self, folder: Path, schema: str):
        folder.mkdir(parents=True)
        self.folder = folder
        self.path = str(folder)
        self.schema = schema
        self.files = self.sent = 0
        self.opened_at = time.time()

    def deliver(self, table_rows: list[tuple]) -> None:
        staging_file = self.folder / "_draft"
        pq.write_table(to_arrow(table_rows, self.schema), staging_file)
        # Spark processes files in modification time order, so set distinct times to avoid ties.
        os.utime(staging_file, (self.opened_at + self.files,) * 2)
        staging_file.rename(self.folder / f"part-{self.files:03}.parquet")
        self.files += 1

    def send(self, *records: tuple | str | None) -> None:
        """Write a batch of records or lines, with sequence numbers that continue across calls."""
        self.deliver(add_seq(records, self.sent))
        self.sent += len(records)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        tuple(map(strip_timezone, row))
        for row in zip(*(column.to_pylist() for column in table))
    ]


def sql_table(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def sql(data_dir: str, statement: str) -> list[tuple]:
    return rows(sql_table(data_dir, statement))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows and their counts match in any order, comparing floats approximately."""
    actual = Counter(rows(actual) if isinstance(actual, DataFrame) else actual)
    expected = Counter(expected)

    def sort_rows(difference: Counter) -> list[tuple]:
        return sorted(
            difference.elements(),
            key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
        )

    unexpected = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def on_written_plans(look: Callable[[str], None]):
    """Call ``look`` with the physical plan of each DataFrame written as Parquet in this context."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        look(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]
