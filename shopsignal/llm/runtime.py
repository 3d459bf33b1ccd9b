"""Spark helpers for the corpus operators: code distribution, Arrow UDFs and scratch tables."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.text import SLICE_BYTES, slice_texts
from shopsignal.session import new_scratch_path, shuffle_partitions
from shopsignal.sources.folders import Folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each batch is copied off-heap several times during transfer to Python, so Spark's 64 MB default
# is too large for document-sized rows.
ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)

# A task writes up to this many bucket files concurrently before falling back to sorting its rows.
BUCKETED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    SHUFFLE_CLEANUP_KEY: "true",
}


class BucketedTable(NamedTuple):
    """Two views of a table: ``rows`` is partitioned by size; ``by_key`` groups with no shuffle."""

    rows: DataFrame
    by_key: DataFrame


Store = Callable[[DataFrame], DataFrame]
BucketedStore = Callable[[DataFrame], BucketedTable]

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, and set the Arrow batch size if unset."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES_CONF)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, source in _iter_source_files(
                resources.files("shopsignal"), "shopsignal"
            ):
                zip_file.writestr(name, source)
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.put("shopsignal-workers.zip", archive.getvalue())
        sc.addPyFile(folder.child("shopsignal-workers.zip"))
        _shipped_to.add(sc.applicationId)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised function in slices of about ``slice_bytes``, never splitting a text."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[s]) for s in slice_texts(batch, slice_bytes)]
        )

    return make_arrow_udf(apply, return_type)(texts)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs once per row, even if several expressions use its result."""
    ship_library(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, clean up the upstream shuffle files and read it back.

    The table survives executor loss, and its known size lets Spark decide whether to broadcast it.
    """
    spark = rows.sparkSession
    ship_library(spark)
    path = path or new_scratch_path(spark, "stage")
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` function that writes to a temporary directory, which is deleted on exit."""
    folder = Folder(spark, new_scratch_path(spark, "steps"))
    table_paths = []

    def write_table(rows: DataFrame) -> DataFrame:
        table_paths.append(folder.child(str(len(table_paths))))
        return store(rows, table_paths[-1])

    try:
        yield write_table
    finally:
        folder.remove()


@contextmanager
def bucketed_tables(spark: SparkSession, key: str) -> Iterator[BucketedStore]:
    """Like ``scratch_tables``, but bucket by ``key`` for cogrouping large rows with smaller ones.

    The buckets match Spark's hash partitioning, so only the other side is shuffled. Spark keeps
    bucketing metadata in its catalog, so each table is registered there until the context exits.
    """
    folder = Folder(spark, new_scratch_path(spark, "buckets"))
    n_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table_names = []

    def write_table(rows: DataFrame) -> BucketedTable:
        ship_library(spark)
        table_names.append(name := f"shopsignal_scratch_{uuid.uuid4().hex}")
        # Use a full URI, since the catalog resolves relative paths against the warehouse directory.
        path = f"{unquote(folder.uri())}/{name}"
        previous_conf = {
            setting: spark.conf.get(setting) for setting in BUCKETED_WRITE_CONF
        }
        _configure(spark, BUCKETED_WRITE_CONF)
        try:
            rows.write.bucketBy(n_buckets, key).saveAsTable(name, "parquet", path=path)
        finally:
            _configure(spark, previous_conf)
        return BucketedTable(
            spark.read.schema(rows.schema).parquet(path), spark.table(name)
        )

    try:
        yield write_table
    finally:
        for name in table_names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        folder.remove()


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for setting, value in settings.items():
        spark.conf.set(setting, value)


def _iter_source_files(package, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
