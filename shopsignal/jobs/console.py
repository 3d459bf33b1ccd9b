"""Stream job results to the console or to text files."""

import threading
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.jobs.leaderboards import run_hot_items
from shopsignal.jobs.logins import run_failure_pairs
from shopsignal.jobs.orders import run_order_outcomes
from shopsignal.session import new_scratch_path
from shopsignal.sources.catalog import table_path
from shopsignal.sources.folders import Folder
from shopsignal.streaming.event_time import BACKFILL
from shopsignal.streaming.job import Schedule, StreamJob

# Fixed output formats. A row containing these columns is printed as Name(value,...).
RECORD_FIELDS = {
    "LoginEvent": ["user_id", "ip", "event_type", "event_time"],
    "Warning": ["user_id", "first_fail_time", "last_fail_time", "warning_msg"],
    "OrderResult": ["order_id", "result_msg"],
}

_console_lock = threading.Lock()


def run_print(
    spark: SparkSession,
    sources: Sequence[str],
    *,
    labels: Sequence[str] = (),
    destination: str | None = None,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Print every row written to the given job outputs, which need not exist yet.

    Each row is prefixed with its source's label, which defaults to the directory name. If
    ``destination`` is set, rows go to text files under it, with no duplicates after a restart.
    """
    labels = labels or [source.rstrip("/").rpartition("/")[2] for source in sources]
    job = StreamJob(spark, destination or new_scratch_path(spark, "print"), schedule)

    def print_batch(
        query_name: str, label: str, files: DataFrame, batch_id: int
    ) -> None:
        df = spark.read.parquet(*(file.path for file in files.collect()))
        formatted_row = F.concat(F.lit(f"{label}> "), _format_row(df))
        if destination:
            _write_if_absent(
                df.select(formatted_row), job.output, f"{query_name}-batch-{batch_id}"
            )
            return
        for (text,) in df.orderBy(*df.columns).select(formatted_row).toLocalIterator():
            with _console_lock:
                print(text, flush=True)

    for i, (source, label) in enumerate(zip(sources, labels, strict=True)):
        query_name = f"source-{i}"
        job.each_batch(
            query_name,
            job.read_file_names(source),
            partial(print_batch, query_name, label),
        )
    return job.start()


def _format_row(df: DataFrame) -> Column:
    def concat_columns(separator: str, columns: Sequence[str]) -> Column:
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns
        )
        return F.concat_ws(separator, *values)

    for record_type, columns in RECORD_FIELDS.items():
        if set(columns) <= set(df.columns):
            return F.concat(
                F.lit(f"{record_type}("), concat_columns(",", columns), F.lit(")")
            )
    return (
        F.col("report") if "report" in df.columns else concat_columns(" ", df.columns)
    )


def _write_if_absent(records: DataFrame, folder: Folder, name: str) -> None:
    if not folder.has(name):
        staging_name = f"_draft-{uuid.uuid4().hex}"
        records.write.text(folder.child(staging_name), lineSep="\n")
        folder.rename(staging_name, name)


def print_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the printed lines for the item leaderboard, login failure pairs and order outcomes."""
    items_dir, logins_dir, orders_dir, print_dir = (
        new_scratch_path(spark, "print") for _ in range(4)
    )
    run_hot_items(
        spark, table_path(data_dir, "behavior_lines"), items_dir, source_format="table"
    )
    login_source = table_path(data_dir, "login_lines")
    run_failure_pairs(
        spark, login_source, logins_dir, source_format="table", **BACKFILL
    )
    run_order_outcomes(
        spark, table_path(data_dir, "order_events"), orders_dir, **BACKFILL
    )
    outputs = {
        "top3 items": f"{items_dir}/reports",
        "input": f"{logins_dir}/input",
        "warning": f"{logins_dir}/warning",
        "payed order": f"{orders_dir}/paid",
        "timeout order": f"{orders_dir}/timeout",
    }
    run_print(
        spark, list(outputs.values()), labels=list(outputs), destination=print_dir
    )
    return spark.read.text(print_dir, lineSep="\n", recursiveFileLookup=True).toDF(
        "line"
    )
