"""Ingestion jobs that parse raw lines into validated, typed tables."""

from collections.abc import Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.session import new_scratch_path
from shopsignal.sources.catalog import read_table
from shopsignal.sources.feeds import PARSERS, parse_feed
from shopsignal.sources.lines import LineFormat
from shopsignal.sources.outputs import Table
from shopsignal.streaming.job import Schedule, StreamJob

Feed = Literal["behavior", "access", "login", "order"]


def ingest(
    lines: DataFrame, feed: Feed, output: str, strict: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Parse ``(seq, line)`` rows, append to ``events`` and ``quarantine``, and return all events.

    The load is idempotent: lines whose ``seq`` is already stored are skipped. With ``strict``, a
    malformed line fails the load before anything is written.
    """
    with parse_feed(lines, feed, zone).once() as parsed:
        if strict:
            parsed.require_well_formed()
        _insert_missing_rows(parsed.rejected, f"{output}/quarantine", lines)
        return _insert_missing_rows(parsed.accepted, f"{output}/events", lines).read()


def run_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    feed: Feed,
    source_format: LineFormat = "text",
    strict: bool = False,
    zone: str = "UTC",
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Incrementally load a feed into the ``events`` and ``quarantine`` tables."""
    job = StreamJob(spark, output, schedule)
    lines = job.read_lines(source, source_format)
    parsed = parse_feed(lines, feed, zone)
    job.table("events", parsed.accepted.schema)
    job.table("quarantine", parsed.rejected.schema)
    job.each_batch(
        "events", lines, lambda batch, _: ingest(batch, feed, output, strict, zone)
    )
    return job.start()


def validate(feeds: Mapping[Feed, DataFrame], output: str) -> DataFrame:
    """Overwrite ``quarantine`` with malformed lines and ``counts`` with per-feed row counts."""
    spark = next(iter(feeds.values())).sparkSession

    def union_feeds(dfs_by_feed: Mapping[str, DataFrame]) -> DataFrame:
        tagged_dfs = (
            df.select(F.lit(feed).alias("feed"), "*")
            for feed, df in dfs_by_feed.items()
        )
        return reduce(DataFrame.union, tagged_dfs)

    malformed = union_feeds(
        {feed: parse_feed(df, feed).rejected for feed, df in feeds.items()}
    )
    quarantine = Table(spark, f"{output}/quarantine", malformed.schema)
    quarantine.replace(malformed)

    totals = union_feeds(
        {feed: df.agg(F.count("*").alias("lines")) for feed, df in feeds.items()}
    )
    num_rejected = F.zeroifnull("count")
    counts = totals.join(
        quarantine.read().groupBy("feed").count(), "feed", "left"
    ).select(
        "feed",
        (F.col("lines") - num_rejected).alias("accepted"),
        num_rejected.alias("rejected"),
    )
    Table(spark, f"{output}/counts", counts.schema).replace(counts)
    return quarantine.read()


def run_validation(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Validate the four raw line tables in ``data_dir``; write ``quarantine`` and ``counts``."""
    feeds = {feed: read_table(spark, data_dir, f"{feed}_lines") for feed in PARSERS}
    return validate(feeds, output)


def _insert_missing_rows(df: DataFrame, path: str, lines: DataFrame) -> Table:
    table = Table(df.sparkSession, path, df.schema)
    if table.batches():
        # New seq values usually exceed all stored ones, so the range filter can skip every file.
        min_seq, max_seq = lines.agg(F.min("seq"), F.max("seq")).first()
        existing = table.read().filter(F.col("seq").between(min_seq, max_seq))
        df = df.join(existing, "seq", "left_anti")
    table.append(df)
    return table


def _ingest_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return ingest(
        read_table(spark, data_dir, f"{feed}_lines"),
        feed,
        new_scratch_path(spark, feed),
    )


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the behaviour lines into a typed table."""
    return _ingest_table(spark, data_dir, "behavior")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log lines into a typed table."""
    return _ingest_table(spark, data_dir, "access")


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the login lines into a typed table."""
    return _ingest_table(spark, data_dir, "login")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order lines into a typed table."""
    return _ingest_table(spark, data_dir, "order")


def validate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines from all four feeds with their rejection reasons."""
    return run_validation(spark, data_dir, new_scratch_path(spark, "validation"))
