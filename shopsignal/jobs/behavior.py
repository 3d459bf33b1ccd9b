"""Maintain the behaviour tables: the archive, the deduplicated feed and item totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_HOUR, utc_day
from shopsignal.plans.shoppers import has_behavior
from shopsignal.session import materialize, new_scratch_path
from shopsignal.sources.catalog import BEHAVIOR_EVENT_SCHEMA, table_path
from shopsignal.sources.feeds import parse_behavior
from shopsignal.sources.lines import StoredFormat, fingerprint, read_lines
from shopsignal.sources.outputs import IdempotentTable, Table
from shopsignal.streaming.event_time import UNBOUNDED_LATENESS, clock
from shopsignal.streaming.job import Schedule, StreamJob
from shopsignal.streaming.repeats import deduplicate_by_key

# Deduplication key: rows that match on these columns are redeliveries of the same record.
RECORD = ["user_id", "item_id", "category_id", "behavior", "event_time"]

# Prune archive partitions by day unless the input covers more distinct days than this.
MAX_DAYS_TO_LIST = 1_000


def run_archive_merge(
    spark: SparkSession,
    history: str,
    source: str,
    output: str,
    *,
    source_format: StoredFormat = "text",
) -> DataFrame:
    """Parse a batch of behaviour lines and insert the records missing from the ``archive``.

    The first run seeds the archive with the typed events in ``history``, unchanged. Returns the
    existing, inserted and total row counts per UTC day.
    """
    archive = Table(
        spark, f"{output}/archive", f"{BEHAVIOR_EVENT_SCHEMA}, day date", by=["day"]
    )
    if not archive.batches():
        events = spark.read.schema(BEHAVIOR_EVENT_SCHEMA).parquet(history)
        archive.append(events.withColumn("day", utc_day("event_time")))

    lines = read_lines(spark, source, source_format)
    parsed = parse_behavior(lines)
    quarantine = IdempotentTable(spark, f"{output}/quarantine", parsed.rejected.schema)
    quarantine.add(parsed.rejected, fingerprint(lines))

    batch_id = archive.next_batch()
    archive.append(_find_new_records(parsed.accepted, archive.read()), batch_id)

    is_new = F.col("batch") == batch_id
    return (
        archive.read_batches(archive.batches())
        .dropna(subset="day")
        .groupBy("day")
        .agg(
            F.count_if(~is_new).alias("rows_before"),
            F.count_if(is_new).alias("rows_inserted"),
            F.count("*").alias("rows_after"),
        )
    )


def run_deduplication(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    lateness: int = 6 * SECONDS_PER_HOUR,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Deduplicate a table of typed behaviour events, appending them to ``records`` on arrival.

    A record is evicted from state once it is ``lateness`` seconds behind the latest event time.
    Events behind that watermark are dropped because they might be duplicates.
    """
    job = StreamJob(spark, output, schedule)
    events = job.read_table(source, BEHAVIOR_EVENT_SCHEMA).dropna(subset="event_time")
    timestamped = events.withColumn("clock", clock("event_time"))
    timestamped = timestamped.withWatermark("clock", f"{lateness} seconds")
    deduped = deduplicate_by_key(timestamped, [*RECORD, "clock"]).drop("clock")
    job.each_batch(
        "records", deduped, job.table("records", deduped.schema).append, mode="update"
    )
    return job.start()


def run_item_stats(
    spark: SparkSession, source: str, output: str, *, schedule: Schedule = Schedule()
) -> StreamJob:
    """Upsert running totals per item into ``item_stats`` from a table of typed behaviour events.

    Late events are counted, but each item keeps its latest non-null category by event time.
    """
    job = StreamJob(spark, output, schedule)
    events = job.read_table(source, BEHAVIOR_EVENT_SCHEMA).dropna(
        subset=["item_id", "event_time"]
    )
    category_sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct("event_time", "seq")
    )
    totals = events.groupBy("item_id").agg(
        F.max_by("category_id", category_sort_key).alias("category_id"),
        F.count_if(has_behavior("pv")).alias("page_views"),
        F.count_if(has_behavior("fav")).alias("favs"),
        F.count_if(has_behavior("cart")).alias("carts"),
        F.count_if(has_behavior("buy")).alias("buys"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    table = job.table("item_stats", totals.schema, keys=["item_id"])
    job.each_batch("item_stats", totals, table.upsert, mode="update")
    return job.start()


def _find_new_records(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    first_seq = F.min("seq" if "seq" in incoming.columns else F.lit(None).cast("long"))
    deduped = materialize(
        incoming.groupBy(*RECORD, utc_day("event_time").alias("day")).agg(
            first_seq.alias("seq")
        )
    )
    days = (
        deduped.select(F.col("day").cast("string"))
        .distinct()
        .take(MAX_DAYS_TO_LIST + 1)
    )
    if len(days) <= MAX_DAYS_TO_LIST:
        day = F.col("day").cast("string")
        archived = archived.filter(day.isNull() | day.isin([row.day for row in days]))
    return deduped.join(archived.select(*RECORD).distinct(), RECORD, "left_anti")


def merge_behavior_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the behaviour lines into the archive and return row counts per day."""
    history = table_path(data_dir, "behavior_events")
    source = table_path(data_dir, "behavior_lines")
    output = new_scratch_path(spark, "archive")
    return run_archive_merge(spark, history, source, output, source_format="table")


def stream_dedup_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the behaviour event stream and return the distinct records."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "records")
    return run_deduplication(spark, source, output, lateness=UNBOUNDED_LATENESS).read(
        "records"
    )


def stream_item_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's final totals after processing the behaviour event stream."""
    source = table_path(data_dir, "behavior_events")
    return run_item_stats(spark, source, new_scratch_path(spark, "item-stats")).read(
        "item_stats"
    )
