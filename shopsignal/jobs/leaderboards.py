"""Jobs that publish the item and URL leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.reports import (
    ITEM_REPORT_LAYOUT,
    URL_REPORT_LAYOUT,
    render_reports,
)
from shopsignal.operators.joins import skew_join
from shopsignal.operators.windows import SlidingWindows, explode_windows, top_per_window
from shopsignal.plans.items import (
    ITEM_WINDOWS,
    TOP_ITEMS,
    is_view,
    rank_items,
    view_spans,
)
from shopsignal.plans.urls import TOP_URLS, URL_WINDOWS, hits
from shopsignal.session import materialize, new_scratch_path
from shopsignal.sources.catalog import (
    BEHAVIOR_EVENT_SCHEMA,
    ALLOWED_LATENESS,
    table_path,
)
from shopsignal.sources.feeds import parse_access, parse_behavior
from shopsignal.sources.lines import LineFormat, StoredFormat, fingerprint, read_lines
from shopsignal.sources.outputs import IdempotentTable, KeyedTable, Table
from shopsignal.sources.topic import (
    BEHAVIOR_TOPIC,
    ConsumerConfig,
    StartingPosition,
    message_lines,
)
from shopsignal.streaming.event_time import BACKFILL
from shopsignal.streaming.holding import build_window_policy
from shopsignal.streaming.job import Schedule, StreamJob
from shopsignal.streaming.repeats import deduplicate_messages

REPORT_SCHEMA = "window_end bigint, report string"
ITEM_RANKING_SCHEMA = "window_end bigint, rank int, item_id bigint, cnt bigint"
VIEW_SPAN_SCHEMA = "item_id bigint, first bigint, last bigint, cnt bigint"


def run_hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: StoredFormat = "text",
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Rank the most viewed items in the behaviour files and overwrite ``reports``.

    Malformed lines go to ``quarantine``. With ``strict``, they fail the run before any writes.
    """
    reports = Table(spark, f"{output}/reports", REPORT_SCHEMA)
    with parse_behavior(read_lines(spark, source, source_format)).once() as parsed:
        if strict:
            parsed.require_well_formed()
        leaderboard = rank_items(parsed.accepted, SlidingWindows(size, slide), n)
        Table(spark, f"{output}/quarantine", parsed.rejected.schema).replace(
            parsed.rejected
        )
        reports.replace(render_reports(leaderboard, ITEM_REPORT_LAYOUT, zone))
    return reports.read()


def run_hot_items_from_topic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartingPosition | None = None,
    group: str | None = None,
    batch_limit: int | None = None,
    properties: Sequence[str] = (),
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    lateness: int = ALLOWED_LATENESS["behavior"],
    publish_every: int | None = None,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Consume the behaviour topic and write the top items to ``ranking`` as each window closes.

    A live run starts from the latest offsets unless ``start`` specifies otherwise.
    ``group``, ``batch_limit`` and ``properties`` (``name=value``) configure the broker client.
    """
    windows = SlidingWindows(size, slide)
    job = StreamJob(spark, output, schedule, size=size, slide=slide)
    messages = job.read_messages(
        source, ConsumerConfig(topic, start, group, batch_limit, properties)
    )
    parsed = parse_behavior(deduplicate_messages(message_lines(messages)))
    ranking = job.table("ranking", ITEM_RANKING_SCHEMA)

    def write_ranking(closed_spans: DataFrame, batch_id: int) -> None:
        ranking.append(top_per_window(closed_spans, windows, "item_id", n), batch_id)

    options = {"lateness": lateness, "every": publish_every, "keep": is_view()}
    policy = build_window_policy(
        write_ranking, windows, ["item_id"], [F.count("*").alias("cnt")], **options
    )
    job.apply_to_lines(
        "ranking", parsed, lambda df: windows.spanned(df, "event_time"), policy
    )
    return job.start()


def run_hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: LineFormat = "text",
    size: int = URL_WINDOWS.size,
    slide: int = URL_WINDOWS.slide,
    n: int = TOP_URLS,
    zone: str = "UTC",
    lateness: int = ALLOWED_LATENESS["access"],
    publish_every: int | None = None,
    schedule: Schedule = Schedule(),
) -> StreamJob:
    """Stream the access log and write the URL leaderboard to ``reports`` as each window closes.

    ``zone`` is the time zone used to parse log timestamps and format report timestamps.
    """
    windows = SlidingWindows(size, slide)
    job = StreamJob(spark, output, schedule, size=size, slide=slide, zone=zone)
    parsed = parse_access(job.read_lines(source, source_format, ordered=False), zone)
    reports = job.table("reports", REPORT_SCHEMA)

    def write_reports(closed_spans: DataFrame, batch_id: int) -> None:
        leaderboard = top_per_window(closed_spans, windows, "url", n)
        reports.append(render_reports(leaderboard, URL_REPORT_LAYOUT, zone), batch_id)

    def to_hit_spans(requests: DataFrame) -> DataFrame:
        return windows.spanned(hits(requests), "event_time")

    options = {"lateness": lateness, "every": publish_every}
    policy = build_window_policy(
        write_reports, windows, ["url"], [F.count("*").alias("cnt")], **options
    )
    job.apply_to_lines("reports", parsed, to_hit_spans, policy)
    return job.start()


def run_hot_items_refresh(
    spark: SparkSession,
    history: str,
    source: str,
    output: str,
    *,
    source_format: StoredFormat = "text",
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Incrementally refresh the item ``leaderboard`` from a new batch of behaviour lines.

    The first run bootstraps it from the typed events in ``history``. View counts are stored
    alongside it, so only the windows affected by the new views are re-ranked, regardless of age.
    Returns the full leaderboard, with ``change_kind`` recording how this run changed each row.
    """
    windows = SlidingWindows(size, slide)
    counts = IdempotentTable(spark, f"{output}/view_counts", VIEW_SPAN_SCHEMA)
    leaderboard = KeyedTable(
        spark, f"{output}/leaderboard", ITEM_RANKING_SCHEMA, ["window_end", "rank"]
    )
    if not leaderboard.batches():
        events = spark.read.schema(BEHAVIOR_EVENT_SCHEMA).parquet(history)
        counts.add(view_spans(events, windows).sortWithinPartitions("last"), "history")
        leaderboard.upsert(top_per_window(counts.read(), windows, "item_id", n))

    lines = read_lines(spark, source, source_format)
    parsed = parse_behavior(lines)
    idempotency_key = fingerprint(lines)
    quarantine = IdempotentTable(spark, f"{output}/quarantine", parsed.rejected.schema)
    quarantine.add(parsed.rejected, idempotency_key)
    new_spans = counts.add(view_spans(parsed.accepted, windows), idempotency_key)

    reranked = _rerank_affected_windows(counts.read(), new_spans, windows, n)
    changes = materialize(_find_changed_rows(reranked, leaderboard))
    if not changes.isEmpty():
        leaderboard.upsert(changes)
    change_kinds = changes.select(*leaderboard.keys, "change_kind")
    annotated = leaderboard.read().join(change_kinds, leaderboard.keys, "left")
    return annotated.fillna({"change_kind": "unchanged"})


def _rerank_affected_windows(
    spans: DataFrame, new_spans: DataFrame, windows: SlidingWindows, n: int
) -> DataFrame:
    """Recompute the leaderboard for only the windows covered by ``new_spans``."""
    affected_windows = materialize(
        explode_windows(new_spans.select("first", "last").distinct()).distinct()
    )
    span_ends = F.sequence("window", F.col("window") + windows.overlap - 1)
    span_keys = affected_windows.select(F.explode(span_ends).alias("last")).distinct()
    ranked = top_per_window(
        skew_join(spans, span_keys, ["last"], "left_semi"), windows, "item_id", n
    )
    return ranked.join(
        affected_windows.select(windows.end_ms()), "window_end", "left_semi"
    )


def _find_changed_rows(ranking: DataFrame, leaderboard: KeyedTable) -> DataFrame:
    entry = F.struct("item_id", "cnt")
    existing = leaderboard.read().select(*leaderboard.keys, entry.alias("stored"))
    change_kind = F.when(F.col("stored").isNull(), "inserted").when(
        F.col("stored") != entry, "updated"
    )
    joined = ranking.join(existing, leaderboard.keys, "left").withColumn(
        "change_kind", change_kind
    )
    return joined.dropna(subset="change_kind").drop("stored")


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the three most viewed items of the last hour, from the behaviour lines."""
    source = table_path(data_dir, "behavior_lines")
    return run_hot_items(
        spark, source, new_scratch_path(spark, "hot-items"), source_format="table"
    )


def hot_items_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire behaviour topic and return the item leaderboard."""
    source = table_path(data_dir, "behavior_topic")
    output = new_scratch_path(spark, "hot-items")
    job = run_hot_items_from_topic(spark, source, output, **BACKFILL)
    return job.read("ranking")


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and report the top five URLs per ten-minute sliding window."""
    source = table_path(data_dir, "access_lines")
    output = new_scratch_path(spark, "hot-urls")
    job = run_hot_urls(spark, source, output, source_format="table", **BACKFILL)
    return job.read("reports")


def refresh_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item leaderboard from historical events and refresh it with the behaviour lines."""
    history = table_path(data_dir, "behavior_events")
    source = table_path(data_dir, "behavior_lines")
    output = new_scratch_path(spark, "refresh")
    return run_hot_items_refresh(spark, history, source, output, source_format="table")
