"""Item popularity: view counts and leaderboards over one-hour sliding windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    saturating_add,
)
from shopsignal.functions.reports import ITEM_REPORT_LAYOUT, render_reports
from shopsignal.operators.arrival import with_high_water_mark
from shopsignal.operators.joins import skew_join
from shopsignal.operators.ranking import top_k
from shopsignal.operators.windows import (
    SlidingWindows,
    count_spans,
    sum_overlapping_spans,
    rank_span_totals,
    top_per_window,
    tumbling,
    window_counts,
)
from shopsignal.session import materialize
from shopsignal.sources.catalog import ALLOWED_LATENESS, read_table

ITEM_WINDOWS = SlidingWindows(size=SECONDS_PER_HOUR, slide=5 * SECONDS_PER_MINUTE)
TOP_ITEMS = 3


def is_view() -> Column:
    """Match page views with a non-null item and event time. Resent views are not deduplicated."""
    return (
        (F.col("behavior") == "pv") & F.isnotnull("item_id") & F.isnotnull("event_time")
    )


def views(events: DataFrame) -> DataFrame:
    return events.filter(is_view())


def view_spans(events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS) -> DataFrame:
    return count_spans(windows.spanned(views(events), "event_time"), ["item_id"])


def rank_items(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return ``(window_end, rank, item_id, cnt)`` for the ``n`` most viewed items per window."""
    return top_per_window(view_spans(events, windows), windows, "item_id", n)


def rank_items_as_arrived(
    events: DataFrame,
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
    allowed_lateness: int = ALLOWED_LATENESS["behavior"],
) -> DataFrame:
    """Rank items per window, excluding late views from windows the watermark has already closed.

    The watermark is updated after every event in arrival order, regardless of behaviour type.
    """
    events_with_high_water = with_high_water_mark(
        events.dropna(subset="event_time"), "event_time"
    )
    first_open_window = windows.first(saturating_add("high_water", -allowed_lateness))
    open_spans = (
        windows.spanned(views(events_with_high_water), "event_time")
        .withColumn("first", F.greatest("first", first_open_window))
        .filter(F.col("first") <= F.col("last"))
    )
    return top_per_window(count_spans(open_spans, ["item_id"]), windows, "item_id", n)


def rank_items_per_category(
    events: DataFrame, window_size: int = SECONDS_PER_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per category and tumbling window.

    Each view is attributed to the ``category_id`` recorded on that event.
    """
    windows = tumbling(window_size)
    group_keys = ["category_id", "window"]
    counts = (
        windows.assign(views(events).dropna(subset="category_id"), "event_time")
        .groupBy(*group_keys, "item_id")
        .agg(F.count("*").alias("cnt"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("cnt").alias("category_views"))
    top_items = top_k(counts, group_keys, [F.desc("cnt"), "item_id"], n)
    return top_items.join(totals, group_keys).select(
        "category_id", windows.end_ms(), "rank", "item_id", "cnt", "category_views"
    )


def rank_trending(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items by increase in views since the previous non-overlapping window."""

    def shift_span(offset: int, current_weight: int, previous_weight: int):
        return F.struct(
            (F.col("first") + offset).alias("first"),
            (F.col("last") + offset).alias("last"),
            (F.col("cnt") * current_weight).alias("cnt"),
            (F.col("cnt") * previous_weight).alias("previous_cnt"),
        )

    contributions = F.array(
        shift_span(0, current_weight=1, previous_weight=0),
        shift_span(windows.overlap, current_weight=0, previous_weight=1),
    )
    spans = view_spans(events, windows).select("item_id", F.inline(contributions))
    positive_gains = (
        sum_overlapping_spans(spans, windows, ["item_id"], ["cnt", "previous_cnt"])
        .withColumn("gain", F.col("cnt") - F.col("previous_cnt"))
        .filter(F.col("gain") > 0)
    )
    ranked = rank_span_totals(positive_gains, [F.desc("gain"), "item_id"], n)
    return ranked.select(
        windows.end_ms(), "rank", "item_id", "cnt", "previous_cnt", "gain"
    )


def find_streaks(
    leaderboard: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Return one row per run of consecutive windows in which an item is on the leaderboard.

    Assumes at most one row per item and window.
    """
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        leaderboard.withColumn("streak", windows.number("window_end") - row_number)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def with_following_sales(
    leaderboard: DataFrame, events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Add ``carts``, ``buys`` and ``buyers``, counted over one window length from ``window_end``."""
    is_cart = F.col("behavior") == "cart"
    is_buy = F.col("behavior") == "buy"
    entries = leaderboard.withColumn("window", windows.number("window_end"))
    sales = (
        windows.spanned(
            events.filter(is_cart | is_buy), saturating_add("event_time", -windows.size)
        )
        .groupBy(
            "item_id", "first", "last", F.when(is_buy, F.col("user_id")).alias("buyer")
        )
        .agg(F.count_if(is_cart).alias("carts"), F.count_if(is_buy).alias("buys"))
    )
    # Explode the small leaderboard by span end to avoid exploding the larger sales data by window.
    candidate_span_ends = F.sequence("window", F.col("window") + windows.overlap - 1)
    exploded_entries = entries.withColumn("last", F.explode(candidate_span_ends))
    matched = skew_join(sales, exploded_entries, ["item_id", "last"])
    return (
        matched.filter(F.col("first") <= F.col("window"))
        .unionByName(entries, allowMissingColumns=True)
        .groupBy(*leaderboard.columns)
        .agg(
            F.zeroifnull(F.sum("carts")).alias("carts"),
            F.zeroifnull(F.sum("buys")).alias("buys"),
            F.count_distinct("buyer").alias("buyers"),
        )
    )


def mean_view_times(events: DataFrame) -> DataFrame:
    """Return each item's mean view timestamp, truncated to whole seconds.

    Timestamps are summed as decimals to avoid 64-bit overflow.
    """
    exact_sum = F.sum(F.col("event_time").cast("decimal(28, 0)"))
    mean = F.call_function("div", exact_sum, F.count("*")).cast("double")
    views_by_item = views(events).groupBy("item_id")
    return views_by_item.agg(F.count("*").alias("cnt"), mean.alias("mean_event_time"))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page view events counted by the item leaderboards."""
    return views(read_table(spark, data_dir, "behavior_events"))


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in each one-hour sliding window."""
    spans = view_spans(read_table(spark, data_dir, "behavior_events"))
    return window_counts(spans, ITEM_WINDOWS, "item_id")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed items of the last hour, every five minutes."""
    return rank_items(read_table(spark, data_dir, "behavior_events"))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the historical item leaderboard as text reports."""
    return render_reports(hot_items(spark, data_dir), ITEM_REPORT_LAYOUT)


def hot_items_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the live item leaderboard, excluding views that arrived after a window closed."""
    return rank_items_as_arrived(read_table(spark, data_dir, "behavior_events"))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed items of each category in each clock hour."""
    return rank_items_per_category(read_table(spark, data_dir, "behavior_events"))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour increase in views per window."""
    return rank_trending(read_table(spark, data_dir, "behavior_events"))


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, length and best rank of each item's leaderboard streaks."""
    return find_streaks(hot_items(spark, data_dir))


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each leaderboard entry's cart additions, purchases and buyers in the following hour."""
    events = read_table(spark, data_dir, "behavior_events")
    return with_following_sales(materialize(rank_items(events)), events)


def item_mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean event time of each item's views."""
    return mean_view_times(read_table(spark, data_dir, "behavior_events"))
