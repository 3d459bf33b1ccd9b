"""URL traffic analytics: hit counts, leaderboards, spikes and rate limit violations."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    saturating_add,
    to_seconds,
    utc_day,
)
from shopsignal.functions.reports import URL_REPORT_LAYOUT, render_reports
from shopsignal.operators.arrival import with_high_water_mark
from shopsignal.operators.sequences import trailing_totals
from shopsignal.operators.windows import (
    SlidingWindows,
    count_spans,
    explode_windows,
    sum_overlapping_spans,
    top_per_window,
    tumbling,
    window_counts,
)
from shopsignal.sources.catalog import ALLOWED_LATENESS, read_table

URL_WINDOWS = SlidingWindows(size=10 * SECONDS_PER_MINUTE, slide=5)
TOP_URLS = 5


def hits(requests: DataFrame) -> DataFrame:
    """Drop requests with a null URL or event time, and add ``event_time`` in epoch seconds.

    All HTTP methods are included. URLs that differ in case or query string are distinct.
    """
    valid_requests = requests.dropna(subset=["url", "event_time_ms"])
    return valid_requests.withColumn("event_time", to_seconds("event_time_ms"))


def hit_spans(requests: DataFrame, windows: SlidingWindows = URL_WINDOWS) -> DataFrame:
    return count_spans(windows.spanned(hits(requests), "event_time"), ["url"])


def rank_urls(
    requests: DataFrame, windows: SlidingWindows = URL_WINDOWS, n: int = TOP_URLS
) -> DataFrame:
    """Return ``(window_end, rank, url, cnt)`` for the ``n`` most requested URLs in each window."""
    return top_per_window(hit_spans(requests, windows), windows, "url", n)


def count_late_hits(
    requests: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    lateness: int = ALLOWED_LATENESS["access"],
) -> DataFrame:
    """Count the hits in each window that arrived after the watermark had closed it."""
    timestamped = requests.withColumn("second", to_seconds("event_time_ms")).dropna(
        subset="second"
    )
    with_high_water = with_high_water_mark(timestamped, "second")
    last_closed_window = windows.first(saturating_add("high_water", -lateness)) - 1
    last_missed_window = F.when(
        last_closed_window >= F.col("first"), F.least("last", last_closed_window)
    )
    counts = count_spans(
        windows.spanned(hits(with_high_water), "event_time").withColumn(
            "lost_until", last_missed_window
        ),
        ["lost_until"],
    )
    zero = F.lit(0).cast("long")
    total_span = F.struct(
        "first", "last", F.col("cnt").alias("hits"), zero.alias("lost_hits")
    )
    late_span = F.struct(
        "first",
        F.col("lost_until").alias("last"),
        zero.alias("hits"),
        F.col("cnt").alias("lost_hits"),
    )
    spans = counts.select(F.inline(F.array(total_span, late_span))).dropna(
        subset="last"
    )
    return explode_windows(
        sum_overlapping_spans(spans, windows, [], ["hits", "lost_hits"])
    ).select(
        windows.end_ms(),
        "hits",
        "lost_hits",
        (F.col("lost_hits") / F.col("hits")).alias("lost_share"),
    )


def find_spikes(
    requests: DataFrame,
    window_seconds: int = 10 * SECONDS_PER_MINUTE,
    lookback_windows: int = 6,
    factor: int = 3,
    min_hits: int = 10,
) -> DataFrame:
    """Find tumbling windows where a URL's hits exceed ``factor`` times its trailing average."""
    windows = tumbling(window_seconds)
    counts = (
        windows.assign(hits(requests), "event_time").groupBy("url", "window").count()
    )
    lookback_spec = (
        Window.partitionBy("url").orderBy("window").rangeBetween(-lookback_windows, -1)
    )
    with_baseline = counts.select(
        "url",
        windows.end_ms(),
        F.col("count").alias("hits"),
        F.zeroifnull(F.sum("count").over(lookback_spec)).alias("prior_hits"),
    )
    is_spike = F.col("hits") * lookback_windows > F.col("prior_hits") * factor
    return with_baseline.filter((F.col("hits") >= min_hits) & is_spike)


def with_request_rate(
    requests: DataFrame, window_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Return ``(seq, ip, event_time_ms, rate)`` for each request.

    ``rate`` is the number of requests from the same IP in the trailing ``window_seconds``.
    """
    valid_requests = requests.dropna(subset=["ip", "event_time_ms"]).select(
        "seq", "ip", "event_time_ms"
    )
    rolling_counts = trailing_totals(
        valid_requests, valid_requests, ["ip"], "event_time_ms", window_seconds * 1000
    )
    return rolling_counts.select(*valid_requests.columns, F.col("recent").alias("rate"))


def find_rate_limit_violations(
    requests: DataFrame, limit: int = 20, window_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Summarize requests with a rate of at least ``limit`` per window, by IP and UTC day."""
    return (
        with_request_rate(requests, window_seconds)
        .filter(F.col("rate") >= limit)
        .groupBy("ip", utc_day(to_seconds("event_time_ms")).alias("day"))
        .agg(
            F.min("event_time_ms").alias("first_breach_ms"),
            F.max("event_time_ms").alias("last_breach_ms"),
            F.count("*").alias("breaching_requests"),
            F.max("rate").alias("peak_rate"),
        )
    )


def find_heavy_hitter_urls(
    requests: DataFrame, window_seconds: int = SECONDS_PER_HOUR, share: float = 0.01
) -> DataFrame:
    """Find URLs with over ``share`` of a window's hits, using one frequent-items sketch per window.

    The sketch error is at most ``share / 4`` and the threshold is ``0.75 * share``, so there are no
    false negatives and no URL below ``share / 2`` is reported.
    """
    windows = tumbling(window_seconds)
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(11 / share)
    frequent_urls = F.call_function(
        "approx_top_k", F.col("url"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        windows.assign(hits(requests), "event_time")
        .groupBy("window")
        .agg(frequent_urls.alias("frequent"), F.count("*").alias("window_hits"))
        .select(
            windows.end_ms(),
            F.inline("frequent").alias("url", "approx_hits"),
            "window_hits",
        )
        .filter(F.col("approx_hits") > threshold * F.col("window_hits"))
    )


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per URL over ten-minute sliding windows."""
    spans = hit_spans(read_table(spark, data_dir, "access_events"))
    return window_counts(spans, URL_WINDOWS, "url")


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per ten-minute window, sliding every five seconds."""
    return rank_urls(read_table(spark, data_dir, "access_events"))


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the historical URL leaderboards as text reports."""
    return render_reports(hot_urls(spark, data_dir), URL_REPORT_LAYOUT)


def url_window_late_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late hits that were missing from each URL window when it was emitted."""
    return count_late_hits(read_table(spark, data_dir, "access_events"))


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs whose ten-minute hit count exceeds three times their previous hour's average."""
    return find_spikes(read_table(spark, data_dir, "access_events"))


def ip_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that sent twenty or more requests within a minute, grouped by day."""
    return find_rate_limit_violations(read_table(spark, data_dir, "access_events"))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs have over 1% of each hour's hits, using bounded memory."""
    return find_heavy_hitter_urls(read_table(spark, data_dir, "access_events"))
