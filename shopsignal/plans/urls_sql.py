"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.plans.urls`."""

from shopsignal.functions.epoch_sql import utc_day, window_ends

IS_HIT = "url IS NOT NULL AND event_time_ms IS NOT NULL"
SLIDING_TEN_MINUTES = window_ends("event_time_ms", 600, 5)


def hit_counts(requests: str) -> str:
    return f"""
        SELECT url, window_end, count(*) AS cnt
        FROM (SELECT url, {SLIDING_TEN_MINUTES} AS window_end FROM {requests} WHERE {IS_HIT})
        GROUP BY ALL"""


def top_five(counts: str) -> str:
    return f"""
        SELECT window_end,
            row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url)::INTEGER AS rank,
            url, cnt
        FROM ({counts})
        QUALIFY rank <= 5"""


def url_reports(leaderboard: str) -> str:
    return f"""
        SELECT window_end,
            chr(10) || repeat('=', 41) || chr(10)
            || '时间：' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0') || chr(10)
            || string_agg('No' || rank || ':URL=' || url || '流量：' || cnt || chr(10), ''
                          ORDER BY rank)
            || repeat('=', 41) || chr(10) AS report
        FROM ({leaderboard})
        GROUP BY window_end"""


URL_WINDOW_COUNTS = hit_counts("access_events")

HOT_URLS = top_five(URL_WINDOW_COUNTS)

HOT_URLS_REPORT = url_reports(HOT_URLS)

URL_WINDOW_LATE_LOSSES = f"""
    WITH arrived AS (
        SELECT *, max(event_time_ms) OVER earlier - 1000 AS watermark
        FROM access_events
        WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT window_end, count(*) AS hits, count(*) FILTER (watermark >= window_end) AS lost_hits,
        lost_hits / hits AS lost_share
    FROM (SELECT watermark, {SLIDING_TEN_MINUTES} AS window_end FROM arrived WHERE {IS_HIT})
    GROUP BY window_end"""

URL_TRAFFIC_SPIKES = f"""
    WITH counts AS (
        SELECT url, window_end, count(*) AS hits
        FROM (
            SELECT url, {window_ends("event_time_ms", 600, 600)} AS window_end
            FROM access_events WHERE {IS_HIT}
        )
        GROUP BY ALL
        HAVING hits >= 10
    )
    SELECT counts.url, window_end, hits, count(earlier.seq) AS prior_hits
    FROM counts
    LEFT JOIN access_events earlier
        ON earlier.url = counts.url
        AND event_time_ms >= window_end - 4200000 AND event_time_ms < window_end - 600000
    GROUP BY counts.url, window_end, hits
    HAVING 2 * hits > prior_hits"""

IP_RATE_ALERTS = f"""
    WITH rates AS (
        SELECT ip, event_time_ms,
            count(*) OVER (PARTITION BY ip ORDER BY event_time_ms RANGE 59999 PRECEDING) AS rate
        FROM access_events
        WHERE ip IS NOT NULL AND event_time_ms IS NOT NULL
    )
    SELECT ip, {utc_day("event_time_ms", 1000)} AS day,
        min(event_time_ms) AS first_breach_ms, max(event_time_ms) AS last_breach_ms,
        count(*) AS breaching_requests, max(rate) AS peak_rate
    FROM rates
    WHERE rate >= 20
    GROUP BY ALL"""
