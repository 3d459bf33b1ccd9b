"""DuckDB SQL reference queries for :mod:`shopsignal.jobs.web`."""

from shopsignal.plans.urls_sql import IS_HIT

STREAM_VISITOR_SESSIONS = f"""
    WITH pauses AS (
        SELECT *,
            event_time_ms - lag(event_time_ms) OVER (PARTITION BY ip ORDER BY event_time_ms, seq)
                AS pause
        FROM access_events
        WHERE ip IS NOT NULL AND {IS_HIT}
    ),
    numbered AS (
        SELECT *,
            count(*) FILTER (pause > 1800000) OVER (PARTITION BY ip ORDER BY event_time_ms, seq)
                AS visit
        FROM pauses
    )
    SELECT ip, min(event_time_ms) AS start_ms, max(event_time_ms) AS end_ms, count(*) AS hits,
        first(url ORDER BY event_time_ms, seq) AS entry_url,
        last(url ORDER BY event_time_ms, seq) AS exit_url
    FROM numbered
    GROUP BY ip, visit"""

STREAM_URL_SILENCE = f"""
    SELECT DISTINCT url, event_time_ms AS last_hit_ms, event_time_ms + 600000 AS alert_ms,
        count(*) OVER (PARTITION BY url ORDER BY event_time_ms RANGE 599999 PRECEDING)
            AS recent_hits
    FROM access_events
    WHERE {IS_HIT}
    QUALIFY recent_hits >= 5
        AND max(event_time_ms) OVER () > alert_ms
        AND 0 = count(*) OVER (
            PARTITION BY url ORDER BY event_time_ms
            RANGE BETWEEN 1 FOLLOWING AND 600000 FOLLOWING)"""
