"""DuckDB SQL equivalents of the non-iterative queries in :mod:`shopsignal.plans.navigation`."""

from shopsignal.functions.epoch_sql import window_ends

PAGE_REQUESTS = """(
    SELECT seq, ip, event_time_ms, split_part(url, '?', 1) AS page
    FROM access_events
    WHERE ip IS NOT NULL AND url IS NOT NULL AND event_time_ms IS NOT NULL
        AND NOT starts_with(page, '/static/'))"""

HOT_PAGES = f"""
    WITH counts AS (
        SELECT window_end, page, count(DISTINCT ip) AS visitors, count(*) AS hits
        FROM (
            SELECT *, {window_ends("event_time_ms", 3600, 3600)} AS window_end FROM {PAGE_REQUESTS}
        )
        GROUP BY ALL
    )
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, hits DESC, page)::INTEGER
            AS rank,
        page, visitors, hits
    FROM counts
    QUALIFY rank <= 5"""

PAGE_TRANSITIONS = f"""
    WITH steps AS (
        SELECT page AS from_page, lead(page) OVER line AS to_page,
            lead(event_time_ms) OVER line - event_time_ms AS stay
        FROM {PAGE_REQUESTS}
        WINDOW line AS (PARTITION BY ip ORDER BY event_time_ms, seq)
    )
    SELECT from_page, to_page, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
        avg(stay) / 1000 AS mean_seconds
    FROM steps
    WHERE stay <= 1800000
    GROUP BY from_page, to_page"""
