"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.plans.items`."""

from shopsignal.functions.epoch_sql import window_ends

IS_VIEW = "behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL"
SLIDING_HOURS = window_ends("event_time * 1000", 3600, 300)


def view_counts(events_table: str) -> str:
    return f"""
        SELECT item_id, window_end, count(*) AS cnt
        FROM (SELECT item_id, {SLIDING_HOURS} AS window_end FROM {events_table} WHERE {IS_VIEW})
        GROUP BY ALL"""


def top_three(counts_sql: str) -> str:
    return f"""
        SELECT window_end,
            row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INTEGER AS rank,
            item_id, cnt
        FROM ({counts_sql})
        QUALIFY rank <= 3"""


def item_reports(leaderboard_sql: str) -> str:
    return f"""
        SELECT window_end,
            chr(10) || repeat('=', 27) || chr(10)
            || '时间:' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0') || chr(10)
            || string_agg('No' || rank || ':商品ID：' || item_id || '浏览量：' || cnt || chr(10), ''
                          ORDER BY rank)
            || repeat('=', 47) AS report
        FROM ({leaderboard_sql})
        GROUP BY window_end"""


PAGE_VIEWS = f"SELECT * FROM behavior_events WHERE {IS_VIEW}"

ITEM_WINDOW_COUNTS = view_counts("behavior_events")

HOT_ITEMS = top_three(ITEM_WINDOW_COUNTS)

HOT_ITEMS_REPORT = item_reports(HOT_ITEMS)

HOT_ITEMS_AS_ARRIVED = top_three(f"""
    WITH arrived AS (
        SELECT *, max(event_time) OVER earlier - 1 AS watermark
        FROM behavior_events
        WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT item_id, window_end, count(*) AS cnt
    FROM (SELECT item_id, watermark, {SLIDING_HOURS} AS window_end FROM arrived WHERE {IS_VIEW})
    WHERE watermark IS NULL OR window_end > watermark * 1000
    GROUP BY ALL""")

HOT_ITEMS_BY_CATEGORY = f"""
    WITH hourly AS (
        SELECT category_id, item_id, {window_ends("event_time * 1000", 3600, 3600)} AS window_end
        FROM behavior_events
        WHERE {IS_VIEW} AND category_id IS NOT NULL
    )
    SELECT category_id, window_end,
        row_number() OVER (PARTITION BY category_id, window_end ORDER BY cnt DESC, item_id)::INTEGER
            AS rank,
        item_id, cnt,
        sum(cnt) OVER (PARTITION BY category_id, window_end)::BIGINT AS category_views
    FROM (SELECT *, count(*) AS cnt FROM hourly GROUP BY ALL)
    QUALIFY rank <= 3"""

TRENDING_ITEMS = f"""
    WITH counts AS ({ITEM_WINDOW_COUNTS}),
    gains AS (
        SELECT this.*, coalesce(earlier.cnt, 0) AS previous_cnt, this.cnt - previous_cnt AS gain
        FROM counts this
        LEFT JOIN counts earlier
            ON earlier.item_id = this.item_id AND earlier.window_end = this.window_end - 3600000
    )
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INTEGER AS rank,
        item_id, cnt, previous_cnt, gain
    FROM gains
    WHERE gain > 0
    QUALIFY rank <= 3"""

LEADERBOARD_STREAKS = f"""
    WITH entries AS (
        SELECT *, window_end - 300000 IS DISTINCT FROM lag(window_end) OVER stay AS enters
        FROM ({HOT_ITEMS})
        WINDOW stay AS (PARTITION BY item_id ORDER BY window_end)
    ),
    numbered AS (
        SELECT *, sum(enters::INTEGER) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
        FROM entries
    )
    SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
        count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_cnt
    FROM numbered
    GROUP BY item_id, streak"""

HOT_ITEM_CONVERSION = f"""
    SELECT window_end, rank, board.item_id, cnt,
        count(*) FILTER (behavior = 'cart') AS carts,
        count(*) FILTER (behavior = 'buy') AS buys,
        count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
    FROM ({HOT_ITEMS}) board
    LEFT JOIN behavior_events later
        ON later.item_id = board.item_id
        AND event_time * 1000 >= window_end AND event_time * 1000 < window_end + 3600000
    GROUP BY ALL"""

ITEM_MEAN_EVENT_TIME = f"""
    SELECT item_id, count(*) AS cnt, (sum(event_time) // count(*))::DOUBLE AS mean_event_time
    FROM behavior_events
    WHERE {IS_VIEW}
    GROUP BY item_id"""
