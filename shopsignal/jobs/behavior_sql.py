"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.jobs.behavior`."""

from shopsignal.functions.epoch_sql import utc_day
from shopsignal.sources.feeds_sql import PARSED_BEHAVIOR

_RECORD_COLUMNS = "user_id, item_id, category_id, behavior, event_time"

MERGE_BEHAVIOR_ARCHIVE = f"""
    WITH inserted AS (
        SELECT {_RECORD_COLUMNS} FROM {PARSED_BEHAVIOR} EXCEPT SELECT {_RECORD_COLUMNS} FROM behavior_events
    )
    SELECT {utc_day("event_time")} AS day,
        count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_inserted,
        count(*) AS rows_after
    FROM (
        SELECT event_time, false AS is_new FROM behavior_events
        UNION ALL SELECT event_time, true FROM inserted
    )
    WHERE event_time IS NOT NULL
    GROUP BY day"""

STREAM_DEDUP_BEHAVIOR = f"""
    SELECT DISTINCT {_RECORD_COLUMNS} FROM behavior_events WHERE event_time IS NOT NULL"""

STREAM_ITEM_STATS_UPSERT = """
    SELECT item_id,
        last(category_id ORDER BY event_time, seq) FILTER (category_id IS NOT NULL) AS category_id,
        count(*) FILTER (behavior = 'pv') AS page_views,
        count(*) FILTER (behavior = 'fav') AS favs,
        count(*) FILTER (behavior = 'cart') AS carts,
        count(*) FILTER (behavior = 'buy') AS buys,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM behavior_events
    WHERE item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY item_id"""
