"""DuckDB SQL reference queries for :mod:`shopsignal.jobs.ingestion`."""

from shopsignal.sources import feeds_sql as feeds

_TIMESTAMP_EXPR = """
    make_timestamp(if(event_time BETWEEN -62135596800 AND 253402300799, event_time, NULL) * 1000000)
        AS ts"""

INGEST_BEHAVIOR = f"""
    SELECT seq, user_id, item_id, category_id, behavior, event_time, {_TIMESTAMP_EXPR}
    FROM {feeds.PARSED_BEHAVIOR}"""

INGEST_ACCESS_LOG = f"""
    SELECT seq, ip, user_id, event_time_ms, method, url, epoch_ms(event_time_ms) AS ts
    FROM {feeds.PARSED_ACCESS}"""

INGEST_LOGINS = f"SELECT seq, user_id, ip, event_type, event_time, {_TIMESTAMP_EXPR} FROM {feeds.PARSED_LOGINS}"

INGEST_ORDERS = f"SELECT seq, order_id, event_type, event_time, {_TIMESTAMP_EXPR} FROM {feeds.PARSED_ORDERS}"

VALIDATE_FEED_LINES = f"""
    SELECT * FROM (
        SELECT 'behavior' AS feed, seq, line, reason FROM ({feeds.CHECKED_BEHAVIOR})
        UNION ALL SELECT 'access', seq, line, reason FROM ({feeds.CHECKED_ACCESS})
        UNION ALL SELECT 'login', seq, line, reason FROM ({feeds.CHECKED_LOGINS})
        UNION ALL SELECT 'order', seq, line, reason FROM ({feeds.CHECKED_ORDERS})
    )
    WHERE reason IS NOT NULL"""
