"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.plans.delivery`."""

_LAGS = """(
    SELECT *, greatest(max(event_time_ms) OVER earlier - event_time_ms, 0) AS lag_ms
    FROM (
        SELECT 'access' AS feed, seq, event_time_ms FROM access_events
        UNION ALL SELECT 'behavior', seq, event_time * 1000 FROM behavior_events
        UNION ALL SELECT 'login', seq, event_time * 1000 FROM login_events
        UNION ALL SELECT 'order', seq, event_time * 1000 FROM order_events
    )
    WHERE event_time_ms IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

LATE_EVENTS = f"""
    SELECT * FROM {_LAGS}
    WHERE lag_ms > CASE feed WHEN 'login' THEN 3000 WHEN 'order' THEN 8000 ELSE 1000 END"""

LATENESS_PROFILE = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY feed ORDER BY lag_ms) AS place,
            count(*) OVER (PARTITION BY feed) AS events
        FROM {_LAGS}
    )
    SELECT feed, count(*) AS event_count, count(*) FILTER (lag_ms > 0) AS out_of_order,
        min(lag_ms) FILTER (place * 100 >= events * 95) AS p95_lag_ms,
        min(lag_ms) FILTER (place * 100 >= events * 99) AS p99_lag_ms,
        min(lag_ms) FILTER (place * 1000 >= events * 999) AS p999_lag_ms,
        max(lag_ms) AS max_lag_ms
    FROM placed
    GROUP BY feed"""

TOPIC_OFFSET_AUDIT = """
    WITH steps AS (
        SELECT *,
            greatest(msg_offset - 1 - lag(msg_offset) OVER (
                PARTITION BY topic, partition_id ORDER BY msg_offset), 0) AS skipped
        FROM behavior_topic
    )
    SELECT topic, partition_id, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        last_offset - first_offset + 1 - messages AS missing_offsets,
        count(*) FILTER (skipped > 0) AS gaps, max(skipped) AS longest_gap,
        count(DISTINCT msg_offset) FILTER (msg_value IS NULL) AS null_messages
    FROM steps
    GROUP BY topic, partition_id"""
