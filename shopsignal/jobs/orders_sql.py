"""DuckDB SQL reference queries for :mod:`shopsignal.jobs.orders`."""

from shopsignal.plans.orders_sql import (
    VALID_ORDER_EVENTS,
    ORDER_OUTCOMES,
    reconciliation_query,
)
from shopsignal.sources.feeds_sql import PARSED_ORDERS

ORDER_OUTCOMES_JOB = (
    f"SELECT order_id, create_time, status, result_msg FROM ({ORDER_OUTCOMES})"
)

ORDER_PAY_MATCH_JOB = f"""
    SELECT * EXCLUDE (status), pay_time - create_time AS wait_seconds, status
    FROM ({reconciliation_query(PARSED_ORDERS)})"""

STREAM_ORDER_STATUS_UPSERT = f"""
    WITH records AS (
        SELECT 0 AS source, seq, order_id, event_type, event_time
        FROM {VALID_ORDER_EVENTS} WHERE event_type IS NOT NULL
        UNION ALL SELECT 1, seq, order_id, event_type, event_time FROM {PARSED_ORDERS}
    )
    SELECT order_id,
        min(event_time) FILTER (event_type = 'create') AS create_time,
        min(event_time) FILTER (event_type = 'pay') AS pay_time,
        last(event_type ORDER BY event_time, source, seq) AS last_event_type,
        max(event_time) AS last_event_time,
        coalesce(pay_time - create_time BETWEEN 0 AND 599, false) AS paid_in_time
    FROM records
    GROUP BY order_id"""
