"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.plans.orders`.

The deadline rule is stateful and hard to express in SQL, so the tests replay the events instead.
"""

from shopsignal.functions.epoch_sql import floor_div, utc_day, window_ends

VALID_ORDER_EVENTS = (
    "(FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL)"
)


def _outcomes(events: str) -> str:
    return f"""
        SELECT *,
            CASE WHEN next_pay_time - create_time < 600 THEN 'paid' ELSE 'timeout' END AS status,
            CASE WHEN status = 'paid' THEN 'payed successfully' ELSE 'timeout' END AS result_msg
        FROM (
            SELECT seq, order_id, event_time AS create_time,
                min(event_time) FILTER (event_type = 'pay') OVER (
                    PARTITION BY order_id ORDER BY event_time, seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pay_time
            FROM {events}
            QUALIFY event_type = 'create'
        )"""


def reconciliation_query(events: str) -> str:
    return f"""
        SELECT order_id,
            count(*) FILTER (event_type = 'create') AS creates,
            count(*) FILTER (event_type = 'pay') AS pays,
            min(event_time) FILTER (event_type = 'create') AS create_time,
            min(event_time) FILTER (event_type = 'pay') AS pay_time,
            CASE WHEN creates = 0 THEN 'pay_without_create'
                 WHEN pays = 0 THEN 'unpaid'
                 WHEN pay_time < create_time THEN 'paid_before_create'
                 WHEN pay_time - create_time < 600 THEN 'paid'
                 ELSE 'paid_late'
            END AS status
        FROM {events}
        WHERE event_type IN ('create', 'pay')
        GROUP BY order_id"""


ORDER_OUTCOMES = _outcomes(VALID_ORDER_EVENTS)

ORDERS_PAID = f"SELECT * FROM ({ORDER_OUTCOMES}) WHERE status = 'paid'"

ORDERS_TIMED_OUT = f"SELECT * FROM ({ORDER_OUTCOMES}) WHERE status = 'timeout'"

_ON_TIME_EVENTS = f"""(
    SELECT * FROM {VALID_ORDER_EVENTS}
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(event_time > max(event_time) OVER earlier - 8, true))"""

ORDER_OUTCOMES_AS_ARRIVED = f"""
    SELECT seq, order_id, create_time, status FROM ({_outcomes(_ON_TIME_EVENTS)})"""

ORDER_PAY_RECONCILIATION = reconciliation_query(VALID_ORDER_EVENTS)

ORDER_TIMEOUT_RATE = f"""
    SELECT window_end, count(*) AS creates, count(*) FILTER (status = 'timeout') AS timeouts,
        timeouts / creates AS timeout_rate,
        avg(next_pay_time - create_time) FILTER (status = 'paid') AS mean_pay_seconds
    FROM (
        SELECT *, {window_ends("create_time * 1000", 3600, 300)} AS window_end
        FROM ({ORDER_OUTCOMES})
    )
    GROUP BY window_end"""

ORDER_TIMEOUT_SENSITIVITY = f"""
    SELECT {utc_day("create_time")} AS day, limit_seconds, count(*) AS creates,
        count(*) FILTER (next_pay_time - create_time < limit_seconds) AS paid,
        creates - paid AS timeouts, timeouts / creates AS timeout_rate
    FROM (
        SELECT *, unnest([60, 120, 300, 600, 900, 1800, 3600]) AS limit_seconds
        FROM ({ORDER_OUTCOMES})
    )
    GROUP BY day, limit_seconds"""

OPEN_ORDER_BACKLOG = f"""
    SELECT at_time, count(*) AS open_creates, count(DISTINCT order_id) AS open_orders,
        at_time - min(create_time) AS oldest_wait_seconds
    FROM (
        SELECT *, ({floor_div("create_time", 60)} + unnest(range(0, 11))) * 60 AS at_time
        FROM ({ORDER_OUTCOMES})
    )
    WHERE at_time >= create_time AND at_time < least(next_pay_time, create_time + 600)
    GROUP BY at_time"""
