"""DuckDB SQL reference query for :mod:`shopsignal.jobs.summary`."""

from shopsignal.functions.epoch_sql import utc_day
from shopsignal.plans.items_sql import IS_VIEW
from shopsignal.plans.logins_sql import FAILURE_PAIRS
from shopsignal.plans.orders_sql import ORDER_OUTCOMES
from shopsignal.plans.urls_sql import IS_HIT

_DAY = utc_day("event_time")
_REQUEST_DAY = utc_day("event_time_ms", 1000)

DAILY_OPERATIONS_SUMMARY = f"""
    WITH days AS (
        SELECT {_DAY} AS day FROM behavior_events WHERE item_id IS NOT NULL
        UNION SELECT {_REQUEST_DAY} FROM access_events WHERE url IS NOT NULL
        UNION SELECT {_DAY} FROM login_events WHERE user_id IS NOT NULL
        UNION SELECT {_DAY} FROM order_events WHERE order_id IS NOT NULL
    ),
    items AS (
        SELECT day, sum(cnt)::BIGINT AS total, first(item_id ORDER BY cnt DESC, item_id) AS top
        FROM (
            SELECT {_DAY} AS day, item_id, count(*) AS cnt
            FROM behavior_events WHERE {IS_VIEW} GROUP BY ALL
        )
        GROUP BY day
    ),
    urls AS (
        SELECT day, sum(cnt)::BIGINT AS total, first(url ORDER BY cnt DESC, url) AS top
        FROM (
            SELECT {_REQUEST_DAY} AS day, url, count(*) AS cnt
            FROM access_events WHERE {IS_HIT} GROUP BY ALL
        )
        GROUP BY day
    ),
    alerts AS (
        SELECT {utc_day("last_fail_time")} AS day, count(*) AS total
        FROM ({FAILURE_PAIRS}) GROUP BY day
    ),
    creates AS (
        SELECT {utc_day("create_time")} AS day, count(*) AS total,
            count(*) FILTER (status = 'timeout') AS timeouts
        FROM ({ORDER_OUTCOMES}) GROUP BY day
    )
    SELECT day, coalesce(items.total, 0) AS page_views, items.top AS top_item_id,
        coalesce(urls.total, 0) AS web_hits, urls.top AS top_url,
        coalesce(alerts.total, 0) AS login_alerts, coalesce(creates.total, 0) AS order_creates,
        coalesce(timeouts, 0) AS order_timeouts
    FROM days
    LEFT JOIN items USING (day) LEFT JOIN urls USING (day)
    LEFT JOIN alerts USING (day) LEFT JOIN creates USING (day)
    WHERE day IS NOT NULL"""
