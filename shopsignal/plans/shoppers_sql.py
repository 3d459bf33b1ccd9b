"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.plans.shoppers`."""

from shopsignal.functions.epoch_sql import utc_day

_VALID_USER_EVENTS = (
    "(FROM behavior_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"
)
_VALID_USER_ITEM_EVENTS = f"(FROM {_VALID_USER_EVENTS} WHERE item_id IS NOT NULL)"

TRAFFIC_ROLLUP = """
    WITH periods AS (
        SELECT *, unnest(['hour', 'day', 'total']) AS grain,
            unnest([strftime(epoch_ms(event_time * 1000), '%Y-%m-%d %H'),
                    strftime(epoch_ms(event_time * 1000), '%Y-%m-%d'), 'all']) AS period
        FROM behavior_events
        WHERE behavior IN ('pv', 'buy') AND event_time IS NOT NULL
    )
    SELECT grain, period,
        count(*) FILTER (behavior = 'pv') AS page_views,
        count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
        count(*) FILTER (behavior = 'buy') AS buys,
        count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
    FROM periods
    GROUP BY grain, period"""

PURCHASE_FUNNEL = f"""
    WITH steps AS (
        SELECT *, row_number() OVER (ORDER BY event_time, seq) AS place FROM {_VALID_USER_ITEM_EVENTS}
    ),
    viewed AS (
        SELECT user_id, item_id, min(place) AS viewed_at FROM steps
        WHERE behavior = 'pv' GROUP BY ALL
    ),
    carted AS (
        SELECT user_id, item_id, min(place) AS carted_at
        FROM steps JOIN viewed USING (user_id, item_id)
        WHERE behavior = 'cart' AND place > viewed_at GROUP BY ALL
    ),
    bought AS (
        SELECT user_id, item_id, min(place) AS bought_at
        FROM steps JOIN carted USING (user_id, item_id)
        WHERE behavior = 'buy' AND place > carted_at GROUP BY ALL
    )
    SELECT item_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
        buyers / viewers AS conversion
    FROM viewed LEFT JOIN carted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
    GROUP BY item_id"""

CART_MATCHES = f"""
    SELECT seq, user_id, item_id, event_time AS cart_time,
        min(event_time) FILTER (behavior = 'buy') OVER (
            PARTITION BY user_id, item_id ORDER BY event_time, seq
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_buy_time
    FROM {_VALID_USER_ITEM_EVENTS}
    QUALIFY behavior = 'cart'"""

ABANDONED_CARTS = f"""
    SELECT * FROM ({CART_MATCHES})
    WHERE next_buy_time IS NULL OR next_buy_time - cart_time >= 3600"""

SHOPPER_SESSIONS = f"""
    WITH pauses AS (
        SELECT *,
            event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq)
                AS pause
        FROM {_VALID_USER_EVENTS}
    ),
    numbered AS (
        SELECT *,
            count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_time, seq)
                AS session
        FROM pauses
    )
    SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time,
        count(*) AS event_count,
        count(*) FILTER (behavior = 'pv') AS page_views,
        count(*) FILTER (behavior = 'buy') AS buys,
        count(DISTINCT item_id) AS distinct_items,
        first(item_id ORDER BY event_time, seq) AS entry_item_id
    FROM numbered
    GROUP BY user_id, session"""

DAILY_RETENTION = f"""
    WITH active AS (SELECT DISTINCT user_id, {utc_day("event_time")} AS day FROM {_VALID_USER_EVENTS}),
    cohorts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id),
    sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
    SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS active_users,
        cohort_size, active_users / cohort_size AS retention
    FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
    GROUP BY cohort_day, day_offset, cohort_size"""

ITEMS_BOUGHT_TOGETHER = """
    WITH bought AS (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers
        FROM behavior_events
        WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY user_id, item_id
    )
    SELECT *, both_buyers * (SELECT count(DISTINCT user_id) FROM bought) / (buyers_a * buyers_b)
        AS lift
    FROM (
        SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS both_buyers,
            a.buyers AS buyers_a, b.buyers AS buyers_b
        FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
        GROUP BY ALL
        HAVING count(*) >= 2
    )"""
