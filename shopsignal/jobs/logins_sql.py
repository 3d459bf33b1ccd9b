"""DuckDB SQL reference queries for :mod:`shopsignal.jobs.logins`."""

from shopsignal.plans.logins_sql import arrival_alerts, burst_alerts, pair_alerts
from shopsignal.sources.feeds_sql import PARSED_LOGINS

_WARNING_COLUMNS = "user_id, first_fail_time, last_fail_time, warning_msg"

CONSECUTIVE_FAILURES_JOB = (
    f"SELECT {_WARNING_COLUMNS} FROM {arrival_alerts(PARSED_LOGINS)}"
)

FAILURE_PAIRS_JOB = f"SELECT {_WARNING_COLUMNS} FROM {pair_alerts(PARSED_LOGINS)}"

FAILURE_BURSTS_JOB = burst_alerts(PARSED_LOGINS)

STREAM_NEW_IP_LOGINS = f"""
    WITH history AS (
        SELECT DISTINCT user_id, ip FROM login_events
        WHERE event_type = 'success' AND user_id IS NOT NULL AND ip IS NOT NULL
    ),
    firsts AS (
        SELECT user_id, ip, seq, event_time FROM {PARSED_LOGINS}
        WHERE event_type = 'success' AND ip <> ''
        QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY seq) = 1
    )
    SELECT firsts.*, known_ips
    FROM firsts
    JOIN (SELECT user_id, count(*) AS known_ips FROM history GROUP BY user_id) USING (user_id)
    ANTI JOIN history USING (user_id, ip)"""

STREAM_RISKY_PURCHASES = """
    SELECT bought.seq, bought.user_id, item_id, bought.event_time AS buy_time,
        count(*) AS failures, max(failed.event_time) AS last_fail_time
    FROM behavior_events bought
    JOIN login_events failed
        ON failed.user_id = bought.user_id
        AND failed.event_time > bought.event_time - 3600 AND failed.event_time <= bought.event_time
    WHERE behavior = 'buy' AND event_type = 'fail'
    GROUP BY ALL"""
