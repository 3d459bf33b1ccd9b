"""DuckDB SQL equivalents of the queries in :mod:`shopsignal.plans.logins`."""

from shopsignal.functions.epoch_sql import utc_day, window_ends
from shopsignal.plans.urls_sql import IS_HIT


def login_attempts(logins_table: str) -> str:
    return f"""(
        SELECT seq, user_id, ip, event_type, event_time,
            event_type IS NOT DISTINCT FROM 'fail' AS failed
        FROM {logins_table}
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""


def _repeated_failures(
    logins_table: str, order_by: str, threshold_seconds: int, warning: str
) -> str:
    return f"""(
        SELECT seq, user_id, ip, lag(event_time) OVER line AS first_fail_time,
            event_time AS last_fail_time, '{warning}' AS warning_msg
        FROM {login_attempts(logins_table)}
        WINDOW line AS (PARTITION BY user_id ORDER BY {order_by})
        QUALIFY failed AND lag(failed) OVER line AND last_fail_time < first_fail_time + {threshold_seconds})"""


def arrival_alerts(logins_table: str) -> str:
    return _repeated_failures(logins_table, "seq", 2, "在2秒内连续两次登录失败。")


def pair_alerts(logins_table: str) -> str:
    return _repeated_failures(
        logins_table, "event_time, seq", 10, "最近2次登陆连续2次登陆失败"
    )


def burst_alerts(logins_table: str) -> str:
    """Build the query for failure burst alerts.

    Each failure is assigned to the timer of the user's earliest failure in the two seconds up to
    and including its own event time.
    """
    return f"""
        WITH timed AS (
            SELECT *,
                2 + min(event_time) FILTER (failed) OVER (
                    PARTITION BY user_id ORDER BY event_time RANGE 2 PRECEDING) AS timer,
                min(event_time) FILTER (NOT failed) OVER (
                    PARTITION BY user_id ORDER BY event_time, seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS interruption
            FROM {login_attempts(logins_table)}
        )
        SELECT user_id, min(event_time) AS first_fail_time, max(event_time) AS last_fail_time,
            count(*) AS fail_count, '在2秒之内连续登录失败' || count(*) || '次。' AS warning_msg
        FROM timed
        WHERE failed AND (interruption IS NULL OR interruption > timer)
        GROUP BY user_id, timer
        HAVING count(*) >= 2"""


_ALERT = "seq, user_id, first_fail_time, last_fail_time, warning_msg"

CONSECUTIVE_FAILURES = f"SELECT {_ALERT} FROM {arrival_alerts('login_events')}"

FAILURE_PAIRS = f"SELECT {_ALERT} FROM {pair_alerts('login_events')}"

FAILURE_BURSTS = burst_alerts("login_events")

LOGIN_DETECTOR_COMPARISON = f"""
    SELECT user_id,
        count(*) FILTER (detector = 'arrival') AS arrival_alerts,
        count(*) FILTER (detector = 'pair') AS pair_alerts,
        count(*) FILTER (detector = 'burst') AS burst_alerts,
        count(DISTINCT detector)::INTEGER AS detectors
    FROM (
        SELECT user_id, 'arrival' AS detector FROM ({CONSECUTIVE_FAILURES})
        UNION ALL SELECT user_id, 'pair' FROM ({FAILURE_PAIRS})
        UNION ALL SELECT user_id, 'burst' FROM ({FAILURE_BURSTS})
    )
    GROUP BY user_id"""

LOGIN_INCIDENTS = f"""
    WITH neighbours AS (
        SELECT *, lead(event_type) OVER line AS next_type, lead(event_time) OVER line AS next_time,
            coalesce(failed AND lag(failed) OVER line
                     AND event_time - lag(event_time) OVER line < 10, false) AS continues
        FROM {login_attempts("login_events")}
        WINDOW line AS (PARTITION BY user_id ORDER BY event_time, seq)
    ),
    numbered AS (
        SELECT *,
            count(*) FILTER (NOT continues) OVER (PARTITION BY user_id ORDER BY event_time, seq)
                AS incident
        FROM neighbours
    )
    SELECT first(seq ORDER BY event_time, seq) AS first_seq, user_id,
        min(event_time) AS first_fail_time, max(event_time) AS last_fail_time,
        count(*) AS failures, count(DISTINCT ip) AS distinct_ips,
        last(next_type ORDER BY event_time, seq) AS next_event_type,
        last(next_time ORDER BY event_time, seq) AS next_event_time
    FROM numbered
    GROUP BY user_id, incident
    HAVING count(*) >= 2"""

PASSWORD_SPRAYING_IPS = f"""
    SELECT ip, window_end,
        count(DISTINCT user_id) FILTER (failed) AS failed_users,
        count(*) FILTER (failed) AS failures,
        count(*) FILTER (event_type = 'success') AS successes
    FROM (
        SELECT *, {window_ends("event_time * 1000", 600, 300)} AS window_end
        FROM {login_attempts("login_events")}
        WHERE ip IS NOT NULL
    )
    GROUP BY ip, window_end
    HAVING failed_users >= 5"""

TAKEOVER_PURCHASES = f"""
    WITH takeovers AS (
        SELECT seq, user_id, ip, event_time AS login_time
        FROM {login_attempts("login_events")}
        WINDOW line AS (PARTITION BY user_id ORDER BY event_time, seq)
        QUALIFY event_type = 'success'
            AND lag(failed, 1) OVER line AND lag(failed, 2) OVER line AND lag(failed, 3) OVER line
            AND event_time - lag(event_time, 3) OVER line < 600
    )
    SELECT takeovers.*, count(bought.seq) AS buys, min(event_time) AS first_buy_time
    FROM takeovers
    LEFT JOIN (FROM behavior_events WHERE behavior = 'buy') bought
        ON bought.user_id = takeovers.user_id
        AND event_time >= login_time AND event_time < login_time + 3600
    GROUP BY ALL"""

ALERT_IP_WEB_ACTIVITY = f"""
    WITH alerted AS (
        SELECT ip, {utc_day("last_fail_time")} AS day,
            count(*) AS alerts, count(DISTINCT user_id) AS alerted_users
        FROM {pair_alerts("login_events")}
        WHERE ip IS NOT NULL
        GROUP BY ALL
    ),
    browsed AS (
        SELECT ip, {utc_day("event_time_ms", 1000)} AS day, url, count(*) AS cnt
        FROM access_events
        WHERE {IS_HIT}
        GROUP BY ALL
    )
    SELECT ip, day, alerts, alerted_users, coalesce(sum(cnt), 0)::BIGINT AS hits,
        count(url) AS distinct_urls, first(url ORDER BY cnt DESC, url) AS top_url
    FROM alerted LEFT JOIN browsed USING (ip, day)
    GROUP BY ALL"""
