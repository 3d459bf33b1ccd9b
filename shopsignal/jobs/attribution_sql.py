"""DuckDB SQL equivalent of :mod:`shopsignal.jobs.attribution`."""

ATTRIBUTE_WEB_REQUESTS = """
    WITH matched AS (
        SELECT request.seq,
            if(regexp_full_match(request.user_id, '[0-9]+'),
               try_cast(request.user_id AS BIGINT), NULL) AS named,
            count(DISTINCT login.user_id) AS users,
            min(login.user_id) AS sole_user,
            max(login.event_time) AS latest
        FROM access_events request LEFT JOIN (
            FROM login_events WHERE event_type = 'success' AND user_id IS NOT NULL AND ip <> ''
        ) login ON login.ip = request.ip
            AND event_time_ms - login.event_time::HUGEINT * 1000 BETWEEN 0 AND 86399999
        GROUP BY ALL
    )
    SELECT seq,
        coalesce(named, if(users = 1, sole_user, NULL)) AS user_id,
        CASE WHEN named IS NOT NULL THEN 'log' WHEN users = 0 THEN 'unknown'
            WHEN users = 1 THEN 'login' ELSE 'shared' END AS basis,
        if(basis = 'login', latest, NULL) AS login_time
    FROM matched"""
