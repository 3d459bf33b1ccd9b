"""DuckDB SQL equivalent of :mod:`shopsignal.jobs.console`."""

from shopsignal.jobs.ingestion_sql import INGEST_LOGINS
from shopsignal.jobs.leaderboards_sql import HOT_ITEMS_JOB
from shopsignal.jobs.logins_sql import FAILURE_PAIRS_JOB
from shopsignal.jobs.orders_sql import ORDER_OUTCOMES_JOB

PRINT_RESULTS_JOB = f"""
    SELECT unnest(string_split(record, chr(10))) AS line FROM (
        SELECT 'top3 items> ' || report AS record FROM ({HOT_ITEMS_JOB})
        UNION ALL
        SELECT 'input> LoginEvent(' || concat_ws(',', user_id, ip, event_type, event_time) || ')'
        FROM ({INGEST_LOGINS})
        UNION ALL
        SELECT 'warning> Warning('
            || concat_ws(',', user_id, first_fail_time, last_fail_time, warning_msg) || ')'
        FROM ({FAILURE_PAIRS_JOB})
        UNION ALL
        SELECT if(status = 'paid', 'payed', 'timeout')
            || ' order> OrderResult(' || order_id || ',' || result_msg || ')'
        FROM ({ORDER_OUTCOMES_JOB})
    )"""
