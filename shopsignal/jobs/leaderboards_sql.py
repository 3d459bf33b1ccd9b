"""DuckDB SQL reference queries for :mod:`shopsignal.jobs.leaderboards`."""

from shopsignal.plans.items_sql import HOT_ITEMS, item_reports, top_three, view_counts
from shopsignal.plans.urls_sql import hit_counts, top_five, url_reports
from shopsignal.sources.feeds_sql import PARSED_ACCESS, PARSED_BEHAVIOR, PARSED_MESSAGES

HOT_ITEMS_JOB = item_reports(top_three(view_counts(PARSED_BEHAVIOR)))

HOT_ITEMS_TOPIC_JOB = top_three(view_counts(PARSED_MESSAGES))

HOT_URLS_JOB = url_reports(top_five(hit_counts(PARSED_ACCESS)))

_ARCHIVE_AND_DELIVERY = f"""(
    SELECT item_id, behavior, event_time FROM behavior_events
    UNION ALL SELECT item_id, behavior, event_time FROM {PARSED_BEHAVIOR})"""

REFRESH_HOT_ITEMS = f"""
    SELECT refreshed.*,
        CASE WHEN stored.cnt IS NULL THEN 'inserted'
             WHEN stored.item_id <> refreshed.item_id OR stored.cnt <> refreshed.cnt THEN 'updated'
             ELSE 'unchanged'
        END AS change_kind
    FROM ({top_three(view_counts(_ARCHIVE_AND_DELIVERY))}) refreshed
    LEFT JOIN ({HOT_ITEMS}) AS stored USING (window_end, rank)"""
