"""DuckDB SQL reference queries for :mod:`shopsignal.jobs.topic`."""

from shopsignal.sources.feeds_sql import PARSED_MESSAGES

PUBLISH_BEHAVIOR_TOPIC = """
    SELECT 'hotitems' AS topic, NULL::VARCHAR AS msg_key, line AS msg_value
    FROM behavior_lines
    WHERE line IS NOT NULL"""

STREAM_INGEST_TOPIC = f"""
    SELECT partition_id, msg_offset, user_id, item_id, category_id, behavior, event_time
    FROM {PARSED_MESSAGES}"""
