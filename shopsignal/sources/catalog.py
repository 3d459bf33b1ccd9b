"""Catalog of input tables. ``seq`` is a row's arrival sequence number within its table."""

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "seq bigint, line string"
BEHAVIOR_EVENT_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, "
    "event_time bigint"
)
ACCESS_EVENT_SCHEMA = "seq bigint, ip string, user_id string, event_time_ms bigint, method string, url string"
LOGIN_EVENT_SCHEMA = (
    "seq bigint, user_id bigint, ip string, event_type string, event_time bigint"
)
ORDER_EVENT_SCHEMA = "seq bigint, order_id bigint, event_type string, event_time bigint"
MESSAGE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, msg_value binary, appended_at timestamp"
ACCOUNT_REVIEW_SCHEMA = "user_id bigint, attacked int"

SCHEMAS = {
    "behavior_lines": LINE_SCHEMA,
    "access_lines": LINE_SCHEMA,
    "login_lines": LINE_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "behavior_events": BEHAVIOR_EVENT_SCHEMA,
    "access_events": ACCESS_EVENT_SCHEMA,
    "login_events": LOGIN_EVENT_SCHEMA,
    "order_events": ORDER_EVENT_SCHEMA,
    "behavior_topic": MESSAGE_SCHEMA,
    "account_reviews": ACCOUNT_REVIEW_SCHEMA,
}

# Watermark delay per feed: how many seconds out of order an event may be before it is late.
ALLOWED_LATENESS = {"behavior": 1, "access": 1, "login": 3, "order": 8}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
