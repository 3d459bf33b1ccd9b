"""Line parsers for the behavior, access, login and order feeds.

The parsers take a batch or streaming DataFrame with a ``line`` column. All other columns are
treated as source metadata and are preserved for both accepted and rejected lines.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import instant
from shopsignal.functions.fields import (
    parse_integer,
    parse_log_time,
    split_fields,
    trim_field,
    unquote_field,
)
from shopsignal.session import cached


class MalformedLineError(ValueError):
    """Raised when a job in strict mode encounters a line that it cannot parse."""


@dataclass(frozen=True)
class Parsed:
    """Parse results for a feed: every line with its typed ``record`` or a rejection ``reason``."""

    rows: DataFrame
    origin: tuple[str, ...]
    timestamp: Column

    @property
    def accepted(self) -> DataFrame:
        """The valid typed records, with the event time added as the timestamp column ``ts``."""
        records = self.rows.filter(F.col("reason").isNull()).select(
            *self.origin, "record.*"
        )
        return records.withColumn("ts", self.timestamp)

    @property
    def rejected(self) -> DataFrame:
        """The raw malformed lines, each with the first applicable rejection reason."""
        return self.rows.filter(F.col("reason").isNotNull()).select(
            *self.origin, "line", "reason"
        )

    @property
    def slim_rows(self) -> DataFrame:
        """All rows, with the raw text retained only for malformed lines to reduce cache size."""
        return self.rows.withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        )

    @contextmanager
    def once(self) -> Iterator["Parsed"]:
        """Cache the batch so that it is parsed only once within the ``with`` block."""
        with cached(self.slim_rows) as cached_rows:
            yield replace(self, rows=cached_rows)

    def require_well_formed(self) -> None:
        malformed = self.rejected.first()
        if malformed is not None:
            raise MalformedLineError(f"malformed line: {malformed.asDict()}")


def parse_behavior(lines: DataFrame) -> Parsed:
    """Parse ``user,item,category,behavior,epoch_seconds`` lines."""
    field_exprs = {
        "user_id": parse_integer(_field(0)),
        "item_id": parse_integer(_field(1)),
        "category_id": parse_integer(_field(2), "int"),
        "behavior": trim_field(_field(3)),
        "event_time": parse_integer(_field(4)),
    }
    return _parse(lines, ",", 5, field_exprs, "bad_number", instant("event_time"))


def parse_logins(lines: DataFrame) -> Parsed:
    """Parse ``user,ip,type,epoch_seconds`` lines. Some producers quote the IP and type fields."""
    field_exprs = {
        "user_id": parse_integer(_field(0)),
        "ip": unquote_field(_field(1)),
        "event_type": unquote_field(_field(2)),
        "event_time": parse_integer(_field(3)),
    }
    return _parse(lines, ",", 4, field_exprs, "bad_number", instant("event_time"))


def parse_orders(lines: DataFrame) -> Parsed:
    """Parse ``order,type,epoch_seconds`` lines. Quotes in the type field are preserved."""
    field_exprs = {
        "order_id": parse_integer(_field(0)),
        "event_type": trim_field(_field(1)),
        "event_time": parse_integer(_field(2)),
    }
    return _parse(lines, ",", 3, field_exprs, "bad_number", instant("event_time"))


def parse_access(lines: DataFrame, zone: str = "UTC") -> Parsed:
    """Parse ``ip user ident day/month/year:hour:minute:second offset method url`` lines.

    Timestamps are interpreted in the time zone ``zone``; the offset field is ignored.
    """
    field_exprs = {
        "ip": trim_field(_field(0)),
        "user_id": trim_field(_field(1)),
        "event_time_ms": parse_log_time(_field(3), zone) * 1000,
        "method": trim_field(_field(5)),
        "url": trim_field(_field(6)),
    }
    return _parse(
        lines, " ", 7, field_exprs, "bad_date", F.timestamp_millis("event_time_ms")
    )


PARSERS = {
    "behavior": parse_behavior,
    "access": parse_access,
    "login": parse_logins,
    "order": parse_orders,
}


def parse_feed(lines: DataFrame, feed: str, zone: str = "UTC") -> Parsed:
    """Parse the lines of the named feed. Only the access log has local times that need ``zone``."""
    if feed not in PARSERS:
        raise ValueError(f"unknown feed {feed!r}; choose from {', '.join(PARSERS)}")
    return parse_access(lines, zone) if feed == "access" else PARSERS[feed](lines)


def _field(position: int) -> Column:
    return F.get("fields", position)


def _parse(
    lines: DataFrame,
    separator: str,
    min_fields: int,
    field_exprs: Mapping[str, Column],
    null_field_reason: str,
    timestamp: Column,
) -> Parsed:
    """Parse delimited lines into typed records, requiring at least ``min_fields`` fields.

    Lines with a null parsed value are rejected with ``null_field_reason``.
    """
    metadata_cols = tuple(lines.drop("line").columns)
    record = F.struct(*(expr.alias(name) for name, expr in field_exprs.items()))
    has_null_field = reduce(or_, (F.isnull(f"record.{name}") for name in field_exprs))
    reason = (
        F.when(F.isnull("line") | (F.col("line") == ""), "empty")
        .when(F.size("fields") < min_fields, "too_few_fields")
        .when(has_null_field, null_field_reason)
    )
    # Exploding a one-element array stops Spark from inlining the parser into downstream filters.
    parsed_rows = (
        lines.withColumn("fields", split_fields(F.col("line"), separator))
        .withColumn("record", F.explode(F.array(record)))
        .select(*metadata_cols, "line", "record", reason.alias("reason"))
    )
    return Parsed(parsed_rows, metadata_cols, timestamp)
