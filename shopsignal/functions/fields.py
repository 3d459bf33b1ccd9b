"""Field parsers for text lines. Malformed fields become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.epoch import local_time_to_epoch

# Characters to trim: the space and the control characters below it. No-break spaces are preserved.
PADDING = "".join(map(chr, range(0x21)))

DELETE = "\x7f"

# The web server's timestamp format: day/month/year:hour:minute:second.
LOG_TIME_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}):([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
)


def split_fields(line: Column, separator: str) -> Column:
    """Split on every separator, ignoring quoting. Trailing empty fields are dropped."""
    return F.split(F.rtrim(line, F.lit(separator)), separator)


def trim_field(field: Column) -> Column:
    """Trim padding from a field. Trimming is slow, so it is skipped for unpadded fields."""
    is_padded = (F.substring(field, 1, 1) <= " ") | (F.substring(field, -1, 1) <= " ")
    return F.when(is_padded, F.btrim(field, F.lit(PADDING))).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Trim padding from a field, then remove all double quotes."""
    return F.replace(trim_field(field), F.lit('"'), F.lit(""))


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits, with optional sign and padding, as an integer that fits ``data_type``.

    A cast accepts the same input, but also skips the DEL character, which is rejected here.
    """
    return F.when(~field.contains(DELETE), field.try_cast(data_type))


def parse_log_time(field: Column, zone: str) -> Column:
    """Parse a web-log timestamp in ``zone`` to epoch seconds, returning null for invalid dates."""
    # Any other text matches the second alternative, whose groups are empty, and fails the cast.
    iso = F.regexp_replace(
        trim_field(field), rf"(?s)\A(?:{LOG_TIME_PATTERN}|.*)\z", "$3-$2-$1 $4"
    )
    return local_time_to_epoch(iso.try_cast("timestamp_ntz"), zone)
