"""High-water mark of a stream: the maximum event time seen before each event arrived.

The mark advances at most once per distinct timestamp. A high-volume stream has far fewer such
updates than events, so the updates are broadcast and looked up without shuffling the events.
Other streams are sorted into arrival order and scanned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.operators.timeline import Timeline, bisect, running_max, constant_key
from shopsignal.session import materialize

# Maximum number of high-water mark updates to broadcast (64 MB).
MAX_RECORDS = 4_000_000

# Below this many events per distinct timestamp, finding the updates costs about as much as a scan.
MIN_EVENTS_PER_TIME = 25


def with_high_water_mark(
    events: DataFrame, time_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``high_water`` column, computed per ``keys`` group and null for its first event."""
    distinct_times = F.approx_count_distinct(F.xxhash64(*keys, time_col))
    event_count, time_count = events.agg(F.count("*"), distinct_times).first()
    if time_count < min(MAX_RECORDS, event_count / MIN_EVENTS_PER_TIME):
        records = materialize(_records(events, time_col, keys))
        if (record_count := records.count()) <= MAX_RECORDS:
            return _look_up(events, records, record_count, time_col, keys)
    return _scan(events, time_col, keys)


def _scan(events: DataFrame, time_col: str, keys: Sequence[str]) -> DataFrame:
    return (
        Timeline.of(events, keys, ARRIVAL_ORDER)
        .before(high_water=running_max(time_col))
        .rows
    )


def _records(events: DataFrame, time_col: str, keys: Sequence[str]) -> DataFrame:
    first_arrivals = materialize(
        events.groupBy(*keys, time_col).agg(F.min("seq").alias("seq"))
    )
    is_new_max = F.isnull("high_water") | (F.col(time_col) > F.col("high_water"))
    return _scan(first_arrivals, time_col, keys).filter(is_new_max)


def _look_up(
    events: DataFrame,
    records: DataFrame,
    record_count: int,
    time_col: str,
    keys: Sequence[str],
) -> DataFrame:
    sorted_records = F.sort_array(F.collect_list(F.struct("seq", time_col)))
    lookup = records.groupBy(*keys, constant_key("seq")).agg(
        sorted_records["seq"].alias("_seqs"), sorted_records[time_col].alias("_times")
    )
    keyed_events = events.select("*", constant_key("seq"))
    joined = keyed_events.join(F.broadcast(lookup), [*keys, "_all"], "left")
    indexed = bisect(
        joined,
        "_earlier",
        lambda index: F.get("_seqs", index) < F.col("seq"),
        record_count,
    )
    # Exploding a one-element array stops Spark from inlining the binary search into later filters.
    high_water = F.explode(F.array(F.get("_times", F.col("_earlier") - 1)))
    return indexed.select(*events.columns, high_water.alias("high_water"))
