"""Per-key deadline timers that report and reset a closed flag when they fire.

A closing event sets a key's flag. An opening event registers a deadline unless the flag is set, and
identical deadlines are deduplicated. Each deadline emits the flag's value and clears it. The result
is one ``(key, opened_at, closed)`` row for every deadline that fires.

Events are first reduced to *steps*: ``(key, clock, seq, opened_at, copies)``. ``opened_at`` is null
for a closing event. All deadlines opened at least ``delay`` before ``clock`` fire before the step
is processed. Events with the same effect are merged into one step. Offsets are never added to
timestamps, which avoids overflow at either end of the 64-bit range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.epoch import LONG_MIN, elapsed, floor_div
from shopsignal.operators.arrival import with_high_water_mark
from shopsignal.operators.joins import skew_join
from shopsignal.operators.timeline import find_skewed_keys
from shopsignal.operators.watches import LAST_BLOCK, build_carryover_steps, replay
from shopsignal.session import materialize

# The steps of a skewed key are split into time blocks that each span this many timeouts.
TIMEOUTS_PER_BLOCK = 8


def evaluate_in_event_order(
    events: DataFrame, key: str, is_opening: Column, is_closing: Column, timeout: int
) -> DataFrame:
    """Evaluate deadlines in ``event_time`` order. Each fires after the events in its own second."""
    relevant_events = events.filter(is_opening | is_closing)
    steps = _aggregate_steps_per_second(relevant_events, key, is_opening)
    return _evaluate_deadlines(
        steps, find_skewed_keys(relevant_events, [key]), delay=timeout + 1
    )


def evaluate_in_arrival_order(
    events: DataFrame,
    key: str,
    is_opening: Column,
    is_closing: Column,
    timeout: int,
    lateness: int,
) -> DataFrame:
    """Evaluate deadlines in ``seq`` order. Each fires once any event is ``lateness`` past it.

    An opening event that arrives after its own deadline fires immediately, so each duplicate
    produces a result until the flag is set.
    """
    relevant_events = with_high_water_mark(events, "event_time").filter(
        is_opening | is_closing
    )
    raw_steps = materialize(
        relevant_events.select(
            F.col(key).alias("key"),
            F.coalesce("high_water", F.lit(LONG_MIN)).alias("clock"),
            "seq",
            F.when(is_opening, F.col("event_time")).alias("opened_at"),
        )
    )
    delay = timeout + lateness
    closing_steps = raw_steps.filter(F.isnull("opened_at"))
    first_closes = closing_steps.groupBy("key", "clock").agg(
        F.min("seq").alias("closed_at")
    )
    copies = F.when(elapsed("opened_at", "clock") >= delay, F.count("*")).otherwise(1)
    steps = (
        skew_join(raw_steps, first_closes, ["key", "clock"], "left")
        .filter(F.isnull("closed_at") | (F.col("seq") <= F.col("closed_at")))
        .groupBy("key", "clock", "opened_at")
        .agg(F.min("seq").alias("seq"), copies.alias("copies"))
    )
    return _evaluate_deadlines(steps, find_skewed_keys(raw_steps, ["key"]), delay)


def _aggregate_steps_per_second(
    events: DataFrame, key: str, is_opening: Column
) -> DataFrame:
    """Reduce opening and closing events to event-time steps, at most two per key and second."""
    return (
        events.groupBy(
            F.col(key).alias("key"),
            F.col("event_time").alias("clock"),
            F.when(is_opening, F.col("event_time")).alias("opened_at"),
        )
        .agg(F.min("seq").alias("seq"))
        .select(
            "key", "clock", "seq", "opened_at", F.lit(1).cast("long").alias("copies")
        )
    )


def _evaluate_deadlines(
    steps: DataFrame, skewed_keys: DataFrame | None, delay: int
) -> DataFrame:
    if skewed_keys is None:
        return _evaluate_unsplit_keys(steps, delay)
    steps = materialize(steps)
    skewed_keys = F.broadcast(skewed_keys.toDF("key"))
    block_id = floor_div("clock", TIMEOUTS_PER_BLOCK * max(delay, 1))
    skewed_steps = steps.join(skewed_keys, "key", "left_semi").withColumn(
        "block", block_id
    )
    skewed_results = replay(
        skewed_steps.unionByName(build_carryover_steps(skewed_steps, delay)), delay
    )
    unsplit_results = _evaluate_unsplit_keys(
        steps.join(skewed_keys, "key", "left_anti"), delay
    )
    return unsplit_results.unionByName(skewed_results)


def _evaluate_unsplit_keys(steps: DataFrame, delay: int) -> DataFrame:
    """Evaluate keys with one opening event directly, and replay the few with more step by step."""
    key_window = Window.partitionBy("key")
    is_opening = F.isnotnull("opened_at")
    sort_key = F.struct("clock", "seq")
    first_close = F.col("first_close")
    annotated_steps = steps.withColumns(
        {
            "openings": F.sum(F.when(is_opening, F.col("copies"))).over(key_window),
            "first_close": F.min(F.when(~is_opening, sort_key)).over(key_window),
        }
    )
    closed_in_time = F.coalesce(
        elapsed("opened_at", first_close["clock"]) < delay, F.lit(False)
    )
    single_open_results = (
        annotated_steps.filter((F.col("openings") == 1) & is_opening)
        .filter(first_close.isNull() | (sort_key < first_close))
        .select("key", "opened_at", closed_in_time.alias("closed"))
    )
    multi_open_steps = annotated_steps.filter(F.col("openings") > 1).withColumn(
        "block", F.lit(LAST_BLOCK)
    )
    return single_open_results.unionByName(replay(multi_open_steps, delay))
