"""Per-key event sequence operators: lags, next-event matching, runs, bursts and rolling totals.

Each operator makes one pass over a :class:`~shopsignal.operators.timeline.Timeline`. None uses a
self-join, so the cost stays linear even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import column, saturating_add
from shopsignal.operators.timeline import Timeline, running_max, nearest_non_null, total

# Arrival order breaks ties between events in the same second.
EVENT_ORDER = ("event_time", "seq")
ARRIVAL_ORDER = ("seq",)


def with_previous(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding event, if any."""
    return (
        Timeline.of(events, keys, order)
        .before(previous=nearest_non_null(F.struct(*columns)))
        .rows
    )


def match_next_event(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_end: Column,
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Match each ``is_start`` event to the next ``is_end`` event with the same key.

    Returns the start events with the end event's time as ``close_time``, or null if there is none.
    Other events are ignored, and one end event can match several start events.
    """
    is_relevant = is_start | is_end
    proxy_df = None if proxy_df is None else proxy_df.filter(is_relevant)
    timeline = Timeline.of(events.filter(is_relevant), keys, EVENT_ORDER, proxy_df)
    return timeline.after(
        close_time=nearest_non_null(F.when(is_end, F.col("event_time")))
    ).rows.filter(is_start)


def label_runs(timeline: Timeline, continues_run: Column, label: Column) -> DataFrame:
    """Add ``run``, the ``label`` of the latest row where ``continues_run`` is false or null."""
    start_label = F.when(~F.coalesce(continues_run, F.lit(False)), label)
    return timeline.before(run=nearest_non_null(start_label)).rows.withColumn(
        "run", F.coalesce(start_label, "run")
    )


def timed_bursts(
    events: DataFrame, keys: Sequence[str], condition: Column, timeout: int
) -> DataFrame:
    """Summarize a key's buffered events each time one of its timers fires.

    An event matching ``condition`` is buffered and starts a timer of ``timeout`` seconds. Any other
    event clears the buffer without cancelling the timers. A timer fires after all events in the
    same second and also clears the buffer. Returns one row per timer that fires on a non-empty
    buffer, with ``fired_at``, ``first_time``, ``last_time`` and ``size``.
    """
    event_time = F.col("event_time")
    is_timer = F.col("is_timer")
    is_counted = F.col("counted")
    events_and_timers = (
        events.select(
            *keys, *EVENT_ORDER, F.coalesce(condition, F.lit(False)).alias("counted")
        )
        .withColumn("is_timer", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(is_counted | ~is_timer)
        .withColumn(
            "event_time",
            F.when(is_timer, saturating_add(event_time, timeout)).otherwise(event_time),
        )
    )
    reset_event = F.when(is_timer | ~is_counted, F.struct(is_timer, event_time))
    timeline = Timeline.of(events_and_timers, keys, ["event_time", "is_timer", "seq"])
    return (
        timeline.after(cleared_by=nearest_non_null(reset_event))
        .rows.filter(is_counted & ~is_timer & F.col("cleared_by.is_timer"))
        .groupBy(*keys, F.col("cleared_by.event_time").alias("fired_at"))
        .agg(
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            F.count("*").alias("size"),
        )
    )


def trailing_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: int,
    weight: Column | str | None = None,
) -> DataFrame:
    """Add per-key rolling totals over ``(t - duration, t]`` to each probe row at time ``t``.

    ``recent`` is the number of events in the window, or the sum of their ``weight``, and ``latest``
    is the time of the last one. Each event is added to a running sum at its own time and subtracted
    ``duration`` later; probe rows read that sum.
    """
    weight = (F.lit(1) if weight is None else column(weight)).cast("long")
    increment = F.struct(F.col(time_col).alias(time_col), weight.alias("_change"))
    decrement = F.struct(
        F.try_add(time_col, F.lit(duration)).alias(time_col), (-weight).alias("_change")
    )
    # The tie-breaker is arbitrary, but allows rows with the same timestamp to be split into blocks.
    deltas = events.select(
        *keys,
        F.hash(*events.columns).alias("_tie"),
        F.inline(F.array(increment, decrement))
    ).filter(F.col(time_col).isNotNull())
    probes_and_deltas = (
        probes.withColumn("_tie", F.hash(*probes.columns))
        .unionByName(deltas, allowMissingColumns=True)
        .withColumn("_is_probe", F.col("_change").isNull())
    )
    timeline = Timeline.of(
        probes_and_deltas, keys, [time_col, "_is_probe", "_tie"]
    ).before(
        recent=total("_change"),
        latest=running_max(F.when(F.col("_change") > 0, F.col(time_col))),
    )
    latest = F.when(F.col("recent") > 0, F.col("latest")).alias("latest")
    return timeline.rows.filter("_is_probe").select(*probes.columns, "recent", latest)


def leading_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: int,
) -> DataFrame:
    """Like :func:`trailing_totals` for ``[t, t + duration)``; add ``upcoming`` and ``earliest``."""

    def reverse_time(df: DataFrame, *col_names: str) -> DataFrame:
        # Unlike negation, bitwise NOT reverses the order without overflowing.
        return df.withColumns({name: F.bitwise_not(name) for name in col_names})

    totals = trailing_totals(
        reverse_time(probes, time_col),
        reverse_time(events, time_col),
        keys,
        time_col,
        duration,
    )
    renamed = totals.withColumnsRenamed({"recent": "upcoming", "latest": "earliest"})
    return reverse_time(renamed, time_col, "earliest")
