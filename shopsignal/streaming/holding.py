"""Event buffering for running event-time rules on a stream.

Streams do not support window functions, and per-key state would send a hot key to a single task.
However, each result is due at a known event time and depends only on events within a fixed lookback
(``reach``) before it. Events are therefore buffered in a regular table. Whenever the watermark
advances, the batch operator runs on the events within the lookback and due results are published.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN, column
from shopsignal.operators.windows import SlidingWindows
from shopsignal.sources.folders import Folder
from shopsignal.sources.outputs import BatchMetadataLog, Table

# Sentinel batch ID and watermark for the final flush at the end of the input.
CLOSING_BATCH = 2**31 - 1
END_OF_TIME = LONG_MAX + 1

# Number of small buffered batches to compact into one. Compacted batches are never rewritten.
BATCHES_PER_MERGE = 32


@dataclass(frozen=True)
class DueInterval:
    """The interval ``[start, stop)``, in epoch seconds, that the watermark has just passed."""

    start: int
    stop: int

    @property
    def is_last(self) -> bool:
        return self.stop == END_OF_TIME

    def holds(self, time: Column | str) -> Column:
        return column(time).between(self.start, self.stop - 1)

    def meets(self, first: int, last: int) -> bool:
        return first < self.stop and last >= self.start

    def closing(self, spans: DataFrame, windows: SlidingWindows) -> DataFrame:
        """Clip window spans to the windows whose last second falls in this interval."""
        first, stop = (
            (time - windows.size) // windows.slide + 1
            for time in (self.start, self.stop)
        )
        first, last = (F.lit(max(index, LONG_MIN)) for index in (first, stop - 1))
        clipped = spans.withColumns(
            {"first": F.greatest("first", first), "last": F.least("last", last)}
        )
        return clipped.filter(F.col("first") <= F.col("last")).drop("clock")


@dataclass(frozen=True)
class BufferPolicy:
    """Buffering and publishing settings for events with a ``clock`` column in epoch seconds.

    ``publish(buffered, due, batch)`` writes the results that are due. ``keep`` filters the events,
    and ``condense`` reduces them to the rows to buffer. The watermark advances in steps of ``every``
    seconds. Late events are dropped or, with ``keep_late``, buffered with the watermark as their
    ``clock``.
    """

    publish: Callable[[DataFrame, DueInterval, int], None]
    reach: int
    lateness: int
    every: int = 1
    keep: Column | None = None
    keep_late: bool = False
    condense: Callable[[DataFrame], DataFrame] = lambda events: events


def build_window_policy(
    publish: Callable[[DataFrame, int], None],
    windows: SlidingWindows,
    keys: list[str],
    aggregations: list[Column],
    every: int | None,
    **options,
) -> BufferPolicy:
    """Build a policy that buffers one row per key and window span and publishes closed windows.

    Events must have the ``first`` and ``last`` columns from :meth:`SlidingWindows.spanned`. A late
    event still counts towards any of its windows that remain open.
    """

    def pre_aggregate(events: DataFrame) -> DataFrame:
        return events.groupBy(*keys, "first", "last").agg(
            F.min("clock").alias("clock"), *aggregations
        )

    def publish_closed_windows(
        buffered: DataFrame, due: DueInterval, batch: int
    ) -> None:
        publish(due.closing(buffered, windows), batch)

    options |= {
        "every": every or math.gcd(windows.size, windows.slide),
        "keep_late": True,
    }
    return BufferPolicy(
        publish_closed_windows, windows.size, condense=pre_aggregate, **options
    )


class EventBuffer:
    """Applies a buffer policy to micro-batches. Replaying a batch after a failure is idempotent.

    With multiple ``feeds``, the ``feed`` column identifies each event's source and the slowest feed
    determines the watermark. Events behind the watermark are written once to the ``late`` table.
    """

    def __init__(
        self,
        folder: Folder,
        events: DataFrame,
        policy: BufferPolicy,
        late: Table,
        feeds: int = 1,
    ):
        spark = late.spark
        schema = policy.condense(events).schema
        self.rule = policy
        self.late = late
        self.feeds = feeds
        self._tables = {
            name: Table(spark, folder.child(name), schema) for name in ("new", "merged")
        }
        self._notes = BatchMetadataLog(spark, folder.child("notes"))
        # "new" and "merged" list the retained batches as (batch ID, min clock, max clock).
        initial_state = {
            "batch": -1,
            "watermark": LONG_MIN,
            "newest": {},
            "new": [],
            "merged": [],
        }
        self._state = self._notes.last() or initial_state
        self.late_events = 0

    @property
    def newest(self) -> int | None:
        """The maximum ``clock`` across all batches processed so far."""
        return max(self._state["newest"].values(), default=None)

    def take(self, events: DataFrame, batch: int) -> None:
        if self._notes.has(batch):
            return
        policy, state = self.rule, dict(self._state)
        if state["batch"] >= CLOSING_BATCH - 1:
            self.late.append(events, batch)
            self.late_events += events.count()
            return
        watermark = state["watermark"]
        matches_filter = F.lit(True) if policy.keep is None else policy.keep
        is_late = F.col("clock") < watermark
        feed = F.col("feed") if self.feeds > 1 else F.lit("all")
        should_buffer = (
            matches_filter if policy.keep_late else matches_filter & ~is_late
        )
        buffered_clock = F.when(should_buffer, F.greatest("clock", F.lit(watermark)))
        feed_stats = (
            events.groupBy(feed.alias("feed"))
            .agg(
                F.max("clock").alias("newest"),
                F.count_if(matches_filter & is_late).alias("late"),
                F.array_compact(
                    F.array(F.min(buffered_clock), F.max(buffered_clock))
                ).alias("held"),
            )
            .collect()
        )
        if late_count := sum(row.late for row in feed_stats):
            self.late.append(events.filter(matches_filter & is_late), batch)
            self.late_events += late_count

        if clock_bounds := [clock for row in feed_stats for clock in row.held]:
            buffered = events.filter(should_buffer).withColumn("clock", buffered_clock)
            self._tables["new"].append(policy.condense(buffered), batch)
            state["new"] = [
                *state["new"],
                (batch, min(clock_bounds), max(clock_bounds)),
            ]
        state["newest"] = max_clock_by_feed = state["newest"] | {
            row.feed: max(row.newest, state["newest"].get(row.feed, LONG_MIN))
            for row in feed_stats
        }
        if len(max_clock_by_feed) == self.feeds:
            raw_watermark = min(max_clock_by_feed.values()) - policy.lateness
            watermark = max(watermark, raw_watermark - raw_watermark % policy.every)
        self._advance(state, watermark, batch)

    def close(self) -> None:
        """Flush all pending results. The end of the input is checkpointed first and is final."""
        if self._state["batch"] < CLOSING_BATCH - 1:
            self._state = self._notes.add(CLOSING_BATCH - 1, self._state)
        if self._state["batch"] < CLOSING_BATCH:
            self._advance(dict(self._state), END_OF_TIME, CLOSING_BATCH)

    def _advance(self, state: dict, watermark: int, batch: int) -> None:
        if watermark > state["watermark"]:
            self._publish(state, DueInterval(state["watermark"], watermark), batch)
        if len(state["new"]) >= BATCHES_PER_MERGE:
            batch_ids, min_clocks, max_clocks = zip(*state["new"])
            self._tables["merged"].append(
                self._tables["new"].read_batches(batch_ids), batch
            )
            state["merged"] = [
                *state["merged"],
                (batch, min(min_clocks), max(max_clocks)),
            ]
            state["new"] = []
        for name in self._tables:
            state[name] = [
                entry
                for entry in state[name]
                if entry[-1] >= watermark - self.rule.reach
            ]
        self._state = self._notes.add(batch, state | {"watermark": watermark})

    def _publish(self, state: dict, due: DueInterval, batch: int) -> None:
        """Publish due results from the batches that overlap the lookback interval, if any."""
        lookback = DueInterval(max(due.start - self.rule.reach, LONG_MIN), due.stop)
        buffered_dfs = [
            table.read_batches(batch_ids).drop("batch")
            for name, table in self._tables.items()
            if (
                batch_ids := [
                    batch_id
                    for batch_id, *bounds in state[name]
                    if lookback.meets(*bounds)
                ]
            )
        ]
        if buffered_dfs:
            buffered = reduce(DataFrame.union, buffered_dfs).filter(
                lookback.holds("clock")
            )
            self.rule.publish(buffered, due, batch)
