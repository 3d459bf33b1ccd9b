"""Streaming version of the deadline rule in :mod:`shopsignal.operators.deadlines`.

A key's closed flag can stay set indefinitely, so a bounded lookback is not enough. Each key's flag
and pending deadlines are upserted into a state table. When a key has new events or a deadline
expires, its state is converted back into events and evaluated by the batch operator, which also
handles skewed keys.

Late events are merged with these in event-time order. A late event is dropped only if the result
it would have produced or changed has already been emitted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN, elapsed, saturating_add
from shopsignal.operators.deadlines import evaluate_in_event_order
from shopsignal.operators.joins import skew_join
from shopsignal.session import cached
from shopsignal.sources.outputs import KeyedTable
from shopsignal.streaming.holding import DueInterval

# "closed_at" is when the flag was set, or null if it is unset. Deadlines are identified by their
# opening times, so at most one per second can be pending.
DEADLINE_STATE_SCHEMA = (
    "key bigint, closed_at bigint, fired_through bigint, pending array<bigint>"
)


def evaluate_due_deadlines(
    buffered: DataFrame,
    due: DueInterval,
    batch: int,
    state_table: KeyedTable,
    timeout: int,
    write: Callable[[DataFrame], None],
) -> None:
    """Evaluate events ``(key, seq, event_time, opens, clock)`` and ``write`` the due results."""
    is_open_event = F.col("opens")
    deadline = saturating_add("event_time", timeout)
    new_events = buffered.filter(due.holds("clock")).select(
        "key", "seq", "event_time", is_open_event
    )
    state = state_table.read(
        matching=buffered.filter(
            due.holds("clock") | is_open_event & due.holds(deadline)
        )
    )
    is_finalized = elapsed("fired_through", "event_time") <= F.when(
        is_open_event, 0
    ).otherwise(timeout)
    pending = state.select("key", F.explode("pending").alias("opened_at"))
    closed_keys = state.dropna(subset="closed_at")
    events = (
        skew_join(new_events, state.select("key", "fired_through"), ["key"], "left")
        .filter(~is_finalized.eqNullSafe(True))
        .select(*new_events.columns)
        .union(pending.select("key", F.lit(LONG_MIN), "opened_at", F.lit(True)))
        .union(closed_keys.select("key", F.lit(LONG_MAX), "closed_at", F.lit(False)))
    )
    results = evaluate_in_event_order(
        events, "key", is_open_event, ~is_open_event, timeout
    )
    if due.is_last:
        write(results)
        return
    has_fired = F.col("opened_at") < max(due.stop - timeout, LONG_MIN)
    with cached(results):
        # Write results first: until they are committed, a retry must see the previous state.
        write(results.filter(has_fired))
        close_events = events.filter(~is_open_event).select(
            "key", F.col("event_time").alias("closed_at")
        )
        fired_through = F.max(F.when(has_fired, F.col("opened_at")))
        is_flag_set = fired_through.isNull() | (
            elapsed(fired_through, F.max("closed_at")) > timeout
        )
        state_updates = (
            results.select("key", "opened_at")
            .union(state.select("key", "fired_through"))
            .unionByName(close_events, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.when(is_flag_set, F.max("closed_at")).alias("closed_at"),
                fired_through.alias("fired_through"),
                F.collect_list(F.when(~has_fired, F.col("opened_at"))).alias("pending"),
            )
        )
        state_table.upsert(state_updates, batch)
