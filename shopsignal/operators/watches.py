"""State machine for the deadline rule, run on executors over sorted blocks of steps.

A key's steps can be split into blocks even though each step depends on all earlier ones. Each state
bit at the end of a block (``closed`` is unset, or a given deadline is pending) is a logical OR of
state bits at its start. Every block can therefore independently compute its *transition*: the
mapping from initial to final state, stored in the ``effect`` column.

A deadline is identified by the time it was opened, since its expiry time may overflow 64 bits. It
fires once the clock reaches ``opened_at + delay``.
"""

import json
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopsignal.functions.epoch import LONG_MAX, LONG_MIN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_SCHEMA = "key bigint, block bigint, clock bigint, seq bigint, opened_at bigint, copies bigint"
TRANSITION_SCHEMA = "key bigint, block bigint, start bigint, effect string"
OUTCOME_SCHEMA = "key bigint, opened_at bigint, closed boolean"

# Sentinel block ID. All deadlines still pending at the end of this block fire.
LAST_BLOCK = LONG_MAX

ROWS_PER_BATCH = 10_000


class DeadlineState:
    """Per-key state: the ``closed`` flag and the pending deadlines in ascending order."""

    def __init__(self, closed: bool = False, pending: Iterable[int] = ()):
        self.closed = closed
        self.pending = list(pending)

    def take(self, opened_at: int | None) -> None:
        """Apply a step: set ``closed`` if ``opened_at`` is None, else add a deadline unless closed."""
        if opened_at is None:
            self.closed = True
        elif not self.closed:
            index = bisect_left(self.pending, opened_at)
            if self.pending[index : index + 1] != [opened_at]:
                self.pending.insert(index, opened_at)

    def fire(self, cutoff: int) -> list[tuple[int, bool]]:
        """Fire deadlines opened at or before ``cutoff``; return ``(opened_at, closed)`` for each."""
        outcomes = []
        while self.pending and self.pending[0] <= cutoff:
            outcomes.append((self.pending.pop(0), self.closed))
            self.closed = False
        return outcomes


def replay(steps: DataFrame, delay: int) -> DataFrame:
    """Replay each block of ``STEP_SCHEMA`` rows from an empty state and return the outcomes."""
    return _map_partitions(
        _sort_blocks(steps), lambda rows: _replay_partition(rows, delay), OUTCOME_SCHEMA
    )


def build_carryover_steps(steps: DataFrame, delay: int) -> DataFrame:
    """Build the steps to prepend to each block to restore the previous block's final state.

    Every deadline pending at a step must have been opened at or before that step's clock.
    """
    transitions = _map_partitions(
        _sort_blocks(steps),
        lambda rows: _compute_transitions(rows, delay),
        TRANSITION_SCHEMA,
    )
    sorted_transitions = transitions.repartition("key").sortWithinPartitions(
        "key", "block"
    )
    return _map_partitions(
        sorted_transitions, lambda rows: _propagate_state(rows, delay), STEP_SCHEMA
    )


def _sort_blocks(steps: DataFrame) -> DataFrame:
    order = ["key", "block", "clock", "seq"]
    blocks = steps.select(*order, "opened_at", "copies").repartition("key", "block")
    return blocks.sortWithinPartitions(*order)


def _map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply a generator function to each partition's row tuples, one Arrow batch at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _replay_partition(steps: Iterator[tuple], delay: int) -> Iterator[tuple]:
    for (key, block), block_steps in groupby(steps, itemgetter(0, 1)):
        state = DeadlineState()
        for _, _, clock, _, opened_at, copies in block_steps:
            yield from ((key, *outcome) for outcome in state.fire(clock - delay))
            for _ in range(copies):
                state.take(opened_at)
                yield from ((key, *outcome) for outcome in state.fire(clock - delay))
        if block == LAST_BLOCK:
            yield from ((key, *outcome) for outcome in state.fire(LONG_MAX))


def _compute_transitions(steps: Iterator[tuple], delay: int) -> Iterator[tuple]:
    """Compute each block's transition by evaluating :class:`DeadlineState` symbolically.

    Each state bit is tracked as a bitmask of the initial state bits that would set it. Bit 0 means
    ``closed`` is unset at the start of the block; bit ``i`` means a deadline is due ``i`` seconds
    after the start.
    """
    for (key, block), block_steps in groupby(steps, itemgetter(0, 1)):
        first_step = next(block_steps)
        start = first_step[2]
        open_mask, pending = 1, {start - delay + i: 1 << i for i in range(1, delay + 1)}
        heap = list(pending)
        for _, _, clock, _, opened_at, _ in chain([first_step], block_steps):
            while heap and heap[0] + delay <= clock:
                open_mask |= pending.pop(heappop(heap))
            if opened_at is None:
                open_mask = 0
            elif opened_at in pending:
                pending[opened_at] |= open_mask
            elif opened_at + delay > clock:
                pending[opened_at] = open_mask
                heappush(heap, opened_at)
        deadline_masks = [
            (opened_at, hex(mask))
            for opened_at, mask in sorted(pending.items())
            if mask
        ]
        yield key, block, start, json.dumps([hex(open_mask), deadline_masks])


def _propagate_state(transitions: Iterator[tuple], delay: int) -> Iterator[tuple]:
    def encode_as_steps(key: int, block: int, state: DeadlineState) -> Iterator[tuple]:
        open_times = [*state.pending, None] if state.closed else state.pending
        return (
            (key, block, LONG_MIN, seq, time, 1) for seq, time in enumerate(open_times)
        )

    for key, key_transitions in groupby(transitions, itemgetter(0)):
        state = DeadlineState()
        for _, block, start, transition in key_transitions:
            yield from encode_as_steps(key, block, state)
            state.fire(start - delay)
            state_bits = sum(1 << (time + delay - start) for time in state.pending) | (
                not state.closed
            )
            open_mask, deadline_masks = json.loads(transition)
            pending = (
                opened_at
                for opened_at, mask in deadline_masks
                if int(mask, 16) & state_bits
            )
            state = DeadlineState(not int(open_mask, 16) & state_bits, pending)
        yield from encode_as_steps(key, LAST_BLOCK, state)
