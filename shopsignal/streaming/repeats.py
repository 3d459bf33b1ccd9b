"""Stateful deduplication of streams."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopsignal.functions.epoch import floor_div

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFSETS_PER_BLOCK = 16_384


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], min_cols: Sequence[str] = ()
) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first occurs. Requires update mode.

    The row is the first in that micro-batch when ordered by ``min_cols``. Unlike streaming
    ``dropDuplicates``, this combines duplicates before the shuffle and is deterministic.
    """
    sort_key = F.struct("seen_at", *min_cols) if min_cols else F.col("seen_at")
    first_seen_at = F.col("sighting.seen_at" if min_cols else "sighting")
    return (
        df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("sighting"), F.max("seen_at").alias("last_at"))
        .where(first_seen_at == F.col("last_at"))
        .select(*keys, *(f"sighting.{name}" for name in min_cols))
    )


def deduplicate_messages(lines: DataFrame) -> DataFrame:
    """Each ``(partition_id, msg_offset, line)`` once, however long after it a copy arrives.

    The state is one bit per offset, kept in blocks of neighbouring offsets. That is small enough
    never to be forgotten, and it spreads a busy partition over many tasks.
    """
    locally_deduped = lines.mapInArrow(_deduplicate_locally, lines.schema)
    blocks = locally_deduped.withColumn(
        "block", floor_div("msg_offset", OFFSETS_PER_BLOCK)
    )
    return blocks.groupBy("partition_id", "block").applyInPandasWithState(
        _drop_redeliveries,
        lines.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew from repeated messages."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _drop_redeliveries(
    _block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(OFFSETS_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8))
    for chunk in chunks:
        messages = chunk.drop_duplicates("msg_offset")
        bit_indices = messages["msg_offset"].to_numpy() % OFFSETS_PER_BLOCK
        is_new = seen[bit_indices] == 0
        seen[bit_indices] = 1
        yield messages[is_new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))
