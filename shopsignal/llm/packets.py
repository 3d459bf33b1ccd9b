"""Shuffle billions of small integer records by batching them into a few compressed rows.

A Spark row costs about 24 bytes and a microsecond, which is too expensive for every word in a
corpus. Instead, a task sends each destination *bucket* one *packet*: a columnar batch of all its
records for that bucket. The bucket count grows with the corpus, so large corpora use a multi-stage
shuffle; see ``ShuffleRoute``.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.text import counts_to_offsets, run_offsets, mix64
from shopsignal.session import fixed_partitions

PACKETS = "bucket long, sender long, packet binary"

# Bytes of text that a task converts to packets at a time.
BLOCK_BYTES = 4 << 20

# Maximum packets per block. Each packet's overhead is equivalent to several hundred records.
FAN_OUT = 2048

_SCHEMA = pa.schema({"bucket": pa.int64(), "sender": pa.int64(), "packet": pa.binary()})


def bucket_count(rows: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return a bucket count high enough for full parallelism and for each to fit in memory."""
    return max(fixed_partitions(rows.sparkSession), -(-total_size // bucket_size))


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns, one byte plane at a time."""
    header, planes = [len(columns)], []
    for column in columns:
        column = column.astype(np.int64)
        min_value = column.min() if len(column) else 0
        column -= min_value
        width = (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header += [len(column), min_value, width]
        planes.extend(column.view(np.uint8).reshape(-1, 8).T[:width])
    planes.insert(0, np.array(header, np.int64).view(np.uint8))
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, planes)))
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packet: bytes) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(packet), np.uint8)
    offset = 8 + 24 * int(data[0])
    columns = []
    for count, min_value, width in (
        data[8:offset].view(np.int64).reshape(-1, 3).tolist()
    ):
        column = np.zeros(count, np.int64)
        for byte_idx in range(width):
            column.view(np.uint8)[byte_idx::8] = data[offset : offset + count]
            offset += count
        columns.append(column + min_value)
    return columns


def bucket_order(buckets: np.ndarray) -> np.ndarray:
    """Return the stable sort indices that ``partition_into_packets`` uses to order records."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def partition_into_packets(
    buckets: np.ndarray, *columns: np.ndarray, sender: int = 0
) -> pa.Table:
    """Partition records into one packet per non-empty bucket.

    The first column is delta-encoded, so packets are smallest when it is sorted ascending.
    """
    order = bucket_order(buckets)
    buckets, first, *others = (column[order] for column in (buckets, *columns))
    offsets = run_offsets(buckets)
    first = first.astype(np.int64)
    packets = [
        pack_columns(
            first[a : a + 1], np.diff(first[a:b]), *(column[a:b] for column in others)
        )
        for a, b in pairwise(offsets.tolist())
    ]
    return pa.table(
        [buckets[offsets[:-1]], [sender] * len(packets), packets], schema=_SCHEMA
    )


def add_empty_packets(packets: DataFrame, buckets: range, columns: int) -> DataFrame:
    """Add an empty packet per bucket so that buckets with no records are still processed."""
    empty_packet = pack_columns(*[np.zeros(0)] * (columns + 1))
    bucket_ids = packets.sparkSession.range(buckets.start, buckets.stop)
    return packets.union(bucket_ids.select("id", F.lit(0), F.lit(empty_packet)))


def gather(packets: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode ``partition_into_packets`` output into concatenated columns and per-packet offsets."""
    decoded = [
        (np.concatenate([start, deltas]).cumsum(), *others)
        for start, deltas, *others in map(unpack, packets["packet"].to_pylist())
    ]
    return list(map(np.concatenate, zip(*decoded))), counts_to_offsets(
        [len(part[0]) for part in decoded]
    )


class ShuffleRoute:
    """Routes blocks of records to their destination buckets in one or more shuffle stages.

    With more than ``FAN_OUT`` buckets, direct packets would hold only a few records each. In that
    case a block sends one packet per *relay*, an intermediate bucket that merges packets from many
    blocks and repartitions them. This keeps packets large at any scale, at the cost of one extra
    shuffle per factor of ``FAN_OUT``.
    """

    def __init__(self, buckets: int):
        num_hops = math.ceil(math.log(max(buckets, 2), FAN_OUT))
        self.buckets = buckets
        self.relays = [
            math.ceil(buckets ** (1 / num_hops)) ** hop for hop in range(1, num_hops)
        ]

    def send(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Build a block's first-hop packets, which ``deliver`` routes to their final buckets."""
        return self._forward(0, 0, buckets, columns)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle packets through the relays, salting each relay into roughly bucket-sized groups.

        The salt depends only on the sender's partition ID, so a retried task routes each record the
        same way even if it splits its rows into different blocks.
        """
        sender = F.spark_partition_id().cast("long")
        for hop, num_relays in enumerate(self.relays, 1):
            salted_df = packets.withColumn(
                "sender", sender % math.ceil(self.buckets / num_relays)
            )
            packets = salted_df.groupBy("bucket", "sender").applyInArrow(
                self._relay(hop), PACKETS
            )
            sender = F.col("sender")
        return packets

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_forward(group: pa.Table) -> pa.Table:
            columns, _ = gather(group)
            order = np.argsort(columns[0], kind="stable")
            *columns, buckets = (column[order] for column in columns)
            return self._forward(hop, group["sender"][0].as_py(), buckets, columns)

        return merge_and_forward

    def _forward(
        self, hop: int, salt: int, buckets: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.Table:
        if hop == len(self.relays):
            return partition_into_packets(buckets, *columns, sender=salt)
        relay_ids = (mix64(buckets) % np.uint64(self.relays[hop])).view(np.int64)
        return partition_into_packets(relay_ids, *columns, buckets, sender=salt)


class RequestReplyShuffle:
    """Shuffles requests from numbered blocks to buckets and returns one reply per request.

    Without relays, each reply packet matches the record order of its request packet. Relays merge
    packets, so relayed requests also carry their block ID and position within the block.
    """

    def __init__(self, num_blocks: int, buckets: int):
        self.route = ShuffleRoute(
            max(num_blocks, buckets) if buckets > FAN_OUT else buckets
        )
        self.lanes = max(num_blocks // buckets, 1)

    def ask(
        self, block_id: int, buckets: np.ndarray, *columns: np.ndarray, after: int = 0
    ) -> pa.Table:
        """Build request packets for a block, with positions starting at offset ``after``.

        ``buckets`` must be in ascending order across all calls for the same block.
        """
        if not self.route.relays:
            return partition_into_packets(buckets, *columns, sender=block_id)
        positions = after + np.arange(len(buckets))
        return self.route.send(
            buckets, *columns, np.full_like(positions, block_id), positions
        )

    def replies(
        self, requests: DataFrame, handler: Callable[..., Sequence[np.ndarray]]
    ) -> DataFrame:
        """Return packets of ``handler(bucket, *columns)`` results, bucketed by requesting block.

        Each call handles about one block's worth of requests, regardless of the number of blocks.
        """

        def process_group(group: pa.Table) -> pa.Table:
            columns, pack_replies = self.open(group)
            return pack_replies(*handler(group["bucket"][0].as_py(), *columns))

        salt = F.pmod(F.xxhash64("sender"), F.lit(self.lanes))
        salted_df = self.route.deliver(requests).withColumn("lane", salt)
        return self.route.deliver(
            salted_df.groupBy("bucket", "lane").applyInArrow(process_group, PACKETS)
        )

    def replies_at_once(
        self,
        requests: DataFrame,
        buckets: range,
        columns: int,
        handler: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Like ``replies``, but for handlers that need all of a bucket's requests in one call.

        ``handler`` receives each bucket's packets and should decode them with ``open``. It is also
        called for buckets with no requests.
        """
        columns += 2 if self.route.relays else 0
        packets = add_empty_packets(self.route.deliver(requests), buckets, columns)
        return self.route.deliver(
            packets.groupBy("bucket").applyInArrow(handler, PACKETS)
        )

    def open(
        self, requests: pa.Table
    ) -> tuple[list[np.ndarray], Callable[..., pa.Table]]:
        """Return a bucket's decoded request columns and a function that packs the reply columns."""
        columns, offsets = gather(requests)
        if self.route.relays:
            *columns, block_ids, positions = columns
            return columns, partial(self.route.send, block_ids, positions)

        def pack_replies(*results: np.ndarray) -> pa.Table:
            packets = [
                pack_columns(*(col[a:b] for col in results))
                for a, b in pairwise(offsets)
            ]
            replies = pa.table(
                [requests["sender"], requests["bucket"], packets], schema=_SCHEMA
            )
            return replies.filter(np.diff(offsets) > 0)

        return columns, pack_replies

    def read(self, replies: pa.Table) -> list[np.ndarray]:
        """Decode one block's replies into columns, in the original request order."""
        if self.route.relays:
            (positions, *results), _ = gather(replies)
            order = np.argsort(positions)
            return [column[order] for column in results]
        decoded = map(unpack, replies.sort_by("sender")["packet"].to_pylist())
        return list(map(np.concatenate, zip(*decoded)))
