import numpy as np
import pyarrow.compute as pc
import pytest

from shopsignal.llm import packets
from shopsignal.llm.runtime import ship_library


def test_packets_round_trip_full_int64_range():
    values = np.array([2**63 - 1, -(2**63), 0, 7, 7, -1])
    buckets = np.array([5, 5, 0, 300, 0, 5])
    (first, second), _ = packets.gather(
        packets.partition_into_packets(buckets, values, -values)
    )
    order = packets.bucket_order(buckets)
    assert (first == values[order]).all() and (second == -values[order]).all()


@pytest.mark.parametrize(
    "buckets, relays", [(1, 0), (2048, 0), (2049, 1), (30_000_000, 2)]
)
def test_packets_per_block_are_bounded_by_fan_out(buckets, relays):
    route = packets.ShuffleRoute(buckets)
    records = np.arange(20_000)
    assert len(route.relays) == relays
    assert len(route.send(records * 1009 % buckets, records)) <= packets.FAN_OUT


@pytest.mark.parametrize("fan_out", [packets.FAN_OUT, 4], ids=["direct", "relayed"])
def test_buckets_process_requests_from_many_blocks_in_bounded_batches(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    ship_library(spark)
    num_blocks, buckets = 60, np.arange(500) // 100
    shuffle = packets.RequestReplyShuffle(num_blocks, buckets=5)

    def build_requests(batches):
        for block in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            yield from shuffle.ask(block, buckets, block * np.arange(500)).to_batches()

    def handle_requests(bucket, values):
        return values + bucket, np.full(len(values), len(values))

    requests = spark.range(num_blocks, numPartitions=12).mapInArrow(
        build_requests, packets.PACKETS
    )
    replies = shuffle.replies(requests, handle_requests).toArrow()
    for block in range(num_blocks):
        sums, batch_sizes = shuffle.read(replies.filter(pc.field("bucket") == block))
        assert (sums == block * np.arange(500) + buckets).all()
        assert batch_sizes.max() <= 100 * num_blocks // 2
