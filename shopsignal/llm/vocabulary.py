"""Build a sharded vocabulary of word ids and counts, and encode texts as blocks of those ids.

A text's tokens are its words, with ASCII letters lowercased, followed by a reserved end token.
The vocabulary grows with the corpus, so it is never broadcast: each block looks up its distinct
words in the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm import packets
from shopsignal.llm.array_files import load_arrays, write_arrays
from shopsignal.llm.packets import BLOCK_BYTES, PACKETS
from shopsignal.llm.runtime import BucketedTable, BucketedStore, bucketed_tables
from shopsignal.llm.text import WordSpans, slice_texts

# Id 0 is reserved for "no word".
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
END_HASH = 0


class TokenBlock(NamedTuple):
    """Dictionary-encoded documents. Each token indexes ``ids`` (sorted ascending) and ``counts``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, packet: pa.Scalar) -> "TokenBlock":
        return cls(*packets.unpack(packet.as_py()))


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary keyed by 64-bit word hash. Frequent words get low ids, which compress well."""

    folder: str
    shards: int

    def learn(self, texts: DataFrame, store_table: BucketedStore) -> BucketedTable:
        """Count the tokens of ``(doc_id, text)``, and return the texts as ``encode`` would.

        Each shard replies to the blocks whose counts it aggregated, so words are only sent once.
        """

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                *_, tokens = packets.unpack(block["packet"])
                hashes = np.frombuffer(block["hashes"], np.int64)
                counts = np.bincount(tokens)
                requests = shuffle.ask(
                    block["bucket"], hashes % self.shards, hashes, counts
                )
                yield from requests.to_batches()

        def write_shard(requests: pa.Table) -> pa.Table:
            shard_id = requests["bucket"][0].as_py()
            (hashes, counts), reply = shuffle.open(requests)
            hashes, inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            ranks = np.argsort(np.argsort(-counts, kind="stable"))
            ids = FIRST_WORD_ID + ranks * self.shards + shard_id
            write_arrays(
                self._file(shard_id), {"hashes": hashes, "ids": ids, "counts": counts}
            )
            return reply(ids[inverse], counts[inverse])

        with bucketed_tables(texts.sparkSession, "bucket") as store_temp_table:
            blocks = self._numbered_blocks(texts, store_temp_table)
            shuffle = packets.RequestReplyShuffle(blocks.rows.count(), self.shards)
            partial_counts = blocks.rows.mapInArrow(count_tokens, PACKETS)
            replies = shuffle.replies_at_once(
                partial_counts, range(self.shards), 2, write_shard
            )
            return store_table(_build_token_blocks(blocks.by_key, replies, shuffle))

    def sizes(self, spark: SparkSession) -> tuple[int, int]:
        """Return the total and distinct token counts of the training corpus."""

        def read_shard_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                counts = load_arrays(self._file(shard_id))["counts"]
                yield pa.record_batch(
                    {"tokens": [int(counts.sum())], "words": [len(counts)]}
                )

        sizes = spark.range(self.shards).mapInArrow(
            read_shard_sizes, "tokens long, words long"
        )
        return tuple(sizes.agg(F.sum("tokens"), F.sum("words")).first())

    def encode(self, texts: DataFrame, store_table: BucketedStore) -> BucketedTable:
        """Encode texts as a stored ``(bucket, packet)`` table, one packed ``TokenBlock`` per row."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(
                    batch["bucket"].to_pylist(), batch["hashes"]
                ):
                    hashes = np.frombuffer(packed.as_py(), np.int64)
                    yield from shuffle.ask(
                        block_id, hashes % self.shards, hashes
                    ).to_batches()

        def lookup_words(
            shard_id: int, hashes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            shard = load_arrays(self._file(shard_id))
            indices = pd.Index(shard["hashes"]).get_indexer(hashes)
            ids = np.append(shard["ids"], UNKNOWN_ID)
            counts = np.append(shard["counts"], 0)
            return ids[indices], counts[indices]

        with bucketed_tables(texts.sparkSession, "bucket") as store_temp_table:
            blocks = self._numbered_blocks(texts, store_temp_table)
            shuffle = packets.RequestReplyShuffle(blocks.rows.count(), self.shards)
            requests = blocks.rows.select("bucket", "hashes").mapInArrow(
                build_requests, PACKETS
            )
            return store_table(
                _build_token_blocks(
                    blocks.by_key, shuffle.replies(requests, lookup_words), shuffle
                )
            )

    def _numbered_blocks(
        self, texts: DataFrame, store_table: BucketedStore
    ) -> BucketedTable:
        """Materialize texts as blocks so that block ids and contents are stable across task retries."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for *block, hashes in self._split(batches):
                yield pa.record_batch(
                    {
                        "packet": [packets.pack_columns(*block)],
                        "hashes": [hashes.tobytes()],
                    }
                )

        blocks = texts.mapInArrow(pack_blocks, "packet binary, hashes binary")
        return store_table(blocks.withColumn("bucket", F.monotonically_increasing_id()))

    def _split(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each block's document ids, document lengths, tokens, and the hashes they index."""
        for batch in batches:
            for row_slice in slice_texts(batch["text"], BLOCK_BYTES):
                words = WordSpans(pc.ascii_lower(batch["text"][row_slice]))
                token_hashes = np.insert(
                    words.hashes().view(np.int64), words.offsets[1:], END_HASH
                )
                tokens, hashes = pd.factorize(token_hashes)
                # Sort by shard, then hash, to match the order of the shards' replies.
                order = np.lexsort([hashes, hashes % self.shards])
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                yield doc_ids, words.counts + 1, np.argsort(order)[tokens], hashes[
                    order
                ]

    def _file(self, shard_id: int) -> str:
        return f"{self.folder}/words-{shard_id:05}.arrow"


def _build_token_blocks(
    blocks: DataFrame, replies: DataFrame, shuffle: packets.RequestReplyShuffle
) -> DataFrame:
    """Build a ``TokenBlock`` for each block from the word ids and counts returned by the shards."""

    def assign_word_ids(block: pa.Table, replies: pa.Table) -> pa.Table:
        doc_ids, lengths, tokens = packets.unpack(block["packet"][0].as_py())
        ids, counts = (np.append(column, 0) for column in shuffle.read(replies))
        ids, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        packet = packets.pack_columns(
            *TokenBlock(doc_ids, lengths, inverse[tokens], ids, counts[first_indices])
        )
        return pa.table({"bucket": block["bucket"], "packet": [packet]})

    return (
        blocks.select("bucket", "packet")
        .groupBy("bucket")
        .cogroup(replies.groupBy("bucket"))
        .applyInArrow(assign_word_ids, "bucket long, packet binary")
    )
