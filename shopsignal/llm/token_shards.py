"""Store a tokenized corpus as shard files, one wavelet matrix each, in ascending ``doc_id`` order.

A shard supports reading whole documents or single positions, and counting or locating a token. The
``manifest`` table next to the files records each shard's start offset in the corpus. It is written
last, and only the files it lists are part of the output.

Null text is treated as empty and encodes to just the end id. A document is never split across
files. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are not
read, and empty input produces no shard files.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsignal.llm.array_files import load_arrays, create_empty_dir, write_arrays
from shopsignal.llm.corpus import select_document_texts
from shopsignal.llm.runtime import ship_library, store
from shopsignal.llm.text import WordSpans, counts_to_offsets, slice_texts
from shopsignal.llm.wavelet import WaveletMatrix
from shopsignal.llm.word_cache import CALL_BYTES, ID_LISTS, WordCache
from shopsignal.session import fixed_partitions
from shopsignal.sources.folders import Folder

WORDS_PER_CALL = 2048


class Shard:
    """A shard file's tokens, document ids and offsets, and its ``start`` offset in the corpus."""

    def __init__(self, uri: str, start: int):
        arrays = load_arrays(uri)
        self.tokens = WaveletMatrix(arrays)
        self.start = start
        self.doc_ids = arrays["doc_ids"]
        self.offsets = arrays["offsets"]


class TokenShards:
    """Token shard files in a folder that is accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder)
        self.manifest = spark.read.parquet(self.folder.child("manifest"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 20,
    ) -> "TokenShards":
        """Encode ``(doc_id, text)`` with a ``tokenizers`` file and append ``end_id`` to each text.

        Each task flushes a shard once it reaches ``shard_tokens``, and at the end of its partition.
        """
        spark = docs.sparkSession
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        uri = create_empty_dir(spark, folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            start = 0
            for doc_ids, token_ids in _encode_shards(batches, definition, shard_tokens):
                offsets = token_ids.offsets.to_numpy()
                tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
                index = {
                    "doc_ids": doc_ids,
                    "offsets": offsets + np.arange(len(offsets)),
                }
                name = f"tokens_{doc_ids[0]}_{doc_ids[-1]}.arrow"
                write_arrays(f"{uri}/{name}", WaveletMatrix.encode(tokens) | index)
                entry = {
                    "file": name,
                    "start": start,
                    "n_tokens": len(tokens),
                    "task": partition_id,
                }
                yield pa.RecordBatch.from_pylist([entry])
                start += len(tokens)

        sorted_docs = (
            select_document_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        files = store(
            sorted_docs.mapInArrow(
                write_partition, "file string, start long, n_tokens long, task long"
            )
        )
        # The prefix sum only needs one token count per task collected to the driver.
        tasks, sizes = (
            files.groupBy("task").sum("n_tokens").toArrow().sort_by("task").columns
        )
        task_offsets = pa.table(
            {"task": tasks, "earlier": counts_to_offsets(sizes.to_numpy())[:-1]}
        )
        manifest = files.join(
            F.broadcast(spark.createDataFrame(task_offsets)), "task"
        ).select("file", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens")
        store(manifest, Folder(spark, folder).child("manifest"))
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, ids)``, where ``start`` is the token offset in the corpus."""

        def read_shard(shard: Shard) -> list:
            token_ids = pa.ListArray.from_arrays(shard.offsets, shard.tokens.symbols())
            return [shard.doc_ids, shard.start + shard.offsets[:-1], token_ids]

        return self._from_each(
            self.manifest, read_shard, doc_id="long", start="long", ids="array<int>"
        )

    def checksums(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids_crc32)``, checksumming ids as little-endian uint32."""

        def read_shard(shard: Shard) -> list:
            token_ids = shard.tokens.symbols().astype("<u4")
            crcs = [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(shard.offsets.tolist())
            ]
            return [
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                crcs,
            ]

        column_types = dict.fromkeys(
            ["doc_id", "start", "n_tokens", "ids_crc32"], "long"
        )
        return self._from_each(self.manifest, read_shard, **column_types)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, token)`` for ``[start, stop)``, reading only the overlapping shards."""

        def read_shard(shard: Shard) -> list:
            local_positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.tokens.length),
            )
            return [shard.start + local_positions, shard.tokens.access(local_positions)]

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._from_each(
            self.manifest.filter(overlaps), read_shard, position="long", token="int"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``(token, occurrences)`` over the whole corpus, without decoding it."""
        tokens = np.unique(np.array(tokens, np.int32))

        def read_shard(shard: Shard) -> list:
            return [
                tokens,
                np.array([shard.tokens.count(token) for token in tokens], np.int64),
            ]

        counts = self._from_each(
            self.manifest, read_shard, token="int", occurrences="long"
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``(doc_id, offset)`` for each occurrence of a token, relative to its document."""

        def read_shard(shard: Shard) -> list:
            positions = shard.tokens.locate(token)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return [shard.doc_ids[doc_indices], positions - shard.offsets[doc_indices]]

        return self._from_each(self.manifest, read_shard, doc_id="long", offset="long")

    def _from_each(
        self, files: DataFrame, read_shard: Callable[[Shard], list], **column_types: str
    ) -> DataFrame:
        uri = self.folder.uri()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard(f"{uri}/{entry['file']}", entry["start"])
                    yield pa.record_batch(read_shard(shard), list(column_types))

        ship_library(files.sparkSession)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        repartitioned = files.repartition(fixed_partitions(files.sparkSession), "file")
        return repartitioned.mapInArrow(read_files, schema)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text encoder that adds no special tokens.

    If the tokenizer discards whitespace, texts are encoded word by word through a cache.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: list[str]) -> pa.ListArray:
        chunks = []
        for batch in batched(words, WORDS_PER_CALL):
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            chunks.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))
            )
        return pa.concat_arrays(chunks)

    probe = " one two,  three\tfour\n5\x0b6\x0c(seven)\r\n"
    if encode(probe) != [token for word in probe.split() for token in encode(word)]:
        return lambda texts: pa.array(map(encode, texts.to_pylist()), ID_LISTS)
    cache = WordCache(encode_words)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        words = WordSpans(texts)
        return cache.encode(words.strings(), words.offsets)

    return encode_texts


def _encode_shards(
    batches: Iterator[pa.RecordBatch], definition: str, shard_tokens: int
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    doc_ids, token_ids = [], []
    for batch in batches:
        for row_slice in slice_texts(batch["text"], min(CALL_BYTES, 4 * shard_tokens)):
            doc_ids.append(batch["doc_id"][row_slice].to_numpy())
            token_ids.append(text_encoder(definition)(batch["text"][row_slice]))
            if (
                sum(len(chunk) + len(chunk.values) for chunk in token_ids)
                >= shard_tokens
            ):
                yield np.concatenate(doc_ids), pa.concat_arrays(token_ids)
                doc_ids, token_ids = [], []
    if token_ids:
        yield np.concatenate(doc_ids), pa.concat_arrays(token_ids)
