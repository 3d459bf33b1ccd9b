"""SentencePiece encoding and decoding, with a max-plus parallel scan for large documents.

Large documents are split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer
matrix between the pieces that could span its two boundaries. A document's matrices are combined
associatively to resolve the piece at every boundary, and each chunk is then backtraced
independently. Small documents form a single chunk with known boundary states and need no shuffle.

Token ids match the ``sentencepiece`` library, except that unigram models may break ties
differently, and models without byte fallback emit one unknown id per unknown character.

Null text is treated as empty and yields no tokens. Every input row produces an output row,
including duplicates and rows with a null id. Other columns are not read, and empty input produces
empty output.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.piece_lattice import Chunk, Lattice, best_states, lattice_of
from shopsignal.llm.runtime import make_arrow_udf, apply_text_udf, store
from shopsignal.llm.text import (
    SLICE_BYTES,
    counts_to_offsets,
    slice_texts,
    slice_by_offsets,
    strings,
    utf8_buffers,
)
from shopsignal.llm.word_cache import CALL_BYTES, ID_LISTS

CHUNKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "begin": pa.int32(), "stop": pa.int32()})
)


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    carry: Sequence[Column | str] = ("doc_id",),
    chunk_chars: int = 1 << 15,
) -> DataFrame:
    """Tokenise each row, returning the ``carry`` columns, ``ids``, ``n_chunks`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the input text.
    """
    model = Path(model_file).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], CALL_BYTES // 2):
                lattice = lattice_of(model)
                texts = batch["text"][row_slice]
                ids = lattice.encode(list(map(lattice.normalise, texts.to_pylist())))
                is_lossless = pc.equal(_decode(lattice, ids), texts.cast(pa.binary()))
                columns = [
                    batch["row"][row_slice],
                    ids,
                    np.ones(len(ids), np.int64),
                    is_lossless,
                ]
                yield pa.record_batch(columns, ["row", "ids", "n_chunks", "round_trip"])

    input_df = docs.select(F.struct(*carry).alias("row"), sanitize_text().alias("text"))
    is_large = F.octet_length("text") > chunk_chars
    passthrough_ddl = input_df.select("row").schema.toDDL()
    schema = f"{passthrough_ddl}, ids array<int>, n_chunks long, round_trip boolean"
    small_df = input_df.filter(~is_large).mapInArrow(encode_batches, schema)
    large_df = _scan(input_df.filter(is_large), model, chunk_chars)
    is_lossless = F.xxhash64(decode_pieces("ids", model_file)) == F.col("digest")
    encoded_df = small_df.union(large_df.select("row", "ids", "n_chunks", is_lossless))
    return encoded_df.select("row.*", "ids", "n_chunks", "round_trip")


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode token ids to the original text as normalised by the model.

    A null array decodes to an empty string. Null and out-of-range ids decode as the unknown token.
    """
    model = Path(model_file).read_bytes()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = slice_by_offsets(_offsets(id_lists), SLICE_BYTES)
        return pa.concat_arrays(
            [_decode(lattice_of(model), id_lists[s]) for s in row_slices]
        )

    return F.make_valid_utf8(make_arrow_udf(decode_batch, "binary")(ids).cast("string"))


def _scan(df: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    def split_texts(texts: pa.Array) -> pa.Array:
        lattice = lattice_of(model)
        normalised = map(lattice.normalise, texts.to_pylist())
        return pa.array(
            [lattice.chunks(text, chunk_chars) for text in normalised], CHUNKS_TYPE
        )

    def build_matrices(chunks: pa.Array) -> pa.Array:
        cached_transfer = cache(lattice_of(model).transfer)
        matrices = [
            cached_transfer(Chunk(**chunk.as_py())).tolist() for chunk in chunks
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def resolve_states(doc_matrices: pa.Array) -> pa.Array:
        states = [
            best_states(list(map(np.array, matrices.as_py())))
            for matrices in doc_matrices
        ]
        return pa.array(
            [list(zip(path, path[1:])) for path in states], pa.list_(ID_LISTS)
        )

    def backtrace_chunks(chunks: pa.Array, boundary_states: pa.Array) -> pa.Array:
        lattice, id_lists = lattice_of(model), []
        cached_backtrace = cache(lattice.backtrace)
        for row_slice in slice_by_offsets(
            utf8_buffers(chunks.field("text"))[1], CALL_BYTES // 2
        ):
            inputs = zip(
                chunks[row_slice].to_pylist(), boundary_states[row_slice].to_pylist()
            )
            paths = [
                cached_backtrace(Chunk(**chunk), *states) for chunk, states in inputs
            ]
            middle_ids = lattice.encode([middle for _, middle, _ in paths])
            id_lists += [
                np.concatenate([np.int32(head), middle.values, np.int32(tail)])
                for (head, _, tail), middle in zip(paths, middle_ids)
            ]
        return pa.array(id_lists, ID_LISTS)

    chunks_col = apply_text_udf(
        split_texts, F.col("text"), "array<struct<text: string, begin: int, stop: int>>"
    )
    # Materialise the chunks so that generated document ids stay stable across task retries.
    chunks_df = store(
        df.withColumns(
            {"document": F.monotonically_increasing_id(), "cuts": chunks_col}
        )
        .withColumn("digest", F.xxhash64("text"))
        .select(
            "row", "document", "digest", F.posexplode("cuts").alias("place", "chunk")
        )
    ).repartition("document", "place")
    boundary_states_df = (
        chunks_df.withColumn(
            "matrix", make_arrow_udf(build_matrices, "array<array<double>>")("chunk")
        )
        .groupBy("document")
        .agg(_collect_in_chunk_order("matrix").alias("matrices"))
        .withColumn(
            "ends", make_arrow_udf(resolve_states, "array<array<int>>")("matrices")
        )
        .select("document", F.posexplode("ends").alias("place", "ends"))
    )
    return (
        chunks_df.join(boundary_states_df, ["document", "place"])
        .withColumn(
            "ids", make_arrow_udf(backtrace_chunks, "array<int>")("chunk", "ends")
        )
        .groupBy("document")
        .agg(
            F.first("row").alias("row"),
            F.first("digest").alias("digest"),
            F.flatten(_collect_in_chunk_order("ids")).alias("ids"),
            F.count("*").alias("n_chunks"),
        )
        .drop("document")
    )


def _decode(lattice: Lattice, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(lattice.surfaces)), ids, lattice.unknown_id)
    data, offsets = utf8_buffers(lattice.surfaces.take(ids))
    texts = strings(data, offsets[_offsets(id_lists)]).cast(pa.binary())
    if not lattice.has_dummy_prefix:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _collect_in_chunk_order(col_name: str) -> Column:
    """Collect a document's values in chunk order. The result is about the size of its input row."""
    return F.sort_array(F.collect_list(F.struct("place", col_name)))[col_name]


def _offsets(lists: pa.Array) -> np.ndarray:
    return counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
