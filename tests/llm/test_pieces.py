import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shopsignal.llm import queries
from shopsignal.llm.piece_lattice import Lattice, best_states
from shopsignal.llm.pieces import decode_pieces, encode_pieces
from shopsignal.llm.word_cache import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(queries.PIECE_MODEL)


def encode_in_chunks(lattice: Lattice, text: str, chunk_size: int) -> list[int]:
    chunks = lattice.chunks(lattice.normalise(text), chunk_size)
    states = best_states(list(map(lattice.transfer, chunks)))
    ids = []
    for head, middle, tail in map(lattice.backtrace, chunks, states, states[1:]):
        ids += head + lattice.encode([middle])[0].as_py() + tail
    return ids


def tokenizer_edge_cases() -> list[str]:
    choices = random.Random(0).choices
    noise = [
        "".join(choices(alphabet, k=70))
        for alphabet in ("ab", "a ", "the r\n", "é日😀 =-") * 3
    ]
    return [
        *EDGE_CASE_TEXTS[1:9],
        " " * 37,
        "a" * 41,
        "=" * 50,
        "internationalization" * 3,
        *noise,
    ]


def test_sample_encoding_matches_sentencepiece(spark, shop_dir, model_file):
    table = read_sample_table(shop_dir).sort_by("doc_id")
    result = queries.document_pieces(spark, shop_dir).toArrow().sort_by("doc_id")
    processor = SentencePieceProcessor(model_file=model_file)
    assert result["ids"].to_pylist() == processor.encode(table["text"].to_pylist())
    assert all(result["round_trip"].to_pylist())


def test_chunked_encoding_handles_edge_case_rows(spark, model_file):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, EDGE_CASE_TEXTS[9]),
        (None, EDGE_CASE_TEXTS[9]),
    ]
    encoded = encode_pieces(documents(spark, records), model_file, chunk_chars=1000)
    result = encoded.withColumn("text", decode_pieces("ids", model_file)).collect()
    assert len(result) == len(records) and max(row.n_chunks for row in result) > 1000
    processor = SentencePieceProcessor(model_file=model_file)
    texts = dict(records)
    for row in result:
        assert row.text == (texts[row.doc_id] or "")
        assert row.ids == processor.encode(row.text)
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, model_file):
    id_exprs = ["null", "array(1, 2)", "array(0, null, -5, 99999)", "array(3 + 255)"]
    columns = [
        decode_pieces(F.expr(ids).cast("array<int>"), model_file) for ids in id_exprs
    ]
    assert tuple(spark.range(1).select(columns).first()) == ("", "", "⁇  ⁇  ⁇  ⁇ ", "�")


@pytest.mark.parametrize("size", [1, 3, 17])
def test_chunked_bpe_encoding_matches_sentencepiece(model_file, size):
    lattice = Lattice(Path(model_file).read_bytes())
    processor = SentencePieceProcessor(model_file=model_file)
    for text in tokenizer_edge_cases():
        assert encode_in_chunks(lattice, text, size) == processor.encode(text)


def test_chunked_unigram_encoding_finds_optimal_path(model_file):
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(3, 12)
    lattice = Lattice(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in tokenizer_edge_cases():
        ids = encode_in_chunks(lattice, text, 5)
        assert processor.decode(ids) == text
        best_score = sum(map(processor.get_score, processor.encode(text)))
        assert sum(map(processor.get_score, ids)) == pytest.approx(best_score)
