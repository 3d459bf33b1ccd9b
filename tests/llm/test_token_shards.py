import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopsignal.llm import queries, word_cache
from shopsignal.llm.token_shards import TokenShards, text_encoder
from shopsignal.llm.wavelet import PAGE_BITS, WaveletMatrix
from shopsignal.llm.word_cache import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table
from tests.support import assert_same_rows


def reference_token_ids(
    texts: list[str | None], name: str = queries.SHARD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_stored_sample_ids_match_reference_tokenizer(spark, shop_dir):
    table = read_sample_table(shop_dir).sort_by("doc_id")
    ids = [
        np.array([*tokens, 1], "<u4")
        for tokens in reference_token_ids(table["text"].to_pylist())
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        table["doc_id"].to_pylist(), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(queries.stored_token_ids(spark, shop_dir), expected)


def test_shards_read_count_and_locate_tokens_in_edge_case_rows(spark, tmp_path):
    records = [(3 * i - 10, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, [*records[::-1], records[3], (None, "no id")])
    tokenizer = tokenizer_file(queries.SHARD_TOKENIZER)
    shards = TokenShards.write(
        docs, str(tmp_path), tokenizer, end_id=7, shard_tokens=20
    )
    assert shards.manifest.count() > 3

    ids = [[*tokens, 7] for tokens in reference_token_ids(EDGE_CASE_TEXTS)]
    doc_ids = [doc_id for doc_id, _ in records]
    stream = sum(ids, [])
    stored = [tuple(row) for row in shards.documents().orderBy("doc_id").collect()]
    assert stored == list(zip(doc_ids, accumulate(map(len, ids), initial=0), ids))
    assert_same_rows(shards.tokens_between(2, 90), list(enumerate(stream))[2:90])
    token = ids[8][0]
    assert_same_rows(
        shards.count([7, token, 0]), [(t, stream.count(t)) for t in (7, token, 0)]
    )
    positions = [
        (n, pos)
        for n, tokens in zip(doc_ids, ids)
        for pos, t in enumerate(tokens)
        if t == token
    ]
    assert_same_rows(shards.occurrences(token), positions)
    with pytest.raises(FileExistsError):
        TokenShards.write(docs, str(tmp_path), tokenizer, end_id=7)


def test_empty_input_returns_no_checksums(spark, tmp_path):
    tokenizer = tokenizer_file(queries.SHARD_TOKENIZER)
    shards = TokenShards.write(documents(spark, []), str(tmp_path), tokenizer, end_id=1)
    assert shards.checksums().collect() == []


@pytest.mark.parametrize("name", [queries.SHARD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_reference_with_full_cache_and_preserved_whitespace(
    monkeypatch, name
):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 400)
    texts = EDGE_CASE_TEXTS[1:-1]
    encode = text_encoder(Path(tokenizer_file(name)).read_text("utf-8"))
    for _ in range(2):
        assert encode(pa.array(texts)).to_pylist() == reference_token_ids(texts, name)


@pytest.mark.parametrize(
    "length, top", [(1, 1), (90, 2), (PAGE_BITS, 256), (150_001, 70_000)]
)
def test_wavelet_matrix_matches_uncompressed_sequence(length, top):
    rng = np.random.default_rng(length)
    symbols = rng.zipf(1.3, length) % top
    arrays = WaveletMatrix.encode(symbols)
    assert sum(array.nbytes for array in arrays.values()) < 1.5 * length + 200
    matrix = WaveletMatrix(arrays)
    indices = rng.integers(length, size=50)
    assert (matrix.symbols() == symbols).all()
    assert (
        matrix.access(np.append(indices, length - 1)) == symbols[[*indices, -1]]
    ).all()
    for symbol in (*symbols[indices[:4]], top):
        assert (
            matrix.locate(symbol).tolist() == np.flatnonzero(symbols == symbol).tolist()
        )
        assert (
            matrix.count(symbol, length // 3)
            == (symbols[length // 3 :] == symbol).sum()
        )
