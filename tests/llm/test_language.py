from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopsignal.llm import language, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table


def test_held_out_accuracy(spark, shop_dir):
    result = queries.document_languages(spark, shop_dir).toArrow()
    table = result.join(read_sample_table(shop_dir), "doc_id").to_pandas()
    held_out = table[table.held_out]
    assert 0.25 < len(held_out) / len(table) < 0.4
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert table.score.between(0, 1).all()


@pytest.mark.parametrize("count", [4, 6, 9, 40])
def test_decoding_corrects_single_bit_error(count):
    codewords = language.make_codewords(count)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    model = language.LanguageModel(
        [""] * count, codewords, np.zeros(0), np.ones(codewords.shape)
    )
    margins = 3.0 * codewords
    margins[:, 2] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS[::-1]])
    unbatched = [
        language.ngram_features(texts[row : row + 1])[0] for row in range(len(texts))
    ]
    assert (language.ngram_features(texts) == np.stack(unbatched)).all()


def test_handles_edge_case_rows_and_ambiguous_text(spark):
    examples = [
        ("aaa abab baba", "ab"),
        ("zzz zyzy yzyz", "zy"),
        ("123", "digits"),
        ("qqq", None),
    ]
    examples += [(None, "none"), examples[0]]
    model = language.train_language_model(
        documents(spark, [(1, t, None, lang) for t, lang in examples])
    )
    assert model.languages == ["ab", "zy"]

    texts = [
        "ABAB baba",
        "zyzy zzz",
        "aaa zzz abab zyzy",
        "12 + 3 😀",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "aaa")])
    result = language.identify_languages(docs, model).collect()
    assert len(result) == len(texts) + 2
    by_id = {row.doc_id: row for row in result}
    assert [by_id[doc_id].lang_pred for doc_id in (0, 1, 3, 4, 5, 6)] == [
        "ab",
        "zy",
        *["und"] * 4,
    ]
    assert [by_id[doc_id].ambiguous for doc_id in (0, 1, 3)] == [False, False, True]
    assert by_id[2].score < min(by_id[0].score, by_id[1].score)


@pytest.mark.parametrize(
    "lessons, expected", [([], "und"), ([(1, "abc", None, "only")], "only")]
)
def test_empty_or_single_language_training_set(spark, lessons, expected):
    model = language.train_language_model(documents(spark, lessons))
    assert (
        language.identify_languages(documents(spark, [(1, "x")]), model).first()[1]
        == expected
    )
    assert language.identify_languages(documents(spark, []), model).collect() == []
