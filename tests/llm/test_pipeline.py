from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shopsignal.llm.queries import PIECE_MODEL
from shopsignal.llm.runtime import store
from shopsignal.llm.word_cache import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

# Fake credential, used only for testing.
FAKE_SECRET = " password=made.up.value"


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 100) for doc_id in range(1, 42)}
    records = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in clean_texts.items()]
    records += [(50, "too short", "a"), (51, clean_texts[1] + " more", "b")]
    records += [(52, prose(52, 99) + FAKE_SECRET, "a")]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    decode = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL)).decode
    expected = clean_texts | {52: prose(52, 99) + " password=[SECRET]"}
    assert {row.doc_id: decode(row.ids) for row in result} == expected
    assert Counter(row.source for row in result) == {"a": 42, "b": 21}


def test_each_stage_handles_edge_case_rows(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, prose(1, 60))]
    docs, counts = documents(spark, records), {}
    for name, stage in corpus_pipeline.STAGES:
        result = store(stage(spark, docs, ""))
        counts[name] = result.count()
        assert result.columns == corpus_pipeline.COLUMNS or name == "sentencepiece"
    assert counts["quality_rules"] == 2
    assert counts["near_duplicates"] == len(EDGE_CASE_TEXTS)
    assert counts["secret_scan"] == counts["sentencepiece"] == len(records)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
