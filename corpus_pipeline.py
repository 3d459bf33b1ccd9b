"""Convert raw documents to training token ids: filter, deduplicate, mask, mix and encode.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.corpus import read_corpus
from shopsignal.llm.jaccard import drop_near_duplicates
from shopsignal.llm.mixing import mix_documents
from shopsignal.llm.pieces import encode_pieces
from shopsignal.llm.quality import filter_quality_documents
from shopsignal.llm.queries import PIECE_MODEL, STANDARD_MIX
from shopsignal.llm.runtime import store
from shopsignal.llm.secrets import mask_secrets
from shopsignal.llm.word_cache import tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty text) or have a blocked host."""
    return filter_quality_documents(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Drop rows with a null id."""
    return drop_near_duplicates(docs.select(*COLUMNS), width=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text and recompute ``n_chars``. No rows are dropped."""
    return mask_secrets(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times. Documents without words are dropped."""
    return mix_documents(docs.select(*COLUMNS), **STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as one row of SentencePiece ids. Null or empty text yields no ids."""
    encoded = encode_pieces(
        docs, tokenizer_file(PIECE_MODEL), carry=["doc_id", "lang", "source"]
    )
    return encoded.drop("n_chunks").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
