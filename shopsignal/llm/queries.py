"""Row-level reports that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm import html_extraction, language, mixing, pieces, quality, secrets
from shopsignal.llm.corpus import read_corpus
from shopsignal.llm.embedding_dedup import cluster_embeddings
from shopsignal.llm.jaccard import cluster_by_jaccard
from shopsignal.llm.ngram_model import SCORES, NgramModel
from shopsignal.llm.token_shards import TokenShards
from shopsignal.llm.word_cache import tokenizer_file
from shopsignal.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
SHARD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 1

BASE_RULES = ["too_short", "repeated_words"]

# Source weights cycle through 5, 2 and 1. The total budget is 1.5 times the corpus word count.
STANDARD_MIX = {"weigh": mixing.cyclic_weights(5, 2, 1), "budget": 1.5, "max_copies": 2}


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and pick one to keep per cluster."""
    return cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its host's status, and whether it is kept."""
    return quality.evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(BASE_RULES)).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_blocked",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts_df = html_extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids and whether they round-trip to its text."""
    encoded_df = pieces.encode_pieces(
        read_corpus(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return secrets.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each one's location and checksum."""
    docs = read_corpus(spark, data_dir)
    shard_dir = new_scratch_path(spark, "tokens")
    shards = TokenShards.write(
        docs, shard_dir, tokenizer_file(SHARD_TOKENIZER), SHARD_END_ID
    )
    return shards.checksums()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model_dir = new_scratch_path(spark, "ngrams")
    scores_dir = new_scratch_path(spark, "scores")
    model = NgramModel.train(docs.filter(~held_out), model_dir, scores_to=scores_dir)
    train_scores_df = spark.read.schema(SCORES).parquet(scores_dir).drop("wave")
    return train_scores_df.union(model.score(docs.filter(held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.plan_mix(read_corpus(spark, data_dir), **STANDARD_MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return cluster_by_jaccard(read_corpus(spark, data_dir), width=4, threshold=0.85)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
