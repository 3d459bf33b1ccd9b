"""Corpus loading, plus the id and text cleaning shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.runtime import store
from shopsignal.operators.graphs import connected_components
from shopsignal.operators.joins import skew_join
from shopsignal.sources.catalog import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    The duplicate check reads only the id column; unique rows are not shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(key)
        .agg((F.count("*") > 1).alias("again"))
        .filter("again")
        .select(key)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = store(duplicate_ids)
    deduplicated = (
        df.join(duplicate_ids, key, "left_semi")
        .select(F.struct("*").alias("row"))
        .groupBy(F.col("row")[key])
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return df.join(duplicate_ids, key, "left_anti").unionByName(deduplicated)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with no nulls and one row per id."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the ``(src, dst)`` edges.

    Each connected component is labelled with its smallest node id.
    """
    components = store(connected_components(edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    labelled = skew_join(components, min_nodes, ["component"]).select(
        "node", F.col("least").alias("component")
    )
    return store(labelled)
