"""Small test corpora and shared reference implementations."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size count bucket packet digest host measures spans copies ids score component "
    "component_id blocks x rate name place id kept n_tokens document guess"
).split()


def prose(seed: int, length: int, vocab_size: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size)}" for _ in range(length))


# Synthetic texts that deliberately cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "no break space \x1c and \x00 nul \x85",
    "é é ß İ ΟΔΟΣ 日本語 😀 ## $5 <b>",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "la la la la la la",
    "x" * 3000,
    "x" * 3001,
    "it's <|endoftext|> </s> over",
    prose(0, 250_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, source[, lang]])``, plus columns to test collisions."""
    schema = "doc_id bigint, text string, source string, lang string, n_chars bigint"
    return add_conflicting_columns(create_df(spark, records, schema)).repartition(2)


def read_sample_table(data_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def query_documents(table: pa.Table, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return rows(pa.table(connection.sql(statement)))


def min_component_ids(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
