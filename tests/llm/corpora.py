"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "É é\u00a0É \x00 😀",
    "echo " * 90,
    "x" * 70_000,
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], probability: float
) -> list[str]:
    return [
        f"e{rng.randrange(10**6)}" if rng.random() < probability else word
        for word in words
    ]


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a DataFrame from ``texts``, with document IDs from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and one with a dotted name (``a.b``), all set to "mine"."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b")})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
