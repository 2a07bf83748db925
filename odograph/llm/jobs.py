"""Predefined corpus jobs. Each takes (spark, data_dir) and returns row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from odograph.llm.decontamination import find_contamination
from odograph.llm.frames import read_table
from odograph.llm.lines import remove_repeated_lines
from odograph.llm.near_duplicates import group_near_duplicates
from odograph.llm.nearest_neighbours import find_nearest_neighbours
from odograph.llm.odd_sketches import Similarity
from odograph.llm.packing import plan_packing
from odograph.llm.substrings import remove_repeated_substrings
from odograph.llm.tokenizing import tokenize_and_chunk, get_tokenizer_path
from odograph.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from odograph.scratch import materialize

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that fit the context window."""
    return tokenize_and_chunk(
        docs, get_tokenizer_path(VOCABULARY_FILE), CONTEXT_LENGTH, EOS_TOKEN_ID
    )


def describe_chunks(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each chunk's position in its document, a token id checksum and ``extra_columns``."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *extra_columns
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), 20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate passages of 35+ words removed per document, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "repeats"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with at least 80% word bigram similarity."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, Similarity(shingle_words=2, min_percent=80))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return each chunk's position."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    chunk_metadata = materialize(describe_chunks(chunks), "described-pieces")
    plan = plan_packing(chunk_metadata, CONTEXT_LENGTH)
    if not plan.cuts:
        return plan.place(chunk_metadata)
    # Split chunks need new checksums, so token ids are carried through packing only in this case.
    return describe_chunks(
        plan.place(materialize(chunks, "pieces")), "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-word benchmark match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long or frequent lines and runs of lines, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_lines=3
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")
