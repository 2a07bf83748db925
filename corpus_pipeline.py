"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir). All but the last return the retained documents with their
original columns. Null and empty texts pass every filter and are packed as a single EOS token.
From the second stage on, rows with a null id are dropped and the rest are deduplicated by id; see
`odograph.llm.frames.deduplicate_by_key`. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from odograph.llm import jobs
from odograph.llm.decontamination import find_contamination
from odograph.llm.frames import read_table
from odograph.llm.lines import remove_repeated_lines
from odograph.llm.near_duplicates import group_near_duplicates
from odograph.llm.odd_sketches import Similarity
from odograph.llm.packing import place_chunks
from odograph.llm.toxicity import score_toxicity
from odograph.scratch import materialize_with_cleanup


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except id and text in a struct so operators cannot overwrite them."""
    extra_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    extra_struct = struct(
        lit(True).alias("_sealed"), *(docs[f"`{name}`"] for name in extra_columns)
    )
    return docs.select("doc_id", "text", extra_struct.alias("others"))


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("doc_id", "text", "others.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    scored_df = score_toxicity(
        _pack_extra_columns(docs), jobs.train_toxicity_model(docs, data_dir)
    )
    return _unpack_extra_columns(scored_df.filter("predicted = 0"), docs)


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long or frequent lines and line runs, dropping documents that become blank."""
    deduped_df = remove_repeated_lines(_pack_extra_columns(docs), min_lines=3)
    retained_df = _unpack_extra_columns(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S")), docs
    )
    if "n_chars" not in docs.columns:
        return retained_df
    return retained_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    clusters_df = group_near_duplicates(
        _pack_extra_columns(docs), Similarity(shingle_words=5, min_percent=80)
    )
    return _unpack_extra_columns(clusters_df.filter("kept"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the ``benchmark`` table."""
    flagged_df = find_contamination(
        _pack_extra_columns(docs), read_table(spark, data_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged_df.filter("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's token ids, sequence id and offset. See `assemble_sequences`."""
    placed_chunks = place_chunks(jobs.build_training_chunks(docs), jobs.CONTEXT_LENGTH)
    return jobs.describe_chunks(placed_chunks, "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, data_dir)
        )
    return docs
