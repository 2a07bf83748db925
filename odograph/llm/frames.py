"""Shared DataFrame helpers for deduplicating ids, adding columns and sampling training data."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType

from odograph.llm.words import slice_by_bytes
from odograph.primitives.joins import disable_broadcast
from odograph.primitives.ranking import first_per_key


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators that need unique ids to compare rows.

    Rows with a null key are dropped. Among duplicates, the row with the smallest ``order_by``
    value is kept, with nulls last. If the keys are already unique, only the keys are shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    struct_df = keyed_df.select(key, order_by, struct("*").alias("row"))
    return first_per_key(
        struct_df, [key], [order_by, col("row").cast("string")]
    ).select("row.*")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``doc_id``, replacing columns with the same names.

    Results are never broadcast: they grow with the corpus, and their arrays are many times larger
    in memory than the on-disk size that Spark uses as its estimate.
    """
    result_columns = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_columns).join(disable_broadcast(results), "doc_id", "left")


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema_ddl: str,
    *input_columns: Column | str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns returned by ``func``, replacing any with the same names.

    ``func`` receives ``input_columns`` as Arrow arrays, in batches of about one megabyte of the
    first column.
    """
    schema = StructType.fromDDL(schema_ddl)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[batch] for column in columns))
            for batch in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(results)

    result_struct = arrow_udf(apply_in_batches, schema)(*input_columns)
    passthrough_columns = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*schema.names).columns
    ]
    # The generator blocks predicate pushdown, which would make Spark evaluate ``func`` twice.
    return df.select(*passthrough_columns, inline(array(result_struct)))


def bounded_sample(
    df: DataFrame, max_rows: int, size: Column | None = None, max_size: int = 0
) -> DataFrame:
    """Return a deterministic training sample, with each row's sampling hash in ``lot``.

    The sample has at most ``max_rows`` distinct rows, whose total ``size`` is at most ``max_size``.
    """
    hashed_df = df.withColumn("lot", xxhash64(*df.columns))
    sizes_df = hashed_df.select("lot", (lit(0) if size is None else size).alias("size"))
    candidates = (
        sizes_df.filter(col("size") <= max_size)
        .distinct()
        .sort("lot")
        .limit(max_rows)
        .collect()
    )
    cumulative_sizes = accumulate(row.size for row in candidates)
    selected_hashes = [
        row.lot for row, total in zip(candidates, cumulative_sizes) if total <= max_size
    ]
    if not selected_hashes:
        return hashed_df.limit(0)
    return hashed_df.filter(col("lot") <= selected_hashes[-1]).distinct()
