"""Data profiling with exact per-column statistics."""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from odograph.functions.columns import total, zero_if_null
from odograph.primitives.joins import union_by_name
from odograph.schemas import TEXT

_COLUMN_METADATA = ("table_name", "column_name", "column_no", "is_text", "column_id")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, including for empty tables.

    Reports ``column_no``, ``row_count``, ``null_count`` and an exact ``distinct_count``, plus
    ``empty_count``, ``padded_count`` and ``max_length`` for string columns. Columns of the same
    type are unpivoted into one aggregation, so each is read once and compared in its native type.
    """
    metadata = []
    unpivoted_by_type = defaultdict(list)
    for name, table in tables.items():
        structs_by_type = defaultdict(list)
        for column_no, field in enumerate(table.schema, start=1):
            column_id = len(metadata)
            metadata.append(
                (name, field.name, column_no, field.dataType == TEXT, column_id)
            )
            structs_by_type[field.dataType].append(
                struct(lit(column_id), col(field.name).alias("v"))
            )
        for dtype, structs in structs_by_type.items():
            unpivoted_by_type[dtype].append(table.select(inline(array(*structs))))
    stats_df = union_by_name(
        _compute_column_stats(union_by_name(dfs), dtype == TEXT)
        for dtype, dfs in unpivoted_by_type.items()
    )
    text_counts = [
        when(col("is_text"), coalesce(name, lit(0))).alias(name)
        for name in ("empty_count", "padded_count")
    ]
    metadata_df = stats_df.sparkSession.createDataFrame(
        pa.table(dict(zip(_COLUMN_METADATA, zip(*metadata))))
    )
    return metadata_df.join(stats_df, "column_id", "left").select(
        "table_name",
        "column_name",
        col("column_no").cast("int"),
        *zero_if_null("row_count", "null_count", "distinct_count"),
        *text_counts,
        "max_length",
    )


def _compute_column_stats(unpivoted_df: DataFrame, is_text: bool) -> DataFrame:
    text = col("value") if is_text else lit(None).cast(TEXT)
    return (
        unpivoted_df.toDF("column_id", "value")
        .groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            total("count").alias("row_count"),
            total("count", isnull("value")).alias("null_count"),
            count("value").alias("distinct_count"),
            total("count", text == "").alias("empty_count"),
            total("count", text.startswith(" ") | text.endswith(" ")).alias(
                "padded_count"
            ),
            F.max(length(text)).cast("long").alias("max_length"),
        )
    )
