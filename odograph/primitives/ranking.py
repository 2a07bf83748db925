"""Top-N selection and deduplication per key, without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number, spark_partition_id, when

from odograph.primitives.joins import lookup


def _place(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    sort_cols = [asc_nulls_last(col) if isinstance(col, str) else col for col in order]
    return row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    Columns given by name in ``order`` sort ascending with nulls last. Spark applies the limit both
    before and after the shuffle, so each input partition emits at most ``limit`` rows per key.
    """
    return rows.withColumn(rank_col, _place(keys, order)).filter(
        F.col(rank_col) <= limit
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. Null keys compare equal."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def filter_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    duplicate_keys = (
        rows.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    return lookup(rows, duplicate_keys, keys, "left_semi")


def all_but_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return exactly the rows that `first_per_key` drops, including exact duplicates.

    Rows are ranked in two stages: within each input partition, then globally among only the
    first row per key from each partition. A hot key's other duplicates stay distributed.
    """
    candidates = filter_duplicate_keys(
        rows.withColumn("_heat", spark_partition_id()), keys
    )
    is_duplicate = _place([*keys, "_heat"], order) > 1
    return (
        candidates.withColumn("_heat", when(is_duplicate, F.col("_heat")))
        .withColumn("_lost", F.col("_heat").isNotNull() | is_duplicate)
        .filter("_lost")
        .drop("_heat", "_lost")
    )
