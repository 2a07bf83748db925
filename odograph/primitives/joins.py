"""Join and union helpers that handle skewed and null keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

_BLOOM_FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on the shared ``keys``, using null-safe equality.

    No join hint is applied: Spark broadcasts ``table`` if its measured size allows and shuffles
    otherwise. Null-safe keys give that shuffle a partitioning that no adjacent aggregation
    shares, so adaptive query execution remains free to split skewed partitions.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def apply_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame, passing: bool = True
) -> DataFrame:
    """Keep rows whose 64-bit ``key_hash`` may be in the single-column DataFrame ``hashes``.

    With ``passing=False``, return the complement instead. False positives are possible but false
    negatives are not, and rows with equal keys always get the same result. The Bloom filter has
    a bounded size, so it is broadcast and ``rows`` is never shuffled.
    """

    def word_index(value: Column) -> Column:
        return pmod(value, lit(_BLOOM_FILTER_WORDS))

    def bit_mask(value: Column) -> Column:
        offsets = (
            shiftright(value, shift).bitwiseAND(63).cast("int") for shift in (32, 38)
        )
        first, second = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return first.bitwiseOR(second)

    hashes = hashes.toDF("_hash")
    hash_col = col("_hash")
    bloom_filter = hashes.groupBy(word_index(hash_col).alias("_word")).agg(
        bit_or(bit_mask(hash_col)).alias("_bits")
    )
    all_bits_set = col("_bits").bitwiseAND(bit_mask(key_hash)) == bit_mask(key_hash)
    how = "left_semi" if passing else "left_anti"
    return rows.join(
        broadcast(bloom_filter),
        [word_index(key_hash) == col("_word"), all_bits_set],
        how,
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark sizes an exploded table from its pre-explode rows."""
    return table.hint("merge")


def distinct_keys(table: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys`` in ``table``, excluding any with a null."""
    return table.select(*keys).dropna().distinct()


def flag_listed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` marking rows whose keys exist in ``table``. Null keys never match."""
    existing_keys = distinct_keys(table, *keys).withColumn(flag, lit(True))
    return lookup(rows, existing_keys, keys).withColumn(flag, col(flag).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
