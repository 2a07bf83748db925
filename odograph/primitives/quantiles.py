"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnan,
    isnotnull,
    struct,
    try_divide,
    when,
)

from odograph.primitives.joins import lookup
from odograph.primitives.ordering import Ordering, running_sum
from odograph.scratch import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per key with the values at the given ranks, in ascending order.

    Each of ``rank_fns`` maps the group size to a one-based rank; fractional ranks round up. Equal
    values are counted before the shuffle and the counts are accumulated in slices, so unlike
    with the built-in ``percentile``, no task holds an entire group.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    cumulative = Ordering(tuple(keys), (value_col,)).running(
        counts, _reached=running_sum("_count")
    )
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    rank_aggs = [
        F.min(when(col("_reached") >= rank_fn(col("_size")), col(value_col))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    with_sizes = (
        lookup(cumulative, group_sizes, keys)
        if keys
        else cumulative.withColumn("_size", group_sizes.scalar())
    )
    return with_sizes.groupBy(*keys).agg(*rank_aggs)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank with gaps after ties. NaN ranks first; null values get a null rank."""
    counts = df.filter(isnotnull(value_col)).groupBy(value_col).count()
    with_sort_key = counts.withColumn(
        "_down", struct(~isnan(value_col), -col(value_col))
    )
    cumulative = Ordering((), ("_down",)).running(
        with_sort_key, _reached=running_sum("count")
    )
    return lookup(
        df,
        cumulative.select(value_col, expr("_reached - count + 1").alias(output_col)),
        [value_col],
    )


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key, averaging the two middle values of even-sized groups."""
    middle_values = values_at_ranks(
        df,
        keys,
        value_col,
        _lower=lambda size: size / 2,
        _upper=lambda size: (size + 1) / 2,
    )
    return middle_values.select(
        *keys, ((col("_lower") + col("_upper")) / 2).alias(output_col)
    )


def robust_scores(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's median (``typical_value``) and the row's robust z-score (``score``).

    The score is null when the group's median absolute deviation (MAD) is 0.
    """
    df = materialize(df, "observations")
    group_medians = materialize(
        medians(df, keys, value_col, "typical_value"), "medians"
    )
    deviation = col(value_col) - col("typical_value")
    with_median = lookup(df, group_medians, keys)
    group_mads = medians(
        with_median.withColumn("_off", F.abs(deviation)), keys, "_off", "_spread"
    )
    score = try_divide(deviation, col("_spread") * MAD_TO_SIGMA)
    return (
        lookup(with_median, group_mads, keys).withColumn("score", score).drop("_spread")
    )
