"""As-of and range joins between timestamps and periods, with cost proportional to output size.

Periods are half-open intervals, ``[start, end)``, unless a function says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    struct,
    xxhash64,
)

from odograph.functions.columns import total
from odograph.functions.times import to_whole_secs
from odograph.primitives.joins import lookup, disable_broadcast, union_by_name
from odograph.primitives.ordering import Ordering, running_max
from odograph.scratch import materialize

BLOCK_KEYS = ["_scale", "_block"]


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    since_col: str,
) -> DataFrame:
    """Join each row to the latest timeline entry for its key at or before ``time_col``.

    The timeline must have one entry per key and ``since_col``; its other columns are added to the
    result. A null ``since_col`` sorts before all timestamps. Rows and entries are unioned and
    scanned with a sliced window, which avoids comparing each row with many entries.
    """
    payload_cols = [
        name for name in timeline.columns if name not in keys and name != since_col
    ]
    entries = timeline.select(
        *keys,
        col(since_col).alias(time_col),
        struct(since_col, *payload_cols).alias("_entry"),
    )
    combined = materialize(union_by_name([df, entries]), "as-of").withColumns(
        {
            "_dated": col(time_col).isNotNull(),
            "_is_row": isnull("_entry"),
            "_spread": xxhash64(*df.columns),
        }
    )
    ordering = Ordering(tuple(keys), ("_dated", time_col, "_is_row", "_spread"))
    return (
        ordering.running(combined, _latest=running_max("_entry"))
        .filter("_is_row")
        .select(*df.columns, *(f"_latest.{name}" for name in payload_cols))
    )


def explode_time_blocks(periods: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each period into one row per time block it overlaps, treating its end as inclusive.

    The block size is chosen per period: a power of four seconds no greater than its duration.
    A period therefore produces at most five rows, regardless of its duration.
    """
    duration_secs = greatest(col("_last") - col("_first"), lit(1))
    blocks_expr = "sequence(shiftright(_first, _scale), shiftright(_last, _scale))"
    return (
        periods.withColumns(
            {"_first": to_whole_secs(start_col), "_last": to_whole_secs(end_col)}
        )
        .withColumn("_scale", (floor(log2(duration_secs) / 2) * 2).cast("int"))
        .withColumn("_block", explode(expr(blocks_expr)))
        .drop("_first", "_last")
    )


def join_candidate_periods(
    df: DataFrame, blocks: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row, once, to every period with a time block that contains its timestamp.

    ``blocks`` is the output of `explode_time_blocks`. The candidates are a superset of the periods
    that contain the timestamp, so the caller must apply the exact predicate. Each row probes one
    block per scale used by its key, at most twenty.
    """
    scales = blocks.select(*keys, "_scale").distinct()
    probes = (
        lookup(df, scales, keys, "inner")
        .withColumn("_secs", to_whole_secs(time_col))
        .withColumn("_block", expr("shiftright(_secs, _scale)"))
    )
    return lookup(
        probes, disable_broadcast(blocks), [*keys, *BLOCK_KEYS], "inner"
    ).drop("_secs", *BLOCK_KEYS)


def coverage_timeline(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    priority: Column,
) -> DataFrame:
    """Flatten overlapping periods into a timeline for `as_of_join`.

    Returns one row per key and timestamp (``since``) at which a period starts or ends. From that
    point, ``cover_count`` periods are active and ``best_cover`` is their minimum ``priority``.

    The segments between those timestamps are the leaves of a segment tree. Each period is
    assigned to the few nodes that exactly cover it, and each segment joins only to its ancestors.
    This is O(n log n) even if all periods overlap, whereas exploding each period into its
    segments would be quadratic.
    """
    endpoints = periods.select(
        *keys, explode(array(start_col, end_col)).alias("since")
    ).distinct()
    segments = materialize(
        Ordering(tuple(keys), ("since",)).numbered(endpoints, "_leaf"), "stretches"
    )
    leaf_ranges = periods.select(
        *keys, start_col, end_col, priority.alias("_preference")
    )
    for time_col, leaf_col in ((start_col, "_from"), (end_col, "_to")):
        leaf_indices = segments.withColumnsRenamed(
            {"since": time_col, "_leaf": leaf_col}
        )
        leaf_ranges = lookup(leaf_ranges, leaf_indices, [*keys, time_col], "inner")
    nodes = (
        _segment_tree_nodes(leaf_ranges.filter("_from < _to"))
        .groupBy(*keys, "_level", "_node")
        .agg(count("*").alias("_covers"), F.min("_preference").alias("_best"))
    )
    nodes = materialize(nodes, "tree-nodes")
    levels = nodes.select(*keys, "_level").distinct()
    ancestors = lookup(segments, levels, keys).withColumn(
        "_node", expr("shiftright(_leaf, _level)")
    )
    return (
        lookup(ancestors, nodes, [*keys, "_level", "_node"])
        .groupBy(*keys, "since")
        .agg(total("_covers").alias("cover_count"), F.min("_best").alias("best_cover"))
    )


def _segment_tree_nodes(leaf_ranges: DataFrame) -> DataFrame:
    """Explode each leaf range ``[_from, _to)`` into the maximal tree nodes it fully contains."""

    def is_within_range(node: str, level: str) -> Column:
        first_leaf = f"shiftleft({node}, {level})"
        next_leaf = f"shiftleft({node} + 1, {level})"
        return expr(f"{first_leaf} >= _from AND {next_leaf} <= _to")

    levels_expr = "sequence(0, length(bin(_to - _from)) - 1)"
    boundary_nodes_expr = (
        "array(shiftright(_from - 1, _level) + 1, shiftright(_to, _level) - 1)"
    )
    return (
        leaf_ranges.withColumn("_level", explode(expr(levels_expr)))
        .withColumn("_node", explode(array_distinct(expr(boundary_nodes_expr))))
        .filter(
            is_within_range("_node", "_level")
            & ~is_within_range("shiftright(_node, 1)", "_level + 1")
        )
    )
