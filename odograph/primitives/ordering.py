"""Exact, skew-tolerant window functions: lag, lead, running aggregates and row numbers.

A standard window sorts all rows of a key in one task. This module uses a bounded sample to find
hot keys and picks some of their rows as cut points. These range-partition each hot key into
consecutive slices, and windows are evaluated per slice. Two things keep the result exact:

* Each boundary row is replicated to both adjacent slices, so lag and lead work across slices.
* Running aggregates are seeded with the combined value of the key's preceding slices.

Sampling affects only the partitioning, never the result. Cut points follow the data distribution,
so a one-second spike is spread as evenly as a busy month. A key that is small enough for one
task gets no cut points and remains a single slice.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from odograph.functions.columns import ColumnOrName, to_column, sort_key
from odograph.primitives.joins import lookup
from odograph.session import shuffle_partitions

# Whether the row's key is split, its zero-based slice index, and whether it is a cut point.
IS_SPLIT = "_is_split"
SLICE = "_slice"
ENDS_SLICE = "_ends_slice"
SLICE_COLUMNS = (IS_SPLIT, SLICE, ENDS_SLICE)

# Minimum average number of rows per slice when a key is split.
MIN_SLICE_ROWS_SETTING = "spark.odograph.minSliceRows"
_MIN_SLICE_ROWS = 50_000
# Lowers the sampling rate on large clusters, so one pass covers five million rows per partition.
_MIN_SLICE_ROWS_PER_PARTITION = 320
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 8
_MAX_SAMPLES = 500_000


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value`` and the function that merges two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum, including the current row. ``value`` must not be null."""
    return RunningAggregate(
        to_column(value), F.sum, lambda acc, x: coalesce(acc + x, x)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum of ``value``, including the current row and ignoring nulls."""
    return RunningAggregate(to_column(value), F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum of ``value``, including the current row and ignoring nulls."""
    return RunningAggregate(to_column(value), F.max, greatest)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls last.

    The input is evaluated more than once, so materialize it first if it is expensive or contains
    floating-point sums, whose rounding can differ between evaluations.

    Attributes:
        keys: The partition columns. If empty, all rows are ordered globally.
        order: The sort columns. For lag and lead, they must be unique within each key.
        sample_by: The columns hashed for sampling, by default ``keys`` and ``order``. Using the
            key of an upstream deduplication lets Spark push the sample filter down to the scan.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    sample_by: tuple[str, ...] = ()

    def slices_of(self, df: DataFrame, outline: DataFrame | None = None) -> "Slices":
        """Eagerly sample ``df`` and pick cut points for hot keys, at most eight per partition.

        If given, ``outline`` is sampled instead. It must contain the same rows with only this
        ordering's columns, and is useful when that projection is cheaper to compute.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        default_min_rows = max(
            _MIN_SLICE_ROWS, num_partitions * _MIN_SLICE_ROWS_PER_PARTITION
        )
        min_rows = int(
            df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(default_min_rows))
        )
        max_cuts = num_partitions * _SLICES_PER_PARTITION
        min_stride = min(_SAMPLES_PER_SLICE, min_rows)
        sample = self._sorted_sample(
            df if outline is None else outline, min_stride / min_rows
        )
        return Slices(
            self, self._cuts(sample, max(min_stride, math.ceil(len(sample) / max_cuts)))
        )

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per key, up to and including the current row."""
        return self.slices_of(df).with_running(df, **aggregates).drop(*SLICE_COLUMNS)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add consecutive row numbers per key, starting at 1, as column ``name``."""
        return self.running(df, **{name: running_sum(lit(1))})

    def _sorted_sample(self, df: DataFrame, fraction: float) -> pa.Table:
        """Collect a sorted sample of keys and sort positions, capped at `_MAX_SAMPLES` rows."""
        row_hash = xxhash64(*(self.sample_by or self.keys + self.order))
        scaled_hash = shiftrightunsigned(row_hash, 1) / 2.0**63 / fraction
        position = sort_key(*self.order).alias("_position")
        sample = df.filter(scaled_hash < 1).select(
            *self.keys, position, scaled_hash.alias("_draw")
        )
        capped_sample = sample.orderBy("_draw").limit(_MAX_SAMPLES).drop("_draw")
        return capped_sample.orderBy(*self.keys, "_position").toArrow()

    def _cuts(self, sample: pa.Table, stride: int) -> pa.Table:
        """Select every ``stride``-th position of each key with more than ``stride`` samples."""
        keys = sample.select(self.keys).to_pylist()
        key_groups = [
            list(indices)
            for _, indices in groupby(range(len(sample)), lambda i: keys[i])
        ]
        cut_indices = [
            indices[stride - 1 : -1 : stride]
            for indices in key_groups
            if len(indices) > stride
        ]
        positions = sample["_position"].combine_chunks()
        cuts = pa.array(
            [positions.take(indices) for indices in cut_indices],
            pa.list_(positions.type),
        )
        hot_keys = sample.take(
            pa.array([indices[0] for indices in cut_indices], pa.int64())
        )
        return hot_keys.append_column("_cuts", cuts).drop_columns("_position")


@dataclass(frozen=True)
class Slices:
    """An ordering and its cut points for a DataFrame: one sorted array of positions per split key.

    Results retain the `SLICE_COLUMNS`, so passing one to another method reuses its shuffle and
    sort. Of these columns, filter only on `IS_SPLIT`: for the other two, Spark would inline the
    entire binary search into the predicate.
    """

    ordering: Ordering
    cuts: pa.Table

    @property
    def any_split(self) -> bool:
        """Whether any key is split into multiple slices."""
        return len(self.cuts) > 0

    def with_previous(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add values from the previous row (lag). The cut points must come from ``df``."""
        lag_cols = {
            name: lag(value).over(self._window()) for name, value in values.items()
        }
        return (
            self._overlapped(df).withColumns(lag_cols).filter("_lent = 0").drop("_lent")
        )

    def with_next(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add values from the next row (lead). The cut points must come from ``df``."""
        lead_cols = {
            name: lead(value).over(self._window()) for name, value in values.items()
        }
        return (
            self._overlapped(df)
            .withColumns(lead_cols)
            .filter(col("_lent") == col(ENDS_SLICE).cast("int"))
            .withColumn(SLICE, col(SLICE) - col("_lent"))
            .drop("_lent")
        )

    def with_running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per key, up to and including the current row."""
        sliced = self._sliced(df)
        keys = self.ordering.keys
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        within_slice = sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.any_split:
            return within_slice
        slice_window = Window.partitionBy(*keys, IS_SPLIT).orderBy(SLICE)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_aggs = []
        prefix_cols = {}
        combined_cols = {}
        for name, agg in aggregates.items():
            prefix_name = f"_before_{name}"
            slice_aggs.append(agg.aggregate(agg.value).alias(prefix_name))
            prefix_cols[prefix_name] = agg.aggregate(prefix_name).over(preceding_window)
            combined_cols[name] = agg.combine(col(prefix_name), col(name))
        # Safe to broadcast: one row per slice of a split key, at most twice the cut point count.
        split_rows = sliced.filter(IS_SPLIT) if keys else sliced
        slice_totals = split_rows.groupBy(*keys, SLICE, IS_SPLIT).agg(*slice_aggs)
        slice_prefixes = slice_totals.withColumns(prefix_cols).drop(IS_SPLIT)
        joined = lookup(within_slice, broadcast(slice_prefixes), [*keys, SLICE])
        return joined.withColumns(combined_cols).drop(*prefix_cols)

    def _window(self) -> WindowSpec:
        keys = self.ordering.keys
        order = self.ordering.order
        return Window.partitionBy(*keys, SLICE, IS_SPLIT).orderBy(
            *map(asc_nulls_last, order)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        keys = self.ordering.keys
        position = sort_key(*self.ordering.order)
        if SLICE in df.columns:
            return df
        if keys and not self.any_split:
            # Spark drops literals from the partitioning, so later steps on these keys can reuse it.
            unsplit_cols = {IS_SPLIT: lit(False), SLICE: lit(0), ENDS_SLICE: lit(False)}
            return df.withColumns(unsplit_cols)
        schema = df.select(*keys, array(position).alias("_cuts")).schema
        cuts = df.sparkSession.createDataFrame(self.cuts, schema)
        if keys:
            with_cuts = lookup(df, broadcast(cuts), keys)
        else:
            with_cuts = df.withColumn("_cuts", cuts.scalar())
        with_cuts = with_cuts.withColumns({"_position": position, "_passed": lit(0)})
        # Count the cut points before the row by binary search, unrolled to stay in codegen. Some
        # optimizer rules inline the steps; using each result only twice keeps that linear in cuts.
        for bit in reversed(
            range(max(map(len, self.cuts["_cuts"]), default=0).bit_length())
        ):
            step_expr = (
                f"if(get(_cuts, _passed + {2**bit - 1}) < _position, {2**bit}, 0)"
            )
            with_cuts = with_cuts.withColumn("_passed", expr(f"_passed + {step_expr}"))
        return with_cuts.select(
            *df.columns,
            col("_cuts").isNotNull().alias(IS_SPLIT),
            col("_passed").alias(SLICE),
            expr("get(_cuts, _passed) <=> _position").alias(ENDS_SLICE),
        )

    def _overlapped(self, df: DataFrame) -> DataFrame:
        """Replicate each slice's last row into the next slice, marking the copy ``_lent`` = 1."""
        if not self.any_split:
            return self._sliced(df).withColumn("_lent", lit(0))
        slice_offsets = expr(f"if({ENDS_SLICE}, array(0, 1), array(0))")
        replicated = self._sliced(df).withColumn("_lent", explode(slice_offsets))
        return replicated.withColumn(SLICE, col(SLICE) + col("_lent"))
