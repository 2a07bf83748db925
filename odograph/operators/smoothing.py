"""Kalman smoothing of vehicle tracks, in parallel even within one vehicle.

The filter looks sequential, but the effect of any stretch of pings on the estimate can be
written as seven numbers, and two such effects compose into one (Särkkä and García-Fernández,
"Temporal Parallelization of Bayesian Smoothers", 2021). Each slice of a track is therefore
filtered alone, and afterwards corrected with the composed effect of the slices before it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)

from odograph.functions.columns import is_finite
from odograph.functions.times import secs_between
from odograph.operators.movement import PING_ORDER, VEHICLE_TRACK
from odograph.primitives.ordering import ENDS_SLICE, IS_SPLIT, SLICE

Values = Column | np.ndarray


class _Effect(NamedTuple):
    """What a stretch of pings does to the estimate that it starts from."""

    keep: Values  # How much of an exactly known starting position survives the stretch.
    lat: Values  # What the stretch's own fixes add to that.
    lon: Values
    variance: Values  # The variance afterwards, given an exactly known start.
    evidence: Values  # The inverse variance with which the fixes locate the start.
    evidence_lat: Values  # Where they locate it, multiplied by the evidence.
    evidence_lon: Values

    def then(self, later: "_Effect") -> "_Effect":
        """The effect of this stretch followed by ``later``, for columns and arrays alike."""
        damping = 1 + self.variance * later.evidence
        onward = later.keep / damping
        backward = self.keep / damping
        pull = onward * self.variance
        return _Effect(
            onward * self.keep,
            self.lat
            + (later.lat + pull * later.evidence_lat - (1 - onward) * self.lat),
            self.lon
            + (later.lon + pull * later.evidence_lon - (1 - onward) * self.lon),
            onward * later.keep * self.variance + later.variance,
            backward * self.keep * later.evidence + self.evidence,
            backward * (later.evidence_lat - later.evidence * self.lat)
            + self.evidence_lat,
            backward * (later.evidence_lon - later.evidence * self.lon)
            + self.evidence_lon,
        )


def smooth_tracks(
    pings: DataFrame,
    drift_m2_per_sec: float = 9.0,
    default_noise_m2: float = 100.0,
    reset_gap_secs: int = 600,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Each ping's filtered position and its variance in square metres.

    Args:
        pings: Clean pings. The noise of a fix is its ``gps_accuracy`` squared.
        drift_m2_per_sec: How fast the variance grows between pings.
        default_noise_m2: The noise of a fix without a usable accuracy.
        reset_gap_secs: After a longer silence the filter starts afresh from the next fix.
        outline: The id, time and vehicle of the same pings, to find busy vehicles more cheaply.
    """
    slices = VEHICLE_TRACK.slices_of(pings, outline)
    linked = slices.with_previous(
        pings, _prev_ts="event_timestamp", _opens_slice=ENDS_SLICE
    )
    accuracy = col("gps_accuracy")
    secs = secs_between("_prev_ts", "event_timestamp")
    noise = when((accuracy > 0) & is_finite(accuracy), accuracy * accuracy)
    steps = linked.withColumns(
        {
            "_noise": noise.otherwise(default_noise_m2),
            # Never quite zero, or an infinite fix would be multiplied into NaN.
            "_drift": secs * drift_m2_per_sec + 1e-100,
            "is_reset": coalesce(secs > reset_gap_secs, lit(True)),
        }
    ).select(
        "vehicle_id",
        SLICE,
        ENDS_SLICE,
        *PING_ORDER,
        "is_reset",
        (col("is_reset") | col("_opens_slice")).alias("is_head"),
        *(value.alias(name) for name, value in _ping_filter_update()._asdict().items()),
    )
    # The window has already brought each slice together, so this adds no shuffle.
    filtered = _prefix_scan_partitions(steps)
    if slices.any_split:
        filtered = _apply_prior_slices(
            filtered, _prefix_scan_partitions(steps.filter(IS_SPLIT)).filter(ENDS_SLICE)
        )
    return filtered.selectExpr(
        "event_id",
        "vehicle_id",
        "event_timestamp",
        "lat AS smooth_latitude",
        "lon AS smooth_longitude",
        "variance AS variance_m2",
    )


def _apply_prior_slices(filtered: DataFrame, slice_ends: DataFrame) -> DataFrame:
    """Prefix the effect of earlier slices to the rows that have had no reset in their own."""
    by_vehicle = slice_ends.withColumn("is_head", col("is_reset")).repartition(
        "vehicle_id"
    )
    starts = _prefix_scan_partitions(by_vehicle).select(
        "vehicle_id",
        (col(SLICE) + 1).alias(SLICE),
        struct(*_Effect._fields).alias("_start"),
    )
    start = _Effect(*(col("_start")[name] for name in _Effect._fields))
    whole = start.then(_Effect(*map(col, _Effect._fields)))
    # There is one start per cut, and the number of cuts is bounded.
    return filtered.join(broadcast(starts), ["vehicle_id", SLICE], "left").withColumns(
        {
            name: when(col("is_reset"), col(name)).otherwise(value)
            for name, value in whole._asdict().items()
        }
    )


def _ping_filter_update() -> _Effect:
    """The effect of one ping. A reset takes its fix as it is and says nothing about the past."""
    lat, lon, noise, drift = map(col, ("latitude", "longitude", "_noise", "_drift"))
    evidence = when(col("is_reset"), 0.0).otherwise(try_divide(lit(1.0), drift + noise))
    gain = when(col("is_reset"), 1.0).otherwise(drift * evidence)
    return _Effect(
        keep=noise * evidence,
        lat=gain * lat,
        lon=gain * lon,
        variance=gain * noise,
        evidence=evidence,
        evidence_lat=evidence * lat,
        evidence_lon=evidence * lon,
    )


def _prefix_scan_partitions(steps: DataFrame) -> DataFrame:
    order = ["vehicle_id", SLICE, *map(asc_nulls_last, PING_ORDER)]
    return steps.sortWithinPartitions(*order).mapInArrow(
        _prefix_scan_batches, steps.schema
    )


def _prefix_scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row the effect of all rows since the last head, and that head's ``is_reset``."""
    carried = None
    for batch in batches:
        rows = batch if carried is None else pa.concat_batches([carried, batch])
        is_head = rows["is_head"].to_numpy(zero_copy_only=False)
        place = np.arange(len(rows))
        head = np.maximum.accumulate(np.where(is_head, place, 0))
        effects = np.stack(
            [rows[name].to_numpy(zero_copy_only=False) for name in _Effect._fields]
        )
        # Prefix scan: each step doubles the number of rows that an effect covers.
        reach, pending = 1, np.flatnonzero(place > head)
        while len(pending):
            earlier = effects[:, pending - reach]
            later = effects[:, pending]
            with np.errstate(invalid="ignore", over="ignore"):
                effects[:, pending] = _Effect(*earlier).then(_Effect(*later))
            reach *= 2
            pending = pending[pending - reach >= head[pending]]
        changed = {
            "is_reset": rows["is_reset"].take(head),
            **dict(zip(_Effect._fields, effects)),
        }
        columns = [changed.get(name, rows[name]) for name in rows.schema.names]
        result = pa.RecordBatch.from_arrays(columns, schema=rows.schema)
        carried = result.slice(len(result) - 1)
        yield result.slice(len(rows) - len(batch))
