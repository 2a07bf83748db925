"""Douglas-Peucker simplification of trip tracks of any length.

The algorithm splits a track at its farthest point and processes both halves independently. The
splits run as distributed Spark operations until every span fits in a single task. Vectorized
NumPy code then simplifies many spans at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    isnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from odograph.functions.columns import is_finite
from odograph.functions.states import is_on_trip
from odograph.operators.movement import PING_ORDER
from odograph.primitives.joins import lookup, union_by_name
from odograph.primitives.ordering import Ordering
from odograph.scratch import materialize

_TRACK_KEYS = ["trip_id", "vehicle_id"]
_SPAN_KEYS = [*_TRACK_KEYS, "_from"]
_POINT_COLUMNS = ["point_no", "longitude", "latitude"]
_TRIP_TRACK = Ordering(tuple(_TRACK_KEYS), PING_ORDER, sample_by=("event_id",))

# Distances within this tolerance are treated as equal; ties go to the earlier point.
_TIE_TOLERANCE = 1e-12
# An outlier's distance from the track centre exceeds this multiple of the track's p90 distance.
_OUTLIER_FACTOR = 5


def simplify_tracks(
    pings: DataFrame, tolerance: float = 0.0005, task_points: int = 250_000
) -> DataFrame:
    """Return the points needed to approximate each trip's track within ``tolerance`` degrees.

    Distances are undefined for a track with a non-finite coordinate, so all its points are kept.
    ``task_points`` limits the span size that one task handles and does not affect the result.
    """
    trip_pings = pings.filter(is_on_trip()).select(
        *_TRACK_KEYS, *PING_ORDER, "latitude", "longitude"
    )
    numbered = _TRIP_TRACK.numbered(trip_pings, "point_no")
    points = materialize(
        numbered.select(
            *_TRACK_KEYS, "point_no", "event_timestamp", "latitude", "longitude"
        ),
        "points",
    )
    track_stats = points.groupBy(*_TRACK_KEYS).agg(
        count("*").alias("_size"),
        every(is_finite("latitude") & is_finite("longitude")).alias("_finite"),
    )
    long_tracks = track_stats.filter(col("_size") > task_points)
    if long_tracks.isEmpty():
        return _simplify_short_spans(
            points.withColumn("_from", lit(1)), tolerance
        ).drop("_from")
    with_stats = lookup(points, materialize(long_tracks, "long-tracks"), _TRACK_KEYS)
    long_track_points = materialize(with_stats.filter("_finite"), "long-points")
    spans = _split_at_outliers(long_track_points, tolerance, task_points)
    spans = _split_long_spans(spans, long_track_points, tolerance, task_points)
    span_points = _join_span_points(spans, long_track_points, task_points).filter(
        ~(col("_flat") & _is_interior_point())
    )
    short_track_points = with_stats.filter(isnull("_size")).withColumn("_from", lit(1))
    simplified = _simplify_short_spans(
        union_by_name([short_track_points, span_points]).select(
            *points.columns, "_from"
        ),
        tolerance,
    )
    # Adjacent spans share an endpoint; deduplicate it by keeping the earlier span's copy.
    simplified = simplified.filter(
        (col("point_no") > col("_from")) | (col("point_no") == 1)
    )
    return union_by_name([simplified, with_stats.filter(~col("_finite"))]).select(
        *points.columns
    )


def _split_at_outliers(
    points: DataFrame, tolerance: float, task_points: int
) -> DataFrame:
    """Build the initial spans of long tracks from the splits determined by outliers alone.

    Placeholder GPS fixes such as (0, 0) recur along a track, and Douglas-Peucker splits on them
    one at a time. To avoid a full pass for each, run it on just the outliers and endpoints for as
    long as the split point is farther than any point in the inliers' bounding circle could be.
    """
    centres = points.groupBy(*_TRACK_KEYS).agg(
        percentile_approx("longitude", 0.5).alias("_mid_lon"),
        percentile_approx("latitude", 0.5).alias("_mid_lat"),
    )
    centre_distance = hypot(expr("longitude - _mid_lon"), expr("latitude - _mid_lat"))
    bounding_circles = (
        lookup(points, materialize(centres, "middles"), _TRACK_KEYS)
        .groupBy(*centres.columns)
        .agg(
            (percentile_approx(centre_distance, 0.9) * _OUTLIER_FACTOR).alias("_radius")
        )
    )
    is_endpoint = (col("point_no") == 1) | (col("point_no") == col("_size"))
    candidates = lookup(
        points, materialize(bounding_circles, "circles"), _TRACK_KEYS
    ).filter(is_endpoint | (centre_distance > col("_radius")))
    candidates = lookup(
        candidates, candidates.groupBy(*_TRACK_KEYS).count(), _TRACK_KEYS
    )
    candidates = candidates.filter(is_endpoint | (col("count") <= task_points))
    next_point = lead("_a").over(Window.partitionBy(*_TRACK_KEYS).orderBy("_from"))
    return (
        _simplify_short_spans(candidates.withColumn("_from", lit(1)), tolerance)
        .select(
            *_TRACK_KEYS,
            col("point_no").alias("_from"),
            struct(*_POINT_COLUMNS).alias("_a"),
        )
        .withColumns({"_b": next_point, "_flat": lit(False)})
        .filter(col("_b").isNotNull())
    )


def _split_long_spans(
    spans: DataFrame, points: DataFrame, tolerance: float, task_points: int
) -> DataFrame:
    """Split spans (``_a`` to ``_b``) until each fits in a task or is ``_flat`` within tolerance."""
    is_pending = ~col("_flat") & (col("_b.point_no") - col("_from") > task_points)

    def build_span(start: str, end: str, flat: bool = False) -> Column:
        fields = {"_from": col(start)["point_no"], "_a": col(start), "_b": col(end)}
        return struct(*(field.alias(name) for name, field in fields.items()), lit(flat))

    subspans = when(
        _distance_to_span(col("_far")) > tolerance + _TIE_TOLERANCE,
        array(build_span("_a", "_far"), build_span("_far", "_b")),
    ).otherwise(array(build_span("_a", "_b", flat=True)))
    while not (spans := materialize(spans, "spans")).filter(is_pending).isEmpty():
        interior_points = (
            _join_span_points(spans.filter(is_pending), points, task_points)
            .filter(_is_interior_point())
            .withColumn("_offset", _distance_to_span(struct(*_POINT_COLUMNS)))
        )
        max_distances = interior_points.groupBy(*_SPAN_KEYS).agg(
            F.max("_offset").alias("_greatest")
        )
        farthest_points = (
            lookup(interior_points, materialize(max_distances, "offsets"), _SPAN_KEYS)
            .filter(col("_offset") >= col("_greatest") - _TIE_TOLERANCE)
            .groupBy(*_TRACK_KEYS, "_a", "_b")
            .agg(F.min(struct(*_POINT_COLUMNS)).alias("_far"))
        )
        spans = spans.filter(~is_pending).union(
            farthest_points.select(*_TRACK_KEYS, inline(subspans))
        )
    return spans


def _join_span_points(
    spans: DataFrame, points: DataFrame, task_points: int
) -> DataFrame:
    """Join spans to their points, endpoints included, using a binned range join on ``point_no``."""
    block_size = max(task_points // 64, 1)
    first_block, last_block, point_block = (
        floor(col(name) / block_size) for name in ("_from", "_b.point_no", "point_no")
    )
    span_blocks = spans.withColumn("_block", explode(sequence(first_block, last_block)))
    return lookup(
        points.withColumn("_block", point_block),
        span_blocks,
        [*_TRACK_KEYS, "_block"],
        "inner",
    ).filter(col("point_no").between(col("_from"), col("_b.point_no")))


def _is_interior_point() -> Column:
    return (col("point_no") > col("_from")) & (col("point_no") < col("_b.point_no"))


def _distance_to_span(point: Column) -> Column:
    """Return the distance from a point to the segment between ``_a`` and ``_b``.

    This is the Spark column equivalent of `_point_segment_distances`.
    """
    axes = ("longitude", "latitude")
    point_dx, point_dy = (point[axis] - col("_a")[axis] for axis in axes)
    span_dx, span_dy = (col("_b")[axis] - col("_a")[axis] for axis in axes)
    projection = try_divide(
        point_dx * span_dx + point_dy * span_dy, span_dx * span_dx + span_dy * span_dy
    )
    clamped = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(point_dx - clamped * span_dx, point_dy - clamped * span_dy)


def _simplify_short_spans(points: DataFrame, tolerance: float) -> DataFrame:
    """Simplify spans that each fit in a single task and return the retained points."""
    sorted_points = points.repartition(*_SPAN_KEYS).sortWithinPartitions(
        *_SPAN_KEYS, "point_no"
    )
    return sorted_points.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), points.schema
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify each batch's complete spans, buffering the last as it may continue in the next."""
    buffered = []
    for batch in batches:
        span_starts = np.flatnonzero(_is_span_start(batch))
        if len(span_starts):
            complete_spans = pa.concat_batches(
                [*buffered, batch.slice(0, span_starts[-1])]
            )
            yield complete_spans.filter(
                _douglas_peucker_mask(complete_spans, tolerance)
            )
            buffered, batch = [], batch.slice(span_starts[-1])
        buffered.append(batch)
    if buffered:
        complete_spans = pa.concat_batches(buffered)
        yield complete_spans.filter(_douglas_peucker_mask(complete_spans, tolerance))


def _is_span_start(points: pa.RecordBatch) -> np.ndarray:
    return pc.equal(points["point_no"], points["_from"]).to_numpy(zero_copy_only=False)


def _douglas_peucker_mask(points: pa.RecordBatch, tolerance: float) -> np.ndarray:
    """Return a mask of the points to keep, splitting all spans one level per iteration."""
    positions = points["longitude"].to_numpy() + 1j * points["latitude"].to_numpy()
    keep_mask = _is_span_start(points) | np.roll(_is_span_start(points), -1)
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        # A span's interior points form a run of consecutive indices between two retained points.
        is_run_start = np.diff(pending, prepend=-1) > 1
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        start = positions[pending[is_run_start] - 1]
        end = positions[pending[np.roll(is_run_start, -1)] + 1]
        distances = _point_segment_distances(
            positions[pending], start[run_ids], end[run_ids]
        )
        is_non_finite = ~np.isfinite(distances)
        distances[is_non_finite] = np.inf
        ties = np.flatnonzero(
            distances
            >= np.maximum.reduceat(distances, run_starts)[run_ids] - _TIE_TOLERANCE
        )
        farthest = ties[np.searchsorted(ties, run_starts)]
        threshold = (
            tolerance
            + _TIE_TOLERANCE
            + _omitted_distance_bound(points, pending[run_starts], start, end)
        )
        should_split = ~(distances[farthest] <= threshold)
        keep_mask[pending[farthest[should_split]]] = keep_mask[
            pending[is_non_finite]
        ] = True
        pending = pending[should_split[run_ids] & ~keep_mask[pending]]
    return keep_mask


def _omitted_distance_bound(
    points: pa.RecordBatch, indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray | float:
    """Return an upper bound on each span's distance to any points `_split_at_outliers` omitted."""
    if "_radius" not in points.schema.names:
        return 0.0
    lon, lat, radius = (
        points[name].to_numpy()[indices] for name in ("_mid_lon", "_mid_lat", "_radius")
    )
    return _point_segment_distances(lon + 1j * lat, start, end) + radius


def _point_segment_distances(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute point-to-segment distances, with positions given as complex numbers."""
    with np.errstate(all="ignore"):
        point_vector = point - start
        segment_vector = end - start
        projection = np.where(
            segment_vector == 0, 0.0, (point_vector / segment_vector).real
        )
        return np.abs(point_vector - np.clip(projection, 0.0, 1.0) * segment_vector)
