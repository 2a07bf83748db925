"""Geofence entry and exit detection using a multi-resolution grid index.

Each zone is indexed at the grid level matching its size, where it overlaps at most four cells. Each
ping is looked up once per level in use, so the cost is independent of zone size. The
point-in-polygon test runs only for pings within a zone's bounding box.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    log,
    max_by,
    sequence,
    size,
    struct,
    transform,
    try_divide,
)

from odograph.functions.columns import is_finite
from odograph.operators.movement import VEHICLE_TRACK
from odograph.primitives.joins import lookup
from odograph.primitives.ordering import Ordering, running_sum
from odograph.scratch import materialize

# A ping within this many degrees of an edge counts as inside.
_TOLERANCE = 1e-9
_AXES = ("latitude", "longitude")
_GRID_RATIO = 4.0


def geofence_visits(
    pings: DataFrame, zones: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of a vehicle's consecutive pings in a zone, regardless of time gaps.

    A zone's ``corners`` (latitude, longitude) form a simple polygon, with degrees treated as planar
    coordinates. Its other columns form the zone key. Overlapping zones are evaluated independently.
    ``exit_time`` is the timestamp of the vehicle's next ping, or null if there is none.
    """
    zone_keys = [name for name in zones.columns if name != "corners"]
    slices = VEHICLE_TRACK.slices_of(pings, outline)
    track = slices.with_next(pings, exit_time="event_timestamp")
    track = slices.with_running(track, ping_no=running_sum(lit(1)))
    track = track.select(
        "vehicle_id", "ping_no", "event_timestamp", "exit_time", *_AXES
    )
    zone_pings = _pings_in_zones(
        track, zones.select(struct(*zone_keys).alias("zone"), "corners")
    )
    zone_pings = materialize(
        zone_pings.select("*", "zone.*").drop("zone", *_AXES), "pings-in-zones"
    )

    slices = Ordering(("vehicle_id", *zone_keys), ("ping_no",)).slices_of(zone_pings)
    starts_visit = (~expr("ping_no - 1 <=> previous_no")).cast("int")
    lagged = slices.with_previous(zone_pings, previous_no="ping_no")
    return (
        slices.with_running(lagged, visit_no=running_sum(starts_visit))
        .groupBy("vehicle_id", *zone_keys, "visit_no")
        .agg(
            F.min("event_timestamp").alias("enter_time"),
            F.max("event_timestamp").alias("last_inside_time"),
            max_by("exit_time", "ping_no").alias("exit_time"),
            count("*").alias("ping_count"),
        )
    )


def _pings_in_zones(pings: DataFrame, zones: DataFrame) -> DataFrame:
    def to_cell(degrees: Column) -> Column:
        return floor(degrees / F.pow(lit(_GRID_RATIO), "grid"))

    mins = [array_min(f"corners.{axis}") - _TOLERANCE for axis in _AXES]
    maxs = [array_max(f"corners.{axis}") + _TOLERANCE for axis in _AXES]
    extent = greatest(*(high - low for low, high in zip(mins, maxs)))
    zone_index = zones.withColumn("grid", ceil(log(_GRID_RATIO, extent)))
    for name, low, high in zip(("row", "column"), mins, maxs):
        zone_index = zone_index.withColumn(
            name, explode(sequence(to_cell(low), to_cell(high)))
        )
    zone_index = zone_index.select(
        "zone", "grid", "row", "column", *_bounding_box(mins, maxs), _polygon_edges()
    )
    zone_index = materialize(zone_index, "zone-index")
    grid_levels = lit(zone_index.agg(collect_set("grid")).first()[0]).cast(
        "array<long>"
    )
    ping_cells = (
        pings.filter(is_finite("latitude") & is_finite("longitude"))
        .withColumn("grid", explode(grid_levels))
        .withColumns(
            {"row": to_cell(col("latitude")), "column": to_cell(col("longitude"))}
        )
    )
    candidates = lookup(ping_cells, zone_index, ["grid", "row", "column"], "inner")
    return candidates.filter(_is_in_bounding_box(col) & _is_inside()).select(
        *pings.columns, "zone"
    )


def _bounding_box(mins: list[Column], maxs: list[Column]) -> list[Column]:
    """Return the four bounding box columns, padded so rounding error never excludes a ping."""
    return [
        *(
            (low - 2 * _TOLERANCE).alias(f"min_{axis}")
            for low, axis in zip(mins, _AXES)
        ),
        *(
            (high + 2 * _TOLERANCE).alias(f"max_{axis}")
            for high, axis in zip(maxs, _AXES)
        ),
    ]


def _is_in_bounding_box(get_bound: Callable[[str], Column]) -> Column:
    in_lat_range, in_lon_range = (
        col(axis).between(get_bound(f"min_{axis}"), get_bound(f"max_{axis}"))
        for axis in _AXES
    )
    return in_lat_range & in_lon_range


def _polygon_edges() -> Column:
    """Build a zone's ``edges``, each with its start, north and east deltas, and `_bounding_box`."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get("corners", (index + 1) % size("corners"))
        endpoints = [(vertex[axis], next_vertex[axis]) for axis in _AXES]
        return struct(
            *(vertex[axis].alias(axis) for axis in _AXES),
            next_vertex["latitude"].alias("end_latitude"),
            *(
                (end - start).alias(name)
                for (start, end), name in zip(endpoints, ("north", "east"))
            ),
            *_bounding_box(
                [least(*pair) for pair in endpoints],
                [greatest(*pair) for pair in endpoints],
            ),
        )

    return transform("corners", build_edge).alias("edges")


def _is_inside() -> Column:
    """Test point-in-polygon by casting a ray east (even-odd rule). A ping on an edge is inside."""

    def intersects_ray(edge: Column) -> Column:
        y, x = (edge[axis] - col(axis) for axis in _AXES)
        straddles = (y > 0) != (edge["end_latitude"] > col("latitude"))
        return straddles & (x - try_divide(y * edge["east"], edge["north"]) > 0)

    def is_on_edge(edge: Column) -> Column:
        y, x = (edge[axis] - col(axis) for axis in _AXES)
        dy, dx = edge["north"], edge["east"]
        projection = try_divide(-(y * dy + x * dx), dy * dy + dx * dx)
        projection = least(greatest(projection, lit(0.0)), lit(1.0))
        distance = hypot(y + projection * dy, x + projection * dx)
        return _is_in_bounding_box(edge.getField) & (distance <= _TOLERANCE)

    return (size(F.filter("edges", intersects_ray)) % 2 == 1) | exists(
        "edges", is_on_edge
    )
