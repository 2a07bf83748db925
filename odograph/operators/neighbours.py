"""Count the vehicles already stopped nearby at the start of each stop.

Stops are indexed in a grid of cubes in earth-centred coordinates, which avoids discontinuities
at the poles and the antimeridian. In a sparse cube, each arrival is compared pairwise with the
stops close to it in time. That would be quadratic in a dense cube, so dense cubes are subdivided
recursively. Cubes fully inside the search radius are then resolved with a running count over
time, cubes outside it are pruned, and only cubes on the boundary are searched further.
"""

import math
from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    expr,
    floor,
    isnull,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from odograph.functions.columns import total
from odograph.functions.geo import EARTH_RADIUS_KM, haversine_km, is_valid_position
from odograph.functions.times import descending_time_key
from odograph.primitives.intervals import (
    BLOCK_KEYS,
    explode_time_blocks,
    join_candidate_periods,
)
from odograph.primitives.joins import lookup, union_by_name
from odograph.primitives.ordering import Ordering, running_min, running_sum
from odograph.scratch import materialize

_STOP_KEYS = ["vehicle_id", "start_time"]
_AXES = ("x", "y", "z")
# Each level divides the cube edge by 4; at the last level it is 1/512 of the radius.
_LEVELS = 6
# Margin for counting or pruning a whole cube at the search boundary; exceeds any rounding error.
_MARGIN_KM = 1e-6

_REVERSE_TIME_ORDER = Ordering(("cube",), ("_age", "_phase", "vehicle_id"))


def stop_neighbours(
    stops: DataFrame, radius_km: float = 0.2, crowd: int = 1000
) -> DataFrame:
    """Count the other vehicles stopped within ``radius_km`` at the start of each stop.

    Also returns their earliest arrival. A cube is dense if more than ``crowd`` of its stops share
    a time block. The threshold only selects the algorithm; the result is exact for any value.
    """
    located_stops = materialize(_add_cartesian_position(stops), "located-stops")
    neighbour_count = total("present") - 1
    return (
        union_by_name(
            [
                *_search_by_level(located_stops, radius_km, crowd),
                located_stops.select(*_STOP_KEYS, "dwell_secs"),
            ]
        )
        .groupBy(*_STOP_KEYS)
        .agg(
            F.max("dwell_secs").alias("dwell_secs"),
            neighbour_count.alias("vehicles_present"),
            when(neighbour_count > 0, F.min("arrival")).alias("earliest_arrival"),
        )
    )


def _search_by_level(
    located_stops: DataFrame, radius_km: float, crowd: int
) -> Iterator[DataFrame]:
    """Yield partial results per grid level: each stop's ``present`` counts and ``arrival`` times."""
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    # With an edge of twice the search radius, eight cubes cover all of an arrival's neighbours.
    edge_km = 2 * (chord_km + _MARGIN_KM)
    nearby_cubes = array(
        *(_cube_key(edge_km, shift) for shift in product((-0.5, 0.5), repeat=3))
    )
    probes = located_stops.select(*_STOP_KEYS, "latitude", "longitude", *_AXES)
    probes = probes.withColumn("parent", explode(nearby_cubes))
    cube_stops = located_stops.withColumn("parent", _cube_key(edge_km))
    centre_distance = sqrt(sum((col(axis) - col(f"mid_{axis}")) ** 2 for axis in _AXES))
    is_in_range = centre_distance - col("radius") <= chord_km + _MARGIN_KM
    can_count_all = col("cube.is_plain") & (
        centre_distance + col("radius") <= chord_km - _MARGIN_KM
    )

    for level in range(_LEVELS):
        cube = struct(
            _cube_key(edge_km / 4**level).alias("at"),
            isnull("next_lat").alias("is_plain"),
        )
        cube_stops = cube_stops.withColumn("cube", cube)
        cubes = materialize(_summarize_cubes(cube_stops, crowd), "cubes")
        dense_cubes = cubes.filter("is_crowded").select("cube")
        is_last_level = level == _LEVELS - 1 or dense_cubes.isEmpty()
        candidates = lookup(probes, cubes, ["parent"], "inner").filter(is_in_range)
        # If there are no dense cubes at all, pairwise comparison is cheaper than a running count.
        if level > 0 or not is_last_level:
            yield _count_active_stops(candidates.filter(can_count_all), cube_stops)
            candidates = candidates.filter(~can_count_all)
        if is_last_level:
            yield _match_pairwise(candidates, cube_stops, radius_km)
            return
        yield _match_pairwise(
            candidates.filter(~col("is_crowded")), cube_stops, radius_km
        )
        next_probes = candidates.filter("is_crowded").withColumn("parent", col("cube"))
        probes = materialize(next_probes.select(*probes.columns), "probes")
        cube_stops = lookup(cube_stops, dense_cubes, ["cube"], "left_semi")
        cube_stops = materialize(
            cube_stops.withColumn("parent", col("cube")), "crowded-stops"
        )


def _add_cartesian_position(stops: DataFrame) -> DataFrame:
    """Add Cartesian coordinates and the position of the vehicle's next stop, if back-to-back.

    A vehicle can be double-counted only when one stop starts exactly as another ends. These rare
    stops are excluded from ``is_plain`` cubes, where the stop count thus equals the vehicle count.
    """
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    selected = stops.select(
        *_STOP_KEYS, "end_time", "dwell_secs", "latitude", "longitude"
    )
    valid_stops = materialize(selected.filter(is_valid_position()), "stops")
    next_stops = valid_stops.select(*_STOP_KEYS, "latitude", "longitude").toDF(
        "vehicle_id", "end_time", "next_lat", "next_lon"
    )
    return valid_stops.join(next_stops, ["vehicle_id", "end_time"], "left").withColumns(
        {
            axis: component * EARTH_RADIUS_KM
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _cube_key(edge_km: float, shift: tuple[float, ...] = (0, 0, 0)) -> Column:
    """Return the key of the cube containing the row's point, offset by ``shift`` edge lengths."""
    indices = [
        floor(col(axis) / edge_km + offset).alias(axis)
        for axis, offset in zip(_AXES, shift)
    ]
    return struct(*indices)


def _summarize_cubes(cube_stops: DataFrame, crowd: int) -> DataFrame:
    """Return each non-empty cube with the bounding sphere of its stops and whether it is dense."""
    diagonal = sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in _AXES))
    bounding_spheres = cube_stops.groupBy("parent", "cube").agg(
        *(((F.min(axis) + F.max(axis)) / 2).alias(f"mid_{axis}") for axis in _AXES),
        (diagonal / 2).alias("radius"),
    )
    density_flags = (
        explode_time_blocks(cube_stops, "start_time", "end_time")
        .groupBy("cube", *BLOCK_KEYS)
        .count()
        .groupBy("cube")
        .agg((F.max("count") > crowd).alias("is_crowded"))
    )
    return bounding_spheres.join(density_flags, "cube")


def _match_pairwise(
    candidates: DataFrame, cube_stops: DataFrame, radius_km: float
) -> DataFrame:
    """Join each arrival to the nearby active stops in its candidate cubes, including its own."""
    other_stops = cube_stops.selectExpr(
        "cube",
        "vehicle_id AS other_vehicle",
        "start_time AS arrival",
        "end_time",
        "latitude AS other_lat",
        "longitude AS other_lon",
        "next_lat",
        "next_lon",
    )

    def is_within_radius(prefix: str) -> Column:
        return (
            haversine_km("latitude", "longitude", f"{prefix}_lat", f"{prefix}_lon")
            <= radius_km
        )

    probe_time = col("start_time")
    is_own_earlier_stop = expr("other_vehicle = vehicle_id") & (
        col("arrival") < probe_time
    )
    counted_by_next_stop = (col("end_time") == probe_time) & is_within_radius("next")
    blocks = explode_time_blocks(other_stops, "arrival", "end_time")
    return (
        join_candidate_periods(candidates, blocks, ["cube"], "start_time")
        .filter(
            probe_time.between(col("arrival"), col("end_time")) & ~is_own_earlier_stop
        )
        .filter(is_within_radius("other"))
        .select(
            *_STOP_KEYS,
            when(counted_by_next_stop, 0).otherwise(1).alias("present"),
            "arrival",
        )
    )


def _count_active_stops(candidates: DataFrame, cube_stops: DataFrame) -> DataFrame:
    """Return the active stop count and earliest start for each arrival and candidate cube.

    Uses a sweep line in reverse time order: a stop is added at its end and removed just before
    its start. Whenever any stop is active, the running minimum start belongs to an active stop.
    """

    def build_events(
        df: DataFrame, time_col: str, phase: int, *extra_columns: Column | str
    ) -> DataFrame:
        sort_key = descending_time_key(time_col).alias("_age")
        return df.select(
            "cube", "vehicle_id", sort_key, lit(phase).alias("_phase"), *extra_columns
        )

    add_phase, query_phase, remove_phase = range(3)
    timeline = union_by_name(
        [
            build_events(
                cube_stops, "end_time", add_phase, col("start_time").alias("_since")
            ),
            build_events(candidates, "start_time", query_phase, "start_time"),
            build_events(cube_stops, "start_time", remove_phase),
        ]
    )
    running_counts = _REVERSE_TIME_ORDER.running(
        materialize(timeline, "cube-timeline"),
        present=running_sum(query_phase - col("_phase")),
        arrival=running_min("_since"),
    )
    is_query_hit = (col("_phase") == query_phase) & (col("present") > 0)
    return running_counts.filter(is_query_hit).select(*_STOP_KEYS, "present", "arrival")
