"""Infer a road network from the fleet's GPS tracks and map-match pings to it.

Stretches (short moves between consecutive pings) are interpolated over a grid. Each cell gets a
junction at the centroid of its points, and a junction close to a busier one is merged into it, so
that a road along a grid line is not duplicated. Junctions that enough vehicles pass in succession
are connected by a directed road segment. All work is aggregated by cell, and a ping is only
compared with the bounded number of segments around its own cell.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    atan2,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    cos,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    hypot,
    isnull,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from odograph.functions.columns import is_finite, zero_if_null
from odograph.functions.geo import (
    CELL_COLUMNS,
    EARTH_RADIUS_KM,
    NEIGHBOUR_OFFSETS,
    neighbour_cells,
    grid_cell,
    haversine_km,
    is_valid_position,
)
from odograph.functions.states import is_moving
from odograph.operators.movement import is_jump
from odograph.primitives.joins import lookup, disable_broadcast
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize
from odograph.session import shuffle_partitions

# A ping can match a segment whose heading is in the same or an adjacent compass sector.
_SECTORS = 8
# Side length, in cells, of the square blocks used to partition segments.
_BLOCK_CELLS = 16
_ENDPOINT_COLUMNS = ("prev_lat", "prev_lon", "latitude", "longitude")
_METRES_PER_DEGREE = EARTH_RADIUS_KM * 1000 * math.pi / 180


@dataclass(frozen=True)
class RoadSettings:
    """Settings for road inference. None of them excludes a ping from map matching.

    Attributes:
        cells_per_degree: Grid resolution. The match radius is half a cell.
        min_vehicles: Minimum number of distinct vehicles that must have driven a segment.
        min_stretch_secs: Minimum interval between two pings used to infer a road.
        max_stretch_secs: Maximum interval. Linear interpolation is unreliable over longer gaps.
    """

    cells_per_degree: int = 200
    min_vehicles: int = 2
    min_stretch_secs: int = 1
    max_stretch_secs: int = 300


def get_moving_pings(
    metrics: DataFrame, rules: Rules, settings: RoadSettings
) -> DataFrame:
    """Return all moving pings. ``is_stretch`` flags those that end a short, plausible move."""
    is_plausible = ~is_jump(rules).eqNullSafe(True) & (
        col("speed_kmph") <= rules.jump_kmph
    )
    gap_secs = col("time_to_prev_secs")
    is_short = gap_secs.between(settings.min_stretch_secs, settings.max_stretch_secs)
    # Linear interpolation in degrees is invalid across the antimeridian or right at a pole.
    is_linear = F.abs(col("longitude") - col("prev_lon")) < 1
    has_moved = (
        is_valid_position()
        & is_valid_position("prev_lat", "prev_lon")
        & (col("raw_dist_km") > 0)
    )
    is_stretch = (is_plausible & is_short & is_linear & has_moved).alias("is_stretch")
    return metrics.filter(is_moving()).select(
        "event_id",
        "vehicle_id",
        *_ENDPOINT_COLUMNS,
        "speed_kmph",
        "heading",
        is_stretch,
    )


def infer_roads(
    stretches: DataFrame, cells_per_degree: int, min_vehicles: int
) -> DataFrame:
    """Return directed road segments with their endpoints, length, traversal and vehicle counts."""
    steps = _interpolate_steps(stretches, cells_per_degree)
    centroids = steps.groupBy(col("to").alias("cell")).agg(
        count("*").alias("weight"), avg("lat").alias("lat"), avg("lon").alias("lon")
    )
    junctions = _find_junctions(
        materialize(centroids, "cell-traffic"), cells_per_degree
    )
    junctions = materialize(junctions, "junctions")
    # Transitions scale with traffic volume, so use compact numeric ids until they are aggregated.
    cell_to_junction = junctions.select(
        _cell_id("cell").alias("cell_no"), "junction_no"
    )
    cell_to_junction = materialize(cell_to_junction, "merged-cells")
    transitions = steps.filter(col("from") != col("to")).select(
        "vehicle_id", *(_cell_id(end).alias(end) for end in ("from", "to"))
    )
    for end in ("from", "to"):
        transitions = lookup(
            transitions, cell_to_junction.toDF(end, f"{end}_no"), [end]
        )
    segments = (
        transitions.filter(col("from_no") != col("to_no"))
        .groupBy("from_no", "to_no")
        .agg(
            count("*").alias("traversals"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        )
        .filter(col("vehicle_count") >= min_vehicles)
    )
    distinct_junctions = junctions.drop("cell").distinct()
    for end in ("from", "to"):
        endpoints = distinct_junctions.toDF(
            f"{end}_no", f"{end}_id", f"{end}_lat", f"{end}_lon"
        )
        segments = lookup(segments, endpoints, [f"{end}_no"])
    endpoint_cols = ["from_lat", "from_lon", "to_lat", "to_lon"]
    return segments.select(
        concat_ws(">", "from_id", "to_id").alias("segment_id"),
        *endpoint_cols,
        "traversals",
        "vehicle_count",
        haversine_km(*endpoint_cols).alias("length_km"),
    )


def match_pings(
    moving_pings: DataFrame, roads: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Match each ping from `get_moving_pings` to the nearest segment in its direction of travel.

    The direction comes from the ping's stretch, falling back to its reported heading. ``offset_m``
    is the distance to the segment. The ``outcome`` is MATCHED, or the reason the segment is null:
    NO_POSITION, NO_DIRECTION or NO_ROAD_NEARBY.
    """
    radius_deg = 0.5 / cells_per_degree
    heading = radians("heading")
    direction = when(
        col("is_stretch"), _heading_sector(*_displacement_vector(*_ENDPOINT_COLUMNS))
    )
    direction = direction.when(
        is_finite("heading"), _heading_sector(sin(heading), cos(heading))
    )
    coords = (
        when(is_valid_position(), col(axis)) for axis in ("latitude", "longitude")
    )
    pings = moving_pings.select(
        "*", *grid_cell(cells_per_degree, *coords), direction.alias("sector")
    )
    road_index = disable_broadcast(
        _build_road_index(roads, cells_per_degree, radius_deg)
    )
    radius_m = radius_deg * _METRES_PER_DEGREE
    sectors = (
        pmod(col("sector") + offset, _SECTORS).cast("int") for offset in (-1, 0, 1)
    )
    candidates = concat(*(get("by_sector", sector) for sector in sectors))
    reason = when(~is_valid_position(), "NO_POSITION").when(
        isnull("sector"), "NO_DIRECTION"
    )
    outcome = when(isnull("best"), reason.otherwise("NO_ROAD_NEARBY")).otherwise(
        "MATCHED"
    )
    ping_cols = ("event_id", "vehicle_id", "speed_kmph")
    # Use explode so the search runs once; Spark would inline a plain column into later filters.
    nearest = explode(array(_nearest_segment(candidates, 2 * radius_m)))
    return (
        lookup(pings, road_index, CELL_COLUMNS)
        .withColumn("nearest", nearest)
        .withColumn("best", when(col("nearest.offset_m") <= radius_m, col("nearest")))
        .select(
            *ping_cols, "best.segment_id", "best.offset_m", outcome.alias("outcome")
        )
    )


def learn_roads(
    metrics: DataFrame,
    rules: Rules = DEFAULT_RULES,
    settings: RoadSettings = RoadSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the roads inferred from the tracks and the match results for all moving pings."""
    moving_pings = materialize(
        get_moving_pings(metrics, rules, settings), "moving-pings"
    )
    stretches = moving_pings.filter("is_stretch")
    cells_per_degree = settings.cells_per_degree
    roads = materialize(
        infer_roads(stretches, cells_per_degree, settings.min_vehicles), "roads"
    )
    return roads, match_pings(moving_pings, roads, cells_per_degree)


def road_statistics(roads: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the total distance driven and statistics of the matched pings to each segment."""
    match_stats = matches.groupBy("segment_id").agg(
        count("*").alias("matched_pings"),
        avg("speed_kmph").alias("avg_speed_kmph"),
        F.max("speed_kmph").alias("max_speed_kmph"),
        avg("offset_m").alias("avg_offset_m"),
    )
    return roads.join(match_stats, "segment_id", "left").select(
        *roads.columns,
        (col("length_km") * col("traversals")).alias("driven_km"),
        *zero_if_null("matched_pings"),
        *match_stats.columns[2:],
    )


def _interpolate_steps(stretches: DataFrame, cells_per_degree: int) -> DataFrame:
    """Split stretches into steps of at most one cell, each with its from/to cells and end point."""
    delta_lat = expr("latitude - prev_lat")
    delta_lon = expr("longitude - prev_lon")
    num_steps = ceil(greatest(F.abs(delta_lat), F.abs(delta_lon)) * cells_per_degree)

    def interpolate(step: Column) -> tuple[Column, Column]:
        fraction = step / col("_steps")
        return (
            col("prev_lat") + delta_lat * fraction,
            col("prev_lon") + delta_lon * fraction,
        )

    (lat, lon), step_start = interpolate(col("_step")), interpolate(col("_step") - 1)
    return (
        stretches.withColumn("_steps", greatest(num_steps, lit(1)))
        .withColumn("_step", explode(sequence(lit(1), "_steps")))
        .select(
            "vehicle_id",
            struct(*grid_cell(cells_per_degree, *step_start)).alias("from"),
            struct(*grid_cell(cells_per_degree, lat, lon)).alias("to"),
            lat.alias("lat"),
            lon.alias("lon"),
        )
    )


def _cell_id(cell_col: str) -> Column:
    return col(f"{cell_col}.cell_y").cast("long") * 2**32 + col(f"{cell_col}.cell_x")


def _find_junctions(centroids: DataFrame, cells_per_degree: int) -> DataFrame:
    """Map each cell to a junction: the highest-weight centroid within half a cell of its own."""
    junction_id = concat_ws(":", "cell.cell_y", "cell.cell_x").alias("id")
    junction_no = _cell_id("cell").alias("junction_no")
    candidate = struct("weight", junction_id, "lat", "lon", junction_no).alias("offer")
    neighbours = explode(neighbour_cells(NEIGHBOUR_OFFSETS)).alias("cell")
    candidates = centroids.select(candidate, "cell.*").select("offer", neighbours)
    distance_deg = hypot(expr("offer.lat - lat"), expr("offer.lon - lon"))
    return (
        centroids.join(disable_broadcast(candidates), "cell")
        .filter(distance_deg <= 0.5 / cells_per_degree)
        .groupBy("cell")
        .agg(F.max("offer").alias("junction"))
        .select(
            "cell",
            "junction.junction_no",
            "junction.id",
            "junction.lat",
            "junction.lon",
        )
    )


def _build_road_index(
    roads: DataFrame, cells_per_degree: int, radius_deg: float
) -> DataFrame:
    """Build a spatial index with one row per cell, holding the segments within ``radius_deg``.

    ``by_sector`` groups their geometry by heading sector. A segment is shuffled once per block it
    overlaps, and exploded into cells only after the shuffle.
    """
    east, north = _displacement_vector("from_lat", "from_lon", "to_lat", "to_lon")
    length = hypot(east, north)

    def get_cell_bounds(axis: str) -> list[Column]:
        endpoint_cols = (f"from_{axis}", f"to_{axis}")
        low = least(*endpoint_cols) - radius_deg
        high = greatest(*endpoint_cols) + radius_deg
        return [floor(bound * cells_per_degree).cast("int") for bound in (low, high)]

    def explode_blocks(axis: str) -> Column:
        first, last = (
            floor(cell / _BLOCK_CELLS).cast("int") for cell in get_cell_bounds(axis)
        )
        return explode(sequence(first, last))

    def explode_cells(axis: str, block_col: str) -> Column:
        (first, last), block_start = (
            get_cell_bounds(axis),
            col(block_col) * _BLOCK_CELLS,
        )
        first = greatest(first, block_start)
        last = least(last, block_start + _BLOCK_CELLS - 1)
        return explode(sequence(first, last))

    segment = struct(
        "segment_id",
        expr("(from_lat + to_lat) / 2").alias("mid_lat"),
        expr("(from_lon + to_lon) / 2").alias("mid_lon"),
        _longitude_scale("to_lat").alias("squeeze"),
        try_divide(east, length).alias("unit_east"),
        try_divide(north, length).alias("unit_north"),
        (length / 2).alias("half_length"),
    )
    by_sector = (
        when(col("way") == sector, col("segment")) for sector in range(_SECTORS)
    )
    return (
        roads.withColumn("block_y", explode_blocks("lat"))
        .withColumn("block_x", explode_blocks("lon"))
        # Set the partition count explicitly; Spark would size partitions before the cell explode.
        .repartition(shuffle_partitions(roads.sparkSession), "block_y", "block_x")
        .withColumns({"segment": segment, "way": _heading_sector(east, north)})
        .withColumn("cell_y", explode_cells("lat", "block_y"))
        .withColumn("cell_x", explode_cells("lon", "block_x"))
        .groupBy("block_y", "block_x", *CELL_COLUMNS)
        .agg(array(*map(collect_list, by_sector)).alias("by_sector"))
        .drop("block_y", "block_x")
    )


def _nearest_segment(segments: Column, max_offset_m: float) -> Column:
    """Return the ``offset_m`` and ``segment_id`` of the nearest segment within ``max_offset_m``.

    Reducing the array within the ping's row avoids exploding and sorting the candidates.
    """

    def keep_nearest(best: Column, segment: Column) -> Column:
        east = (col("longitude") - segment["mid_lon"]) * segment["squeeze"]
        north = col("latitude") - segment["mid_lat"]
        cross_track = east * segment["unit_north"] - north * segment["unit_east"]
        along_track = east * segment["unit_east"] + north * segment["unit_north"]
        overshoot = greatest(F.abs(along_track) - segment["half_length"], lit(0.0))
        offset_m = (
            sqrt(cross_track * cross_track + overshoot * overshoot) * _METRES_PER_DEGREE
        )
        candidate = struct(
            offset_m.alias("offset_m"), segment["segment_id"].alias("segment_id")
        )
        may_be_nearer = F.abs(cross_track) * _METRES_PER_DEGREE <= best["offset_m"]
        return when(may_be_nearer, least(best, candidate)).otherwise(best)

    null_id = lit(None).cast("string").alias("segment_id")
    return aggregate(
        segments, struct(lit(max_offset_m).alias("offset_m"), null_id), keep_nearest
    )


def _longitude_scale(lat: str) -> Column:
    """Return the length of a degree of longitude, in degrees of latitude."""
    return cos(radians(lat))


def _displacement_vector(
    from_lat: str, from_lon: str, lat: str, lon: str
) -> tuple[Column, Column]:
    """Return the east and north components of a short move, both in degrees of latitude."""
    return (col(lon) - col(from_lon)) * _longitude_scale(lat), col(lat) - col(from_lat)


def _heading_sector(east: Column, north: Column) -> Column:
    return pmod(floor(atan2(east, north) / math.tau * _SECTORS + 0.5), _SECTORS)
