"""Score trips against their route's baseline to detect outliers that fixed rules miss.

Four signals are computed, each higher for a more anomalous trip:

* ``detour``: log ratio of the distance driven to the straight-line distance from start to end.
* ``slowness``: log of the minutes taken per kilometre.
* ``standing``: fraction of the trip's time spent at speed zero.
* ``off_corridor``: smoothed fraction of its grid cells that no other trip on the route visited.

A route's baseline is its median, shrunk towards the fleet median when the route has few trips.
Medians are used throughout, so the baselines are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from odograph.functions.columns import is_finite, total
from odograph.functions.geo import (
    CELL_COLUMNS,
    grid_cell,
    haversine_km,
    is_valid_position,
)
from odograph.functions.states import is_on_trip, is_stationary
from odograph.functions.times import SECS_PER_MINUTE
from odograph.operators.movement import is_jump, add_segment_metrics, add_previous_ping
from odograph.operators.routes import ROUTE_KEYS
from odograph.operators.trips import deduplicate_plans
from odograph.primitives.joins import lookup
from odograph.primitives.quantiles import MAD_TO_SIGMA
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize

ANOMALY_SIGNALS = ("detour", "slowness", "standing", "off_corridor")

# Number of peer trips at which a route's median gets half the weight. Also the minimum number of
# trips a route needs for off_corridor to be computed.
_PRIOR_TRIPS = 5
# Lower bound on a signal's spread: smaller differences are noise, however uniform the route.
_MIN_SPREAD = 0.05
_CORRIDOR_CELLS_PER_DEGREE = 25
# Added to a trip's cell count, so that one outlying cell does not flag a short trip.
_PRIOR_CELLS = 8


def score_trips(
    pings: DataFrame,
    trips: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_score: float = 3.5,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Return one row per observed trip with its `ANOMALY_SIGNALS`, ``score`` and top signal.

    The score is the largest robust z-score of any signal against its baseline, floored at zero.
    Trips without planned cities are compared with each other.
    """
    signals = materialize(_compute_signals(pings, trips, rules, outline), "trip-signs")
    # Straight-line distance means little for trips within one city, so they are grouped separately.
    is_local = col("origin_city").eqNullSafe(col("destination_city")) & _has_route()
    values = signals.unpivot(
        ["trip_id", *ROUTE_KEYS, is_local.alias("is_local")],
        ANOMALY_SIGNALS,
        "sign",
        "value",
    )
    values = _with_smoothed_median(
        values.filter(is_finite("value")), col("value"), "normal"
    )
    deviation = col("value") - col("normal")
    values = _with_smoothed_median(
        materialize(values, "trip-normals"), F.abs(deviation), "spread"
    )
    z_score = deviation / greatest(col("spread") * MAD_TO_SIGMA, lit(_MIN_SPREAD))
    top_signals = values.groupBy("trip_id").agg(
        F.max(struct(z_score.alias("score"), "sign")).alias("w")
    )
    return signals.join(top_signals, "trip_id").select(
        *signals.columns,
        greatest("w.score", lit(0.0)).alias("score"),
        when(col("w.score") > 0, col("w.sign")).alias("main_sign"),
        (col("w.score") > max_score).alias("is_unusual"),
    )


def _has_route() -> Column:
    return col("origin_city").isNotNull() & col("destination_city").isNotNull()


def _compute_signals(
    pings: DataFrame, trips: DataFrame, rules: Rules, outline: DataFrame | None
) -> DataFrame:
    segments = add_segment_metrics(
        add_previous_ping(pings, outline=outline, _prev_trip="trip_id"), rules
    )
    is_valid_fix = is_valid_position() & ~is_jump(rules).eqNullSafe(True)
    # The segment ending at a trip's first ping precedes the trip, so it is excluded.
    is_same_trip = col("_prev_trip") == col("trip_id")
    gps_fix = when(is_valid_fix, struct("event_timestamp", "latitude", "longitude"))
    trip_cells = (
        segments.filter(is_on_trip())
        .withColumn("_fix", gps_fix)
        .groupBy(
            "trip_id",
            *grid_cell(_CORRIDOR_CELLS_PER_DEGREE, "_fix.latitude", "_fix.longitude"),
        )
        .agg(
            total(
                "dist_to_prev_km", is_same_trip & (col("time_to_prev_secs") > 0)
            ).alias("km"),
            total("time_to_prev_secs", is_same_trip).alias("secs"),
            total("time_to_prev_secs", is_same_trip & is_stationary()).alias(
                "standing_secs"
            ),
            F.min("_fix").alias("start"),
            F.max("_fix").alias("end"),
        )
    )
    routes = deduplicate_plans(trips).select("trip_id", *ROUTE_KEYS)
    trip_cells = materialize(lookup(trip_cells, routes, ["trip_id"]), "trip-cells")
    cell_counts = trip_cells.groupBy(*ROUTE_KEYS, *CELL_COLUMNS).agg(
        count("*").alias("visitors")
    )
    route_counts = trip_cells.groupBy(*ROUTE_KEYS).agg(
        count_distinct("trip_id").alias("route_trips")
    )
    start, end = F.min("start"), F.max("end")
    straight_km = haversine_km(
        start.latitude, start.longitude, end.latitude, end.longitude
    )
    km, secs = F.sum("km"), F.sum("secs")
    unshared_cells = count_if((col("visitors") == 1) & col("cell_y").isNotNull())
    has_corridor = _has_route() & (col("route_trips") >= _PRIOR_TRIPS)
    return (
        lookup(
            lookup(trip_cells, cell_counts, [*ROUTE_KEYS, *CELL_COLUMNS]),
            route_counts,
            ROUTE_KEYS,
        )
        .groupBy("trip_id", *ROUTE_KEYS, "route_trips")
        .agg(
            km.alias("distance_km"),
            secs.alias("duration_secs"),
            log((km + 1) / (straight_km + 1)).alias("detour"),
            log((secs / SECS_PER_MINUTE + 1) / (km + 1)).alias("slowness"),
            try_divide(F.sum("standing_secs"), secs).alias("standing"),
            when(has_corridor, unshared_cells / (count("cell_y") + _PRIOR_CELLS)).alias(
                "off_corridor"
            ),
        )
    )


def _with_smoothed_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the median of ``value`` per signal and route, shrunk towards the fleet median."""
    median = percentile_approx(value, 0.5, 1000)
    fleet_stats = df.groupBy("sign", "is_local").agg(median.alias("_fleet"))
    keys = ["sign", "is_local", *ROUTE_KEYS]
    route_stats = df.groupBy(*keys).agg(
        median.alias("_own"), (count("*") - 1).alias("_peers")
    )
    weight = col("_peers") / (col("_peers") + _PRIOR_TRIPS)
    smoothed = weight * col("_own") + (1 - weight) * col("_fleet")
    medians = lookup(route_stats, fleet_stats, ["sign", "is_local"]).select(
        *keys, smoothed.alias(output_col)
    )
    return lookup(df, medians, keys)
