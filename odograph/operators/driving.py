"""Driver safety, session and usage reports, attributed by ping rather than by master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    substr,
    when,
)

from odograph.functions.columns import total
from odograph.functions.states import is_moving
from odograph.operators.anomalies import EXCESSIVE_IDLING, OVERSPEEDING, is_anomaly_type
from odograph.operators.cleaning import drop_incomplete_rows
from odograph.primitives.graphs import connected_components
from odograph.primitives.joins import flag_listed, lookup, union_by_name
from odograph.primitives.quantiles import rank_descending
from odograph.primitives.sessions import aggregate_bursts, number_sessions, session_span
from odograph.scratch import materialize


def safety_scorecard(
    metrics: DataFrame, anomalies: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Rank drivers by overspeeding and excessive idling per 100 km. The rate is null under 1 km."""
    violations = anomalies.filter(
        is_anomaly_type(OVERSPEEDING) | is_anomaly_type(EXCESSIVE_IDLING)
    )
    driver_events = union_by_name(
        [
            metrics.select("driver_id", "dist_to_prev_km"),
            violations.select("driver_id", "anomaly_type"),
        ]
    )
    rate = expr("try_divide(100 * (overspeed_count + idling_count), distance_km)")
    scores = (
        drop_incomplete_rows(driver_events, ["driver_id"])
        .groupBy("driver_id")
        .agg(
            total("dist_to_prev_km").alias("distance_km"),
            count_if(is_anomaly_type(OVERSPEEDING)).alias("overspeed_count"),
            count_if(is_anomaly_type(EXCESSIVE_IDLING)).alias("idling_count"),
        )
        .withColumn("events_per_100km", when(col("distance_km") >= 1, rate))
    )
    ranked = rank_descending(
        materialize(scores, "scores"), "events_per_100km", "risk_rank"
    )
    driver_names = drivers.groupBy("driver_id").agg(
        F.min("driver_name").alias("driver_name")
    )
    return ranked.join(driver_names, "driver_id", "left").select(
        "driver_id", "driver_name", *ranked.columns[1:]
    )


def driving_sessions(
    pings: DataFrame, break_secs: int = 1800, max_secs: int = 7200
) -> DataFrame:
    """Sessionize moving pings per driver, across vehicles, splitting on gaps over ``break_secs``."""
    moving = drop_incomplete_rows(pings, ["driver_id"]).filter(is_moving())
    vehicle_bursts = aggregate_bursts(
        moving, ["driver_id", "vehicle_id"], "event_timestamp", break_secs
    )
    burst_keys = ["driver_id", "burst_no"]
    sessionized = number_sessions(
        vehicle_bursts.groupBy(*burst_keys).agg(*session_span()),
        ["driver_id"],
        break_secs,
        "spell_no",
    )
    return (
        lookup(vehicle_bursts, sessionized.select(*burst_keys, "spell_no"), burst_keys)
        .groupBy("driver_id", "spell_no")
        .agg(*session_span(), count_distinct("vehicle_id").alias("vehicle_count"))
        .withColumn("is_too_long", col("duration_secs") > max_secs)
    )


def vehicle_usage(metrics: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate usage per vehicle-driver pair and check it against assignments in ``drivers``."""
    pair_keys = ["vehicle_id", "driver_id"]
    usage = metrics.groupBy(*pair_keys).agg(
        count("*").alias("ping_count"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        total("dist_to_prev_km").alias("distance_km"),
    )
    assignment = (
        when(isnull("driver_id"), "NO_DRIVER")
        .when(~col("_known"), "UNKNOWN_DRIVER")
        .when(col("_assigned"), "ASSIGNED")
        .otherwise("NOT_ASSIGNED")
    )
    return (
        usage.transform(flag_listed, drivers, ["driver_id"], "_known")
        .transform(flag_listed, drivers, pair_keys, "_assigned")
        .select(*pair_keys, assignment.alias("assignment"), *usage.columns[2:])
    )


def vehicle_pools(pings: DataFrame) -> DataFrame:
    """Group vehicles connected by shared drivers, using the smallest vehicle id as ``pool_id``."""
    # Prefixes prevent id collisions and ensure each component's smallest node is a vehicle.
    vehicle_prefix, driver_prefix = "0", "1"
    vehicle_node = concat(lit(vehicle_prefix), "vehicle_id")
    driver_node = concat(lit(driver_prefix), "driver_id")
    edges = pings.select(vehicle_node, coalesce(driver_node, vehicle_node)).distinct()
    components = connected_components(edges)
    is_vehicle = col("node").startswith(vehicle_prefix)
    pool_sizes = components.groupBy("root").agg(
        count_if(is_vehicle).alias("pool_vehicles"),
        count_if(~is_vehicle).alias("pool_drivers"),
    )
    return lookup(components.filter(is_vehicle), pool_sizes, ["root"]).select(
        substr("node", lit(2)).alias("vehicle_id"),
        substr("root", lit(2)).alias("pool_id"),
        "pool_vehicles",
        "pool_drivers",
    )
