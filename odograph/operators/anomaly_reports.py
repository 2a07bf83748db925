"""Dashboard aggregates of anomalies by vehicle, time and location. Rows are not deduplicated."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    inline,
    lit,
    try_divide,
    when,
)

from odograph.functions.columns import zero_if_null
from odograph.functions.geo import (
    CELL_COLUMNS,
    NEIGHBOUR_OFFSETS,
    neighbour_cells,
    grid_cell,
    is_valid_position,
)
from odograph.functions.times import hour_key, weekday_key
from odograph.operators.anomalies import (
    EXCESSIVE_IDLING,
    GPS_JUMP,
    OVERSPEEDING,
    is_anomaly_type,
)
from odograph.operators.dimensions import attach_vehicle_details
from odograph.primitives.joins import lookup, union_by_name
from odograph.primitives.ranking import top_per_key
from odograph.scratch import materialize


def top_anomaly_vehicles(
    anomalies: DataFrame, fleet: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top vehicles per customer and anomaly type, with their share of its anomalies."""
    per_vehicle = anomalies.groupBy("vehicle_id", "anomaly_type").agg(
        count("*").alias("anomaly_count"),
        count_if(col("severity") == "HIGH").alias("high_count"),
    )
    enriched = materialize(
        attach_vehicle_details(per_vehicle, fleet, "customer_id"), "vehicle-anomalies"
    )
    keys = ["customer_id", "anomaly_type"]
    order_by = [desc("anomaly_count"), desc("high_count"), "vehicle_id"]
    totals = enriched.groupBy(*keys).agg(F.sum("anomaly_count").alias("_all"))
    return lookup(
        top_per_key(enriched, keys, order_by, top_n, "rank_no"), totals, keys
    ).select(
        *keys,
        "rank_no",
        "vehicle_id",
        "anomaly_count",
        "high_count",
        (col("anomaly_count") / col("_all")).alias("customer_share"),
    )


def hour_heatmap(anomalies: DataFrame, pings: DataFrame) -> DataFrame:
    """Count anomalies and pings for each of the 168 hours of the week."""
    keys = ["day_of_week", "hour_of_day"]

    def group_by_hour_of_week(df: DataFrame, time_col: str) -> GroupedData:
        return df.groupBy(
            weekday_key(time_col).alias(keys[0]), hour_key(time_col).alias(keys[1])
        )

    all_hours = (
        pings.sparkSession.range(7 * 24)
        .selectExpr("id div 24 - 1", "id % 24")
        .toDF(*keys)
    )
    anomaly_counts = group_by_hour_of_week(anomalies, "start_time").agg(
        count_if(is_anomaly_type(OVERSPEEDING)).alias("overspeed_count"),
        count_if(is_anomaly_type(GPS_JUMP)).alias("jump_count"),
        count_if(is_anomaly_type(EXCESSIVE_IDLING)).alias("idling_count"),
    )
    ping_counts = group_by_hour_of_week(pings, "event_timestamp").agg(
        count("*").alias("ping_count")
    )
    scaled_count = expr("1000 * (overspeed_count + jump_count + idling_count)")
    return (
        all_hours.join(anomaly_counts, keys, "left")
        .join(ping_counts, keys, "left")
        .select(
            *keys,
            *zero_if_null(
                "overspeed_count", "jump_count", "idling_count", "ping_count"
            ),
        )
        .withColumn("anomalies_per_1000_pings", try_divide(scaled_count, "ping_count"))
    )


def anomaly_cube(anomalies: DataFrame, vehicle_details: DataFrame) -> DataFrame:
    """Aggregate anomalies over every subset of industry, vehicle type, anomaly type and severity.

    ``total_mask`` is the grouping id, with a bit set for each rolled-up column (8 for industry down
    to 1 for severity), which distinguishes subtotals from real nulls. Rows are pre-aggregated per
    vehicle before the cube expands them into 16 grouping sets.
    """
    dimensions = ["industry", "vehicle_type", "anomaly_type", "severity"]
    per_vehicle = anomalies.groupBy("vehicle_id", "anomaly_type", "severity").agg(
        count("*").alias("_count"), F.sum("duration_secs").alias("_secs")
    )
    return (
        attach_vehicle_details(per_vehicle, vehicle_details, "industry", "vehicle_type")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            F.sum("_count").alias("anomaly_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            F.sum("_secs").alias("duration_secs"),
        )
        .select(
            "total_mask", *dimensions, "anomaly_count", "vehicle_count", "duration_secs"
        )
    )


def hotspot_cells(
    anomalies: DataFrame, pings: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count anomalies per type and grid cell, with the neighbourhood total and the ping count."""
    keys = ["anomaly_type", *CELL_COLUMNS]
    anomaly_counts = (
        anomalies.filter(is_valid_position("lat", "long"))
        .groupBy("anomaly_type", *grid_cell(cells_per_degree, "lat", "long"))
        .agg(
            count("*").alias("anomaly_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        )
    )
    anomaly_counts = materialize(anomaly_counts, "hotspots")
    nearby_counts = (
        anomaly_counts.select(
            "anomaly_type", "anomaly_count", inline(neighbour_cells(NEIGHBOUR_OFFSETS))
        )
        .groupBy(*keys)
        .agg(F.sum("anomaly_count").alias("nearby_count"))
    )
    ping_counts = (
        pings.filter(is_valid_position())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(count("*").alias("ping_count"))
    )
    return (
        anomaly_counts.join(nearby_counts, keys)
        .join(ping_counts, CELL_COLUMNS)
        .select(*keys, "anomaly_count", "vehicle_count", "nearby_count", "ping_count")
        .withColumn("anomalies_per_ping", col("anomaly_count") / col("ping_count"))
    )


def anomaly_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the anomalies ADDED or WITHDRAWN between two builds, with their counts in both.

    Generated ids are not stable across builds, so anomalies are compared by natural key. An idle
    episode that grows is withdrawn in its old form and added in its new one.
    """
    natural_key = [
        "vehicle_id",
        "anomaly_type",
        "severity",
        "start_time",
        "end_time",
        "duration_secs",
    ]
    combined = union_by_name(
        df.select(*natural_key, lit(is_new).alias("_is_new"))
        for df, is_new in ((old, False), (new, True))
    )
    count_diff = col("new_count") - col("old_count")
    return (
        combined.groupBy(*natural_key)
        .agg(
            count_if(~col("_is_new")).alias("old_count"),
            count_if("_is_new").alias("new_count"),
        )
        .filter(count_diff != 0)
        .withColumn("change_type", when(count_diff > 0, "ADDED").otherwise("WITHDRAWN"))
    )
