"""Fleet reports built on the daily vehicle summary, whose measures are already rounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    trunc,
    try_divide,
    unix_date,
)

from odograph.functions.columns import zero_if_null
from odograph.functions.times import date_from_key
from odograph.operators.dimensions import attach_vehicle_details
from odograph.primitives.quantiles import robust_scores

ACTIVE_KM = 1.0


def is_active() -> Column:
    """Return whether the vehicle covered at least `ACTIVE_KM` that day."""
    return col("total_distance_km") >= ACTIVE_KM


def observed_dates(daily: DataFrame) -> Column:
    """Collect distinct ``date_id`` values into an array, bounded by the number of calendar days."""
    return daily.agg(collect_set("date_id")).scalar()


def customer_weekly_kpis(daily: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate activity, idling and anomaly rate per customer and week.

    Vehicles without a customer are grouped under a null ``customer_id``.
    """
    week_start = trunc(date_from_key("date_id"), "week").alias("week_start")
    return (
        attach_vehicle_details(daily, directory, "customer_id", "customer_name")
        .groupBy("customer_id", week_start, "customer_name")
        .agg(
            count_distinct("vehicle_id").alias("vehicle_count"),
            count("*").alias("vehicle_days"),
            F.sum("total_distance_km").alias("distance_km"),
            *(
                F.sum(name).alias(name)
                for name in ("running_hours", "idle_hours", "anomaly_count")
            ),
        )
        .withColumns(
            {
                "idle_share": try_divide("idle_hours", "running_hours"),
                "anomalies_per_100km": try_divide(
                    col("anomaly_count") * 100, "distance_km"
                ),
            }
        )
    )


def fleet_utilization(daily: DataFrame, fleet: DataFrame) -> DataFrame:
    """Count active, inactive and non-reporting vehicles per observed date and vehicle type."""
    expected = (
        fleet.groupBy("vehicle_type")
        .agg(count("*").alias("fleet_size"))
        .withColumn("date_id", observed_dates(daily))
        .withColumn("date_id", explode("date_id"))
    )
    reported = (
        attach_vehicle_details(daily, fleet, "vehicle_type", how="inner")
        .groupBy("date_id", "vehicle_type")
        .agg(
            count_if(is_active()).alias("active_vehicles"),
            count_if(~is_active()).alias("standing_vehicles"),
        )
    )
    count_cols = zero_if_null("active_vehicles", "standing_vehicles")
    return (
        expected.join(reported, ["date_id", "vehicle_type"], "left")
        .select("date_id", "vehicle_type", "fleet_size", *count_cols)
        .withColumn(
            "silent_vehicles", expr("fleet_size - active_vehicles - standing_vehicles")
        )
        .withColumn("utilization", col("active_vehicles") / col("fleet_size"))
    )


def rolling_week_metrics(daily: DataFrame) -> DataFrame:
    """Compute rolling 7-day metrics and cumulative distance per vehicle.

    Each window partition holds only one row per day.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("_day")
    week_window = vehicle_window.rangeBetween(-6, 0)
    return daily.withColumn("_day", unix_date(date_from_key("date_id"))).select(
        "date_id",
        "vehicle_id",
        count("*").over(week_window).alias("days_7d"),
        F.sum("total_distance_km").over(week_window).alias("distance_7d_km"),
        F.sum("idle_hours").over(week_window).alias("idle_7d_hours"),
        F.sum("anomaly_count").over(week_window).alias("anomalies_7d"),
        F.sum("total_distance_km").over(vehicle_window).alias("odometer_km"),
        F.sum("total_distance_km")
        .over(vehicle_window.rangeBetween(-7, -7))
        .alias("week_ago_km"),
    )


def unusual_vehicle_days(
    daily: DataFrame, fleet: DataFrame, max_score: float = 3.5
) -> DataFrame:
    """Find outliers in daily distance or idle time, relative to the vehicle type's median."""
    observations = attach_vehicle_details(
        daily, fleet, "vehicle_type", how="inner"
    ).unpivot(
        ["date_id", "vehicle_id", "vehicle_type"],
        ["total_distance_km", "idle_hours"],
        "measure",
        "observed_value",
    )
    return (
        robust_scores(observations, ["vehicle_type", "measure"], "observed_value")
        .filter(F.abs("score") > max_score)
        .select(
            "date_id",
            "vehicle_id",
            "measure",
            "vehicle_type",
            "observed_value",
            "typical_value",
            "score",
        )
    )
