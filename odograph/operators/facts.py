"""Anomaly, trip and daily fact tables. Each summary is a single pass of conditional aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from odograph.functions.columns import first_by, round_scaled, total
from odograph.functions.states import is_idle, is_on_trip, is_running, is_stopped
from odograph.functions.times import (
    SECS_PER_HOUR,
    SECS_PER_MINUTE,
    date_key,
    hour_key,
    weekday_key,
)
from odograph.operators.anomalies import (
    ANOMALY_COLUMNS,
    EXCESSIVE_IDLING,
    GPS_JUMP,
    is_anomaly_type,
    assign_idling_ids,
)
from odograph.operators.cleaning import clean_trips
from odograph.operators.movement import PING_ORDER, is_jump
from odograph.primitives.joins import flag_listed, lookup, union_by_name
from odograph.primitives.ordering import Ordering
from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import TRIP_SUMMARY

VEHICLE_DAY_KEYS = ["date_id", "vehicle_id"]

_ANOMALY_ORDER = Ordering((), ("start_time", "anomaly_type", "event_id", "severity"))


def fact_anomaly_events(anomalies: DataFrame) -> DataFrame:
    """Number detected anomalies from 1 in time order and add their calendar keys.

    ``anomalies`` is scanned several times, so it should be materialized.
    """
    idling = assign_idling_ids(anomalies.filter(is_anomaly_type(EXCESSIVE_IDLING)))
    return assign_anomaly_ids(
        anomalies.filter(~is_anomaly_type(EXCESSIVE_IDLING)).unionByName(idling)
    )


def assign_anomaly_ids(anomalies: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign sequential ids in time order, starting at ``id_offset + 1``, and add calendar keys."""
    return _ANOMALY_ORDER.numbered(anomalies, "anomaly_id").select(
        (col("anomaly_id") + id_offset).alias("anomaly_id"),
        *ANOMALY_COLUMNS,
        date_key("start_time").alias("date_id"),
        hour_key("start_time").alias("hour_of_day"),
        weekday_key("start_time").alias("day_of_week"),
    )


def trip_totals(metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Compute unrounded aggregates per trip and ``group_cols``, mergeable by `combine_trip_totals`."""
    return metrics.groupBy("trip_id", *group_cols).agg(
        first_by(PING_ORDER, "vehicle_id", "driver_id").alias("first_ping"),
        F.min("event_timestamp").alias("actual_start"),
        F.max("event_timestamp").alias("actual_end"),
        F.max("speed_kmph").alias("top_speed"),
        total("dist_to_prev_km").alias("distance_km"),
        total("speed_kmph").alias("speed_sum"),
        count("*").alias("ping_count"),
        total("time_to_prev_secs", is_idle()).alias("idle_secs"),
        count_if(is_stopped()).alias("stoppage_count"),
    )


def combine_trip_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial `trip_totals` aggregates into one row per trip."""
    sum_cols = ["distance_km", "speed_sum", "ping_count", "idle_secs", "stoppage_count"]
    return partial_totals.groupBy("trip_id").agg(
        *(F.min(name).alias(name) for name in ("first_ping", "actual_start")),
        *(F.max(name).alias(name) for name in ("actual_end", "top_speed")),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def trip_actuals(totals: DataFrame) -> DataFrame:
    """Compute the final, rounded measures per trip. ``stoppage_count`` counts pings, not stops."""
    return totals.filter(is_on_trip()).select(
        "trip_id",
        "first_ping.vehicle_id",
        "first_ping.driver_id",
        "actual_start",
        "actual_end",
        round_scaled("distance_km", 3).alias("actual_distance_km"),
        round_scaled(col("speed_sum") / col("ping_count"), 2).alias("avg_speed"),
        round_scaled("top_speed", 2).alias("max_speed"),
        round_scaled(col("idle_secs") / SECS_PER_MINUTE, 2).alias("idle_time_mins"),
        "stoppage_count",
    )


def attach_trip_plan(actuals: DataFrame, trips: DataFrame) -> DataFrame:
    """Join each observed trip to all plans with its id. Plan columns are null if none matches.

    Equivalent to a left join, but built on an inner join, since only that can split a skewed
    trip id with a very large number of plans.
    """
    plans = clean_trips(trips).drop("vehicle_id")
    planned = lookup(actuals, plans, ["trip_id"], "inner")
    unplanned = flag_listed(actuals, plans, ["trip_id"], "_planned").filter(
        ~col("_planned")
    )
    return union_by_name([planned, unplanned]).select(*TRIP_SUMMARY.names)


def fact_trip_summary(metrics: DataFrame, trips: DataFrame) -> DataFrame:
    """Summarize each observed trip's times, distance, speeds, idling and stoppages with its plan."""
    return attach_trip_plan(trip_actuals(trip_totals(metrics)), trips)


def daily_activity(metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate distance, hours, speeds, trips and any ``extra_aggs`` per date and vehicle.

    An overnight gap counts as running time if the morning's first ping has the engine on, so hours
    may exceed 24.
    """

    def sum_hours(condition: Column) -> Column:
        return round_scaled(total("time_to_prev_secs", condition) / SECS_PER_HOUR, 3)

    return metrics.groupBy(
        date_key("event_timestamp").alias("date_id"), "vehicle_id"
    ).agg(
        round_scaled(total("dist_to_prev_km"), 3).alias("total_distance_km"),
        sum_hours(is_running()).alias("running_hours"),
        sum_hours(is_idle()).alias("idle_hours"),
        round_scaled(avg("speed_kmph"), 2).alias("avg_speed"),
        round_scaled(F.max("speed_kmph"), 2).alias("max_speed"),
        count_distinct("trip_id").alias("trip_count"),
        *extra_aggs,
    )


def daily_anomaly_count(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per vehicle and date. An episode is attributed to its start date."""
    by_day = anomalies.groupBy(date_key("start_time").alias("date_id"), "vehicle_id")
    return by_day.agg(count("*").alias("anomaly_count"))


def fact_daily_vehicle_summary(
    metrics: DataFrame, anomalies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return `daily_activity` with an anomaly count for each vehicle-day that has a ping."""
    # Count GPS jumps in the same pass so an unmaterialized ``anomalies`` does not re-sort tracks.
    activity = daily_activity(metrics, count_if(is_jump(rules)).alias("_jumps"))
    non_jump_counts = daily_anomaly_count(anomalies.filter(~is_anomaly_type(GPS_JUMP)))
    return (
        activity.join(non_jump_counts, VEHICLE_DAY_KEYS, "left")
        .withColumn("anomaly_count", coalesce("anomaly_count", lit(0)) + col("_jumps"))
        .drop("_jumps")
    )
