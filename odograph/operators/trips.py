"""Trip plan deduplication, overlap detection and reconciliation with actual trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from odograph.functions.columns import total
from odograph.functions.states import is_moving, is_on_trip
from odograph.functions.times import date_key, descending_time_key, secs_between
from odograph.operators.cleaning import clean_trips
from odograph.primitives.intervals import (
    as_of_join,
    coverage_timeline,
    explode_time_blocks,
    join_candidate_periods,
)
from odograph.primitives.joins import flag_listed
from odograph.primitives.ranking import first_per_key

LATE_SECS = 900

_PLAN_ORDER = (
    "planned_start",
    "planned_end",
    "vehicle_id",
    "origin_city",
    "destination_city",
    "status",
)


def deduplicate_plans(trips: DataFrame) -> DataFrame:
    """Deduplicate plans by trip ID, keeping the row with the earliest planned start."""
    return first_per_key(clean_trips(trips), ["trip_id"], _PLAN_ORDER)


def filter_bookings(trips: DataFrame) -> DataFrame:
    """Return vehicle bookings: non-cancelled plans with a positive duration."""
    is_cancelled = col("status").eqNullSafe("CANCELLED")
    return (
        deduplicate_plans(trips)
        .filter(~is_cancelled & (col("planned_end") > col("planned_start")))
        .select("trip_id", "vehicle_id", "planned_start", "planned_end")
    )


def reconcile_plans(actuals: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per planned or actual trip, with its reconciliation outcome and delays."""
    plans = deduplicate_plans(trips).withColumnRenamed(
        "vehicle_id", "planned_vehicle_id"
    )
    actual_trips = actuals.withColumnRenamed("vehicle_id", "actual_vehicle_id")
    outcome = (
        when(isnull("planned_vehicle_id"), "UNPLANNED")
        .when(isnull("actual_vehicle_id"), "NOT_DRIVEN")
        .when(col("planned_vehicle_id") != col("actual_vehicle_id"), "OTHER_VEHICLE")
        .otherwise("MATCHED")
    )
    return plans.join(actual_trips, "trip_id", "full").select(
        "trip_id",
        outcome.alias("outcome"),
        "planned_vehicle_id",
        "actual_vehicle_id",
        "origin_city",
        "destination_city",
        "status",
        "planned_start",
        "planned_end",
        "actual_start",
        "actual_end",
        "actual_distance_km",
        secs_between("actual_start", "actual_end").alias("actual_secs"),
        secs_between("planned_start", "actual_start").alias("start_delay_secs"),
        secs_between("planned_end", "actual_end").alias("end_delay_secs"),
    )


def overlapping_plans(trips: DataFrame) -> DataFrame:
    """Find pairs of overlapping bookings for the same vehicle.

    Two intervals overlap if and only if the later start falls within the other interval, so each
    start is only compared with bookings close in time, not with all of the vehicle's bookings.
    """
    bookings = filter_bookings(trips)
    other_bookings = bookings.toDF("other_id", "vehicle_id", "other_start", "other_end")
    time_blocks = explode_time_blocks(other_bookings, "other_start", "other_end")
    start = col("planned_start")
    other_start = col("other_start")
    is_later = (start > other_start) | (
        (start == other_start) & expr("trip_id > other_id")
    )
    return (
        join_candidate_periods(bookings, time_blocks, ["vehicle_id"], "planned_start")
        .filter(is_later & (start < col("other_end")))
        .select(
            least("trip_id", "other_id").alias("trip_id_a"),
            greatest("trip_id", "other_id").alias("trip_id_b"),
            "vehicle_id",
            start.alias("overlap_start"),
            least("planned_end", "other_end").alias("overlap_end"),
        )
    )


def match_untagged_pings(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the bookings covering each ping without a trip ID and match the latest to start."""
    priority = struct(descending_time_key("planned_start").alias("recency"), "trip_id")
    timeline = coverage_timeline(
        filter_bookings(trips), ["vehicle_id"], "planned_start", "planned_end", priority
    )
    untagged = pings.filter(~is_on_trip()).select(
        "event_id", "vehicle_id", "event_timestamp"
    )
    return as_of_join(
        untagged, timeline, ["vehicle_id"], "event_timestamp", "since"
    ).select(
        *untagged.columns,
        coalesce("cover_count", lit(0)).alias("candidate_count"),
        col("best_cover.trip_id").alias("matched_trip_id"),
    )


def off_trip_usage(metrics: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute daily distance driven with no trip ID (untagged) or an ID with no matching plan."""
    per_trip = (
        metrics.filter(is_moving())
        .groupBy(date_key("event_timestamp").alias("date_id"), "vehicle_id", "trip_id")
        .agg(
            total("dist_to_prev_km").alias("km"),
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
    )
    is_unplanned = ~col("_planned")
    return (
        flag_listed(per_trip, clean_trips(trips), ["trip_id"], "_planned")
        .groupBy("date_id", "vehicle_id")
        .agg(
            total("km", ~is_on_trip()).alias("untagged_km"),
            total("km", is_on_trip() & is_unplanned).alias("unplanned_km"),
            total("km").alias("moving_km"),
            F.min(when(is_unplanned, col("first"))).alias("first_time"),
            F.max(when(is_unplanned, col("last"))).alias("last_time"),
        )
        .filter(col("first_time").isNotNull())
    )
