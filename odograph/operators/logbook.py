"""Reconstruction of each vehicle's stop-to-stop journeys from its GPS track alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from odograph.functions.columns import total
from odograph.functions.states import is_stationary
from odograph.functions.times import secs_between
from odograph.operators.movement import VEHICLE_TRACK, add_segment_metrics
from odograph.primitives.joins import lookup
from odograph.primitives.ordering import Ordering, running_sum
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize

_RUN_KEYS = ["vehicle_id", "run_no"]
_JOURNEY_KEYS = ["vehicle_id", "journey_no"]
_FIX_COLUMNS = (
    "ping_no",
    "event_timestamp",
    "latitude",
    "longitude",
    "dist_to_prev_km",
)


def vehicle_journeys(
    pings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_dwell_secs: int = 300,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Split each track into journeys at stops lasting at least ``min_dwell_secs``.

    A journey spans from one stop's last ping to the next stop's first, and is labelled with its
    most frequent trip id. If either stop is missing, the track's first or last ping is used instead
    and the journey is marked incomplete.
    """
    partial_runs = materialize(
        _aggregate_runs_by_trip(pings, rules, outline), "run-parts"
    )
    dwell_secs = secs_between("first.event_timestamp", "last.event_timestamp")
    runs = (
        partial_runs.groupBy(*_RUN_KEYS, "standing")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            total("km").alias("km"),
        )
        .withColumn("is_stop", col("standing") & (dwell_secs >= min_dwell_secs))
    )
    is_stop = col("is_stop")
    ended_count = col("journeys_ended")
    arrival_count = running_sum((is_stop & (col("run_no") > 1)).cast("int"))
    runs = Ordering(("vehicle_id",), ("run_no",)).running(
        runs, journeys_ended=arrival_count
    )

    # A stop belongs to both the preceding and the following journey.
    journey_numbers = when(is_stop, array(ended_count, ended_count + 1)).otherwise(
        array(ended_count + 1)
    )
    is_arrival = col("journey_no") == ended_count
    distance_km = when(is_arrival, col("first.dist_to_prev_km")).when(
        ~is_stop, col("km")
    )
    journeys = (
        runs.withColumn("journey_no", explode(journey_numbers))
        .groupBy(*_JOURNEY_KEYS)
        .agg(
            F.min(when(is_stop, col("last")).otherwise(col("first"))).alias("start"),
            F.max(when(is_stop, col("first")).otherwise(col("last"))).alias("end"),
            total(distance_km).alias("distance_km"),
            (count_if(is_stop) == 2).alias("is_complete"),
            bool_and("standing").alias("never_moved"),
        )
        .filter(~col("never_moved"))
    )
    endpoint_cols = [
        col(f"{endpoint}.{field}").alias(f"{endpoint}_{name}")
        for endpoint in ("start", "end")
        for field, name in zip(_FIX_COLUMNS[1:], ("time", "latitude", "longitude"))
    ]
    return journeys.join(
        _most_frequent_trips(partial_runs, runs), _JOURNEY_KEYS, "left"
    ).select(*_JOURNEY_KEYS, *endpoint_cols, "distance_km", "trip_id", "is_complete")


def _aggregate_runs_by_trip(
    pings: DataFrame, rules: Rules, outline: DataFrame | None
) -> DataFrame:
    """Aggregate each run of consecutive stationary or moving pings into one row per trip id."""
    slices = VEHICLE_TRACK.slices_of(pings, outline)
    lagged = slices.with_previous(
        pings.withColumn("standing", is_stationary()),
        prev_lat="latitude",
        prev_lon="longitude",
        prev_ts="event_timestamp",
        stood="standing",
    )
    starts_run = (~col("standing").eqNullSafe(col("stood"))).cast("int")
    track = slices.with_running(
        lagged, ping_no=running_sum(lit(1)), run_no=running_sum(starts_run)
    )
    return (
        add_segment_metrics(track, rules)
        .groupBy(*_RUN_KEYS, "standing", "trip_id")
        .agg(
            F.min(struct(*_FIX_COLUMNS)).alias("first"),
            F.max(struct(*_FIX_COLUMNS)).alias("last"),
            total("dist_to_prev_km").alias("km"),
            count("*").alias("pings"),
        )
    )


def _most_frequent_trips(partial_runs: DataFrame, runs: DataFrame) -> DataFrame:
    journey_runs = runs.filter("NOT is_stop").selectExpr(
        *_RUN_KEYS, "journeys_ended + 1 AS journey_no"
    )
    return (
        lookup(
            partial_runs.filter("trip_id IS NOT NULL"), journey_runs, _RUN_KEYS, "inner"
        )
        .groupBy(*_JOURNEY_KEYS, "trip_id")
        .agg(F.sum("pings").alias("pings"))
        .groupBy(*_JOURNEY_KEYS)
        .agg(F.min(struct(-col("pings"), "trip_id"))["trip_id"].alias("trip_id"))
    )
