"""Sessionization of pings into idle episodes, state intervals, overspeed episodes and stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from odograph.functions.columns import first_by, total
from odograph.functions.severity import overspeed_severity
from odograph.functions.states import (
    is_idle,
    is_stationary,
    is_engine_off,
    vehicle_state,
)
from odograph.functions.times import secs_between
from odograph.operators.dimensions import attach_speed_limit
from odograph.operators.movement import PING_ORDER, VEHICLE_TRACK, add_segment_metrics
from odograph.primitives.joins import lookup
from odograph.primitives.ordering import RunningAggregate, running_sum
from odograph.primitives.sessions import (
    burst_no,
    aggregate_bursts,
    number_sessions,
    session_span,
)
from odograph.rules import DEFAULT_RULES, Rules


def idle_episodes(
    pings: DataFrame, rules: Rules = DEFAULT_RULES, *group_cols: str
) -> DataFrame:
    """Sessionize idle pings into episodes using ``rules.idle_gap_secs``, with no minimum duration.

    Non-idle pings are ignored, so driving between two idle pings does not end an episode. An
    episode never spans different values of ``group_cols``.
    """
    keys = ["vehicle_id", *group_cols]
    detail_cols = ["driver_id", "trip_id", "latitude", "longitude"]
    idle_bursts = aggregate_bursts(
        pings.filter(is_idle()),
        keys,
        "event_timestamp",
        rules.idle_gap_secs,
        count("*").alias("ping_count"),
        first_by(PING_ORDER, *detail_cols).alias("_first"),
    )
    return (
        number_sessions(idle_bursts, keys, rules.idle_gap_secs, "episode_no")
        .groupBy(*keys, "episode_no")
        .agg(
            *session_span(),
            F.sum("ping_count").alias("ping_count"),
            F.min("_first").alias("_first"),
        )
        .select("*", *(f"_first.{name}" for name in detail_cols))
        .drop("_first")
    )


def label_idle_pings(pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return idle pings labelled with their ``episode_no`` from `idle_episodes`."""
    idle_pings = pings.filter(is_idle())
    gap_secs = rules.idle_gap_secs
    idle_bursts = aggregate_bursts(
        idle_pings, ["vehicle_id"], "event_timestamp", gap_secs
    )
    sessionized = number_sessions(idle_bursts, ["vehicle_id"], gap_secs, "episode_no")
    with_burst_no = idle_pings.select("*", burst_no("event_timestamp", gap_secs))
    labelled = lookup(with_burst_no, sessionized, ["vehicle_id", "burst_no"])
    return labelled.select(*pings.columns, "episode_no")


def state_intervals(
    pings: DataFrame, rules: Rules = DEFAULT_RULES, outline: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of a vehicle's consecutive pings in the same state."""
    slices = VEHICLE_TRACK.slices_of(pings, outline)
    lagged = slices.with_previous(
        pings.withColumn("state", vehicle_state()),
        prev_lat="latitude",
        prev_lon="longitude",
        prev_ts="event_timestamp",
        prev_state="state",
    )
    state_changed = ~col("state").eqNullSafe(col("prev_state"))
    return (
        add_segment_metrics(
            slices.with_running(lagged, interval_no=_run_number(state_changed)), rules
        )
        .groupBy("vehicle_id", "interval_no", "state")
        .agg(
            *_run_aggregates(),
            total("time_to_prev_secs").alias("credited_secs"),
            total("dist_to_prev_km").alias("distance_km"),
        )
    )


def overspeed_episodes(
    pings: DataFrame,
    fleet: DataFrame,
    rules: Rules = DEFAULT_RULES,
    gap_secs: int = 300,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Group overspeed pings into episodes, ended by a non-speeding ping or a gap over ``gap_secs``."""
    flagged = attach_speed_limit(pings, fleet, rules).withColumn(
        "_over", col("speed_kmph") > col("limit_kmph")
    )
    slices = VEHICLE_TRACK.slices_of(flagged, outline)
    lagged = slices.with_previous(
        flagged, _last_over=when(col("_over"), col("event_timestamp"))
    )
    continues_episode = (
        secs_between("_last_over", "event_timestamp") <= gap_secs
    ).eqNullSafe(True)
    return (
        slices.with_running(
            lagged.filter("_over"), episode_no=_run_number(~continues_episode)
        )
        .groupBy("vehicle_id", "episode_no")
        .agg(
            first_by(PING_ORDER, "driver_id")["driver_id"].alias("driver_id"),
            *_run_aggregates(),
            F.max("limit_kmph").alias("limit_kmph"),
            F.max("speed_kmph").alias("max_speed"),
        )
        .withColumn("severity", overspeed_severity("max_speed", rules))
    )


def vehicle_stops(
    pings: DataFrame, min_dwell_secs: int = 300, outline: DataFrame | None = None
) -> DataFrame:
    """Return stationary runs lasting at least ``min_dwell_secs``, located at their first ping."""
    flagged = pings.withColumns({"_standing": is_stationary(), "_off": is_engine_off()})
    slices = VEHICLE_TRACK.slices_of(pings, outline)
    stationary = slices.with_previous(flagged, _stood="_standing").filter("_standing")
    return (
        slices.with_running(
            stationary, _stop_no=_run_number(~col("_stood").eqNullSafe(True))
        )
        .groupBy("vehicle_id", "_stop_no")
        .agg(
            *_run_aggregates(),
            first_by(PING_ORDER, "trip_id", "latitude", "longitude").alias("_first"),
            (count_if("_off") > 0).alias("engine_off"),
        )
        .select(
            "vehicle_id",
            "start_time",
            "end_time",
            secs_between("start_time", "end_time").alias("dwell_secs"),
            "ping_count",
            "_first.trip_id",
            "_first.latitude",
            "_first.longitude",
            "engine_off",
        )
        .filter(col("dwell_secs") >= min_dwell_secs)
    )


def _run_number(starts_run: Column) -> RunningAggregate:
    return running_sum(starts_run.cast("int"))


def _run_aggregates() -> list[Column]:
    return [
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        count("*").alias("ping_count"),
    ]
