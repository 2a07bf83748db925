"""Vehicle track resampling and GPS spike repair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, sequence, struct, when

from odograph.functions.columns import sort_key, total
from odograph.functions.times import (
    SECS_PER_MINUTE,
    date_key,
    exact_secs_between,
    period_number,
    period_start,
)
from odograph.operators.movement import (
    PING_ORDER,
    VEHICLE_TRACK,
    is_jump,
    add_segment_metrics,
    add_previous_ping,
)
from odograph.primitives.joins import union_by_name
from odograph.primitives.ordering import running_max
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize


def resample_tracks(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES, max_gap_secs: int = 600
) -> DataFrame:
    """Linearly interpolate positions at minute boundaries, skipping gaps and GPS jumps."""
    first = period_number("prev_ts", SECS_PER_MINUTE) + 1
    last = period_number("event_timestamp", SECS_PER_MINUTE)
    segments = metrics.filter(
        col("time_to_prev_secs").between(1, max_gap_secs) & ~is_jump(rules)
    )
    elapsed_secs = exact_secs_between("prev_ts", "minute_time")

    def interpolate(start: str, end: str) -> Column:
        return (col(start) + (col(end) - col(start)) * col("_share")).alias(end)

    return (
        segments.withColumn(
            "_minute", explode(when(first <= last, sequence(first, last)))
        )
        .withColumn("minute_time", period_start("_minute", SECS_PER_MINUTE))
        .withColumn(
            "_share", elapsed_secs / exact_secs_between("prev_ts", "event_timestamp")
        )
        .select(
            "vehicle_id",
            "minute_time",
            interpolate("prev_lat", "latitude"),
            interpolate("prev_lon", "longitude"),
        )
    )


def repair_spikes(
    pings: DataFrame, rules: Rules = DEFAULT_RULES, outline: DataFrame | None = None
) -> DataFrame:
    """Compute each vehicle's daily distance before and after removing GPS spikes.

    A spike is a jump immediately followed by another jump. Jumps contribute no distance, so
    removing spikes changes only one segment per run of consecutive jumps: the run's last ping
    now connects to the ping before the run. The repair therefore only processes jumps, and the
    full track is sorted just once.
    """
    lagged = add_previous_ping(pings, outline=outline, prev_place=sort_key(*PING_ORDER))
    metrics = add_segment_metrics(lagged, rules)
    origin = struct("prev_place", "prev_lat", "prev_lon", "prev_ts").alias("origin")
    jump = struct(*PING_ORDER, "latitude", "longitude", origin)
    # In a single pass, sum the non-jump segments per vehicle-day and keep one row per jump.
    subtotals = metrics.groupBy(
        date_key("event_timestamp").alias("date_id"),
        "vehicle_id",
        when(is_jump(rules), jump).alias("_jump"),
    ).agg(total("dist_to_prev_km").alias("km"))
    subtotals = materialize(subtotals, "jumps")
    jumps = subtotals.filter(col("_jump").isNotNull()).select(
        "date_id", "vehicle_id", "_jump.*"
    )
    return (
        union_by_name([subtotals.drop("_jump"), _flag_spikes(jumps, rules)])
        .groupBy("date_id", "vehicle_id")
        .agg(
            count_if("is_spike").alias("spike_count"),
            total("km").alias("distance_km"),
            (total("km") + total("bridge_km", ~col("is_spike"))).alias(
                "repaired_distance_km"
            ),
        )
    )


def _flag_spikes(jumps: DataFrame, rules: Rules) -> DataFrame:
    """Flag spikes and compute each jump's distance from the origin of its run of jumps."""
    ping_key = sort_key(*PING_ORDER)
    origin_key = col("origin.prev_place")
    slices = VEHICLE_TRACK.slices_of(jumps)
    runs = slices.with_previous(jumps, last_landed=ping_key)
    is_run_start = ~origin_key.eqNullSafe(col("last_landed"))
    runs = slices.with_running(
        runs, start=running_max(when(is_run_start, col("origin")))
    )
    runs = slices.with_next(runs, next_leaves=origin_key)
    return add_segment_metrics(runs.select("*", "start.*"), rules).select(
        "date_id",
        "vehicle_id",
        ping_key.eqNullSafe(col("next_leaves")).alias("is_spike"),
        col("dist_to_prev_km").alias("bridge_km"),
    )
