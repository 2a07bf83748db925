"""Detect overspeeding, GPS jumps and excessive idling. All rules share one output schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from odograph.functions.severity import idle_severity, overspeed_severity
from odograph.operators.dimensions import attach_speed_limit
from odograph.operators.episodes import idle_episodes
from odograph.operators.movement import is_jump
from odograph.primitives.joins import union_by_name
from odograph.primitives.ordering import Ordering
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize

OVERSPEEDING = "OVERSPEEDING"
GPS_JUMP = "GPS_JUMP"
EXCESSIVE_IDLING = "EXCESSIVE_IDLING"

ANOMALY_COLUMNS = (
    "event_id",
    "vehicle_id",
    "driver_id",
    "trip_id",
    "anomaly_type",
    "severity",
    "start_time",
    "end_time",
    "duration_secs",
    "lat",
    "long",
)


def is_anomaly_type(anomaly_type: str) -> Column:
    """Return whether an anomaly row is of the given type."""
    return col("anomaly_type") == anomaly_type


def filter_overspeed_pings(
    pings: DataFrame, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pings over their vehicle's speed limit, with ``limit_kmph`` and ``severity``."""
    candidates = pings.filter(col("speed_kmph") > min(rules.speed_limits.values()))
    return (
        attach_speed_limit(candidates, vehicles, rules)
        .filter(col("speed_kmph") > col("limit_kmph"))
        .withColumn("severity", overspeed_severity("speed_kmph", rules))
    )


def detect_overspeeding(
    pings: DataFrame, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one anomaly per ping over the limit. Duplicate vehicle rows are each evaluated."""
    return _pings_to_anomalies(
        filter_overspeed_pings(pings, vehicles, rules), OVERSPEEDING, lit(0)
    )


def detect_gps_jumps(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one anomaly per ping with an impossible implied speed.

    The duration is the time since the previous ping.
    """
    jumps = metrics.filter(is_jump(rules)).withColumn("severity", lit("HIGH"))
    return _pings_to_anomalies(jumps, GPS_JUMP, col("time_to_prev_secs"))


def filter_excessive_idle_episodes(
    episodes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the idle episodes longer than the alert threshold, with their ``severity``."""
    excessive = episodes.filter(col("duration_secs") > rules.idle_alert_secs)
    return excessive.withColumn("severity", idle_severity(rules))


def detect_idling_without_ids(
    pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one anomaly per excessive idle episode, with a null ``event_id``."""
    episodes = filter_excessive_idle_episodes(idle_episodes(pings, rules), rules)
    with_null_ids = episodes.withColumn("event_id", lit(None).cast("string"))
    return _to_anomaly_schema(with_null_ids, EXCESSIVE_IDLING)


def assign_idling_ids(idling: DataFrame) -> DataFrame:
    """Assign sequential ids (IDLE_0000001, IDLE_0000002, ...) ordered by vehicle and start time."""
    numbered = Ordering((), ("vehicle_id", "start_time")).numbered(idling, "_number")
    return numbered.withColumn("event_id", format_string("IDLE_%07d", "_number")).drop(
        "_number"
    )


def detect_excessive_idling(
    pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one anomaly per excessive idle episode, with a generated ``event_id``."""
    return assign_idling_ids(
        materialize(detect_idling_without_ids(pings, rules), "idling")
    )


def detect_anomalies(
    pings: DataFrame,
    metrics: DataFrame,
    vehicles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union the anomalies from all three rules. One ping may be both a jump and an overspeed.

    Idling ids are left null: they require a global sort, which counts and reports do not need.
    """
    return union_by_name(
        [
            detect_overspeeding(pings, vehicles, rules),
            detect_gps_jumps(metrics, rules),
            detect_idling_without_ids(pings, rules),
        ]
    )


def _pings_to_anomalies(
    pings: DataFrame, anomaly_type: str, duration_secs: Column
) -> DataFrame:
    event_time = col("event_timestamp")
    with_times = pings.withColumns(
        {
            "start_time": event_time,
            "end_time": event_time,
            "duration_secs": duration_secs.cast("long"),
        }
    )
    return _to_anomaly_schema(with_times, anomaly_type)


def _to_anomaly_schema(df: DataFrame, anomaly_type: str) -> DataFrame:
    return df.withColumns(
        {
            "anomaly_type": lit(anomaly_type),
            "lat": col("latitude"),
            "long": col("longitude"),
        }
    ).select(*ANOMALY_COLUMNS)
