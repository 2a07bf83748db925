"""Movement metrics between consecutive pings of each vehicle.

Two consecutive pings form a segment. It is stored on, and fully attributed to, the later ping,
even when it crosses midnight or the start of a trip.

Operators on whole tracks accept an optional ``outline``, a key projection of the pings such as
`clean_ping_keys` returns. It is used to detect skewed vehicles, so the pings are read only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from odograph.functions.columns import ColumnOrName
from odograph.functions.geo import haversine_km
from odograph.functions.states import is_running
from odograph.functions.times import SECS_PER_HOUR, secs_between
from odograph.primitives.ordering import SLICE_COLUMNS, Ordering
from odograph.rules import DEFAULT_RULES, Rules

PING_ORDER = ("event_timestamp", "event_id")
VEHICLE_TRACK = Ordering(("vehicle_id",), PING_ORDER, sample_by=("event_id",))


def add_previous_ping(
    pings: DataFrame,
    ordering: Ordering = VEHICLE_TRACK,
    outline: DataFrame | None = None,
    **extra_columns: ColumnOrName,
) -> DataFrame:
    """Add ``prev_lat``, ``prev_lon``, ``prev_ts`` and ``extra_columns`` from the previous ping."""
    lagged = ordering.slices_of(pings, outline).with_previous(
        pings,
        prev_lat="latitude",
        prev_lon="longitude",
        prev_ts="event_timestamp",
        **extra_columns,
    )
    return lagged.drop(*SLICE_COLUMNS)


def add_segment_distance(segments: DataFrame) -> DataFrame:
    """Add ``raw_dist_km``, the great-circle distance from the previous ping."""
    distance_km = haversine_km("prev_lat", "prev_lon", "latitude", "longitude")
    return segments.withColumn("raw_dist_km", distance_km)


def add_segment_duration(segments: DataFrame) -> DataFrame:
    """Add ``time_to_prev_secs``, the whole seconds since the previous ping."""
    return segments.withColumn(
        "time_to_prev_secs", secs_between("prev_ts", "event_timestamp")
    )


def add_segment_speed(segments: DataFrame) -> DataFrame:
    """Add ``calc_speed_kmph``, the implied speed; null if the duration is zero seconds."""
    hours = col("time_to_prev_secs") / SECS_PER_HOUR
    return segments.withColumn("calc_speed_kmph", try_divide("raw_dist_km", hours))


def is_jump(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a segment is a GPS jump, implying a physically impossible speed."""
    return col("calc_speed_kmph") > rules.jump_kmph


def suppress_jumps(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``dist_to_prev_km``, the segment distance with GPS jumps set to 0."""
    corrected_km = when(is_jump(rules), 0.0).otherwise(col("raw_dist_km"))
    return segments.withColumn("dist_to_prev_km", corrected_km)


def add_segment_metrics(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add distance, duration, speed and corrected distance to the output of `add_previous_ping`."""
    return suppress_jumps(
        add_segment_speed(add_segment_duration(add_segment_distance(segments))), rules
    )


def movement_metrics(
    pings: DataFrame, rules: Rules = DEFAULT_RULES, outline: DataFrame | None = None
) -> DataFrame:
    """Add segment metrics to cleaned pings. All metrics are null on a vehicle's first ping."""
    return add_segment_metrics(add_previous_ping(pings, outline=outline), rules)


def signal_gaps(
    pings: DataFrame, threshold_secs: int = 600, outline: DataFrame | None = None
) -> DataFrame:
    """Return signal gaps longer than ``threshold_secs`` that began with the engine running."""
    segments = add_previous_ping(
        pings, outline=outline, prev_trip_id="trip_id", was_running=is_running()
    )
    return (
        add_segment_duration(add_segment_distance(segments))
        .filter(col("was_running") & (col("time_to_prev_secs") > threshold_secs))
        .selectExpr(
            "vehicle_id",
            "prev_ts AS gap_start",
            "event_timestamp AS gap_end",
            "time_to_prev_secs AS gap_secs",
            "prev_trip_id AS trip_id",
            "prev_lat AS latitude",
            "prev_lon AS longitude",
            "raw_dist_km AS moved_km",
        )
    )


def harsh_speed_changes(
    pings: DataFrame,
    min_kmph_per_sec: float = 10.0,
    max_secs: int = 5,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Detect harsh braking and acceleration between pings at most ``max_secs`` apart."""
    segments = add_segment_duration(
        add_previous_ping(pings, outline=outline, prev_speed_kmph="speed_kmph")
    )
    secs = col("time_to_prev_secs")
    speed_delta = col("speed_kmph") - col("prev_speed_kmph")
    is_harsh = secs.between(1, max_secs) & (
        F.abs(speed_delta) >= secs * min_kmph_per_sec
    )
    return segments.filter(is_harsh).select(
        "event_id",
        "vehicle_id",
        "driver_id",
        "event_timestamp",
        "prev_speed_kmph",
        "speed_kmph",
        try_divide(speed_delta, secs).alias("kmph_per_sec"),
        when(speed_delta < 0, "BRAKING").otherwise("ACCELERATION").alias("kind"),
    )
