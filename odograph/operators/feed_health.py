"""Raw feed data quality reports: rejected pings, duplicate ids, unknown vehicles, device health."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    translate,
    trim,
    when,
)

from odograph.functions.times import SECS_PER_HOUR, date_of, secs_between
from odograph.operators.cleaning import (
    DEDUP_ORDER,
    flag_faults,
    has_any_null,
    find_orphan_pings,
    drop_incomplete_rows,
    filter_valid_pings,
)
from odograph.primitives.joins import lookup
from odograph.primitives.ranking import all_but_first_per_key, filter_duplicate_keys
from odograph.schemas import PING, TELEMETRY


def quarantined_pings(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return every raw row rejected by cleaning, with the first ``reason`` that applies."""
    reason = (
        when(col("null_fields"), "NULL_FIELD")
        .when(col("null_speed"), "NULL_SPEED")
        .when(col("negative_speed"), "NEGATIVE_SPEED")
        .otherwise("ORPHAN_VEHICLE")
    )
    invalid = flag_faults(telemetry, vehicles).filter(~col("is_valid"))
    duplicates = all_but_first_per_key(
        filter_valid_pings(telemetry, vehicles),
        ["event_id"],
        [*DEDUP_ORDER, "received_at"],
    )
    return invalid.select(*TELEMETRY.names, reason.alias("reason")).union(
        duplicates.select(*TELEMETRY.names, lit("DUPLICATE"))
    )


def duplicate_events(telemetry: DataFrame) -> DataFrame:
    """Find and classify event ids received more than once, including those of invalid pings.

    ``RESEND`` means the payloads are identical, ``CONFLICT`` that they differ, and ``COLLISION``
    that several vehicles use the same id.
    """
    versions = (
        filter_duplicate_keys(
            drop_incomplete_rows(telemetry, ["event_id"]), ["event_id"]
        )
        .groupBy(*PING.names)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    version_count = count("*")
    vehicle_count = count_distinct("vehicle_id")
    kind = when(vehicle_count > 1, "COLLISION").when(version_count > 1, "CONFLICT")
    return versions.groupBy("event_id").agg(
        F.sum("copies").alias("copy_count"),
        version_count.alias("version_count"),
        vehicle_count.alias("vehicle_count"),
        kind.otherwise("RESEND").alias("kind"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )


def unregistered_vehicles(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """List unregistered vehicle ids, suggesting a registered match after trimming and uppercasing."""
    normalized_id = translate(trim("vehicle_id"), ascii_lowercase, ascii_uppercase)
    senders = telemetry.groupBy("vehicle_id").agg(
        count("*").alias("ping_count"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    suggestions = vehicles.groupBy(normalized_id.alias("_spelling")).agg(
        F.min("vehicle_id").alias("likely_vehicle_id")
    )
    unregistered = find_orphan_pings(senders, vehicles).withColumn(
        "_spelling", normalized_id
    )
    return lookup(unregistered, suggestions, ["_spelling"]).drop("_spelling")


def tracker_health(telemetry: DataFrame, late_secs: int = SECS_PER_HOUR) -> DataFrame:
    """Summarize missing GPS fixes, latency, accuracy and battery per vehicle id and received date."""
    delay_secs = secs_between("event_timestamp", "received_at")
    return (
        drop_incomplete_rows(telemetry, ["vehicle_id"])
        .groupBy("vehicle_id", date_of("received_at").alias("received_date"))
        .agg(
            count("*").alias("ping_count"),
            count_if(has_any_null(["latitude", "longitude"])).alias("no_fix_count"),
            count_if(delay_secs > late_secs).alias("late_count"),
            F.max(delay_secs).alias("max_delay_secs"),
            avg("gps_accuracy").alias("avg_gps_accuracy"),
            F.min("battery_level").alias("min_battery_level"),
        )
    )


def detect_clock_skew(telemetry: DataFrame, tolerance_secs: int = 5) -> DataFrame:
    """Find vehicle ids with event times more than ``tolerance_secs`` ahead of ``received_at``.

    Delivery latency only reduces the observed lead, so the maximum best estimates the clock skew.
    """
    lead_secs = secs_between("received_at", "event_timestamp")
    skewed_received_at = when(lead_secs > tolerance_secs, col("received_at"))
    return (
        drop_incomplete_rows(telemetry, ["vehicle_id", "event_timestamp"])
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("ping_count"),
            count(skewed_received_at).alias("ahead_count"),
            F.max(lead_secs).alias("lead_secs"),
            F.min(skewed_received_at).alias("first_ahead_at"),
            F.max(skewed_received_at).alias("last_ahead_at"),
        )
        .filter(col("ahead_count") > 0)
    )
