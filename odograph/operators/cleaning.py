"""Validation and deduplication of raw pings and master data."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, xxhash64

from odograph.functions.columns import total
from odograph.primitives.joins import (
    distinct_keys,
    flag_listed,
    lookup,
    apply_bloom_filter,
    union_by_name,
)
from odograph.primitives.ranking import first_per_key
from odograph.schemas import PING
from odograph.scratch import materialize

# Below this row count, shuffling all pings is faster than prefiltering them.
MIN_PREFILTER_ROWS_SETTING = "spark.odograph.minSiftRows"
_MIN_PREFILTER_ROWS = 100_000

# A record is rejected if any of its required fields is null.
REQUIRED_PING_FIELDS = ("vehicle_id", "event_timestamp", "latitude", "longitude")
REQUIRED_VEHICLE_FIELDS = ("vehicle_id", "vehicle_type")
REQUIRED_DRIVER_FIELDS = ("driver_id",)
REQUIRED_CUSTOMER_FIELDS = ("customer_id",)
REQUIRED_TRIP_FIELDS = ("trip_id", "vehicle_id")

# Keep the earliest record per event. The remaining columns break ties deterministically.
DEDUP_ORDER = (
    "event_timestamp",
    *(name for name in PING.names if name not in ("event_id", "event_timestamp")),
)


class PingStats(NamedTuple):
    """Received and invalid raw ping counts. ``senders`` is a superset of their vehicle ids."""

    received: int
    invalid: int
    senders: DataFrame


def has_any_null(fields: Sequence[str]) -> Column:
    """Return whether any of ``fields`` is null. NaN and empty strings do not count as null."""
    return reduce(or_, map(isnull, fields))


def has_valid_speed() -> Column:
    """Return whether the reported speed is non-negative, or null if the speed is null."""
    return col("speed_kmph") >= 0


def id_hash() -> Column:
    """Return a 64-bit hash of ``event_id``. A null id also hashes to a non-null value."""
    return xxhash64("event_id")


def drop_incomplete_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``fields``."""
    return df.filter(~has_any_null(fields))


def filter_known_vehicle_pings(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Keep pings whose vehicle is in the raw vehicles table, even if its type is null."""
    return lookup(
        pings, distinct_keys(vehicles, "vehicle_id"), ["vehicle_id"], "left_semi"
    )


def find_orphan_pings(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return pings whose non-null ``vehicle_id`` is missing from the raw vehicles table."""
    with_vehicle_id = drop_incomplete_rows(pings, ["vehicle_id"])
    return lookup(
        with_vehicle_id,
        distinct_keys(vehicles, "vehicle_id"),
        ["vehicle_id"],
        "left_anti",
    )


def filter_valid_pings(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Keep pings with a registered vehicle, a timestamp, coordinates and a valid speed."""
    return filter_known_vehicle_pings(_filter_valid_pings(pings), vehicles)


def flag_faults(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add an independent failure flag for each `filter_valid_pings` check, keeping all pings.

    The flags are ``null_fields``, ``null_speed``, ``negative_speed`` and ``orphan_vehicle``.
    ``is_valid`` is true when none of them is set. The flags are never null.
    """
    fault_flags = {
        "null_fields": has_any_null(REQUIRED_PING_FIELDS),
        "null_speed": isnull("speed_kmph"),
        "negative_speed": has_valid_speed().eqNullSafe(False),
    }
    # Flag before the join so sensor columns are pruned from the shuffle if only flags are selected.
    flagged = flag_listed(
        pings.withColumns(fault_flags), vehicles, ["vehicle_id"], "_registered"
    )
    is_orphan = col("vehicle_id").isNotNull() & ~col("_registered")
    is_valid = ~reduce(or_, map(col, fault_flags), is_orphan)
    return flagged.withColumns(
        {"orphan_vehicle": is_orphan, "is_valid": is_valid}
    ).drop("_registered")


def compute_ping_stats(telemetry: DataFrame, vehicles: DataFrame) -> PingStats:
    """Count raw pings and list their vehicle ids in one pass, materializing one row per id."""
    counts = _count_pings_by_vehicle(telemetry, vehicles)
    totals = counts.agg(total("received"), total("invalid")).first()
    return PingStats(*totals, counts.select("vehicle_id"))


def compute_ping_stats_by_batch(
    telemetry: DataFrame, vehicles: DataFrame
) -> dict[str, PingStats]:
    """Compute `PingStats` per ``batch`` in one pass. All batches share the same ``senders``."""
    counts = _count_pings_by_vehicle(telemetry, vehicles, "batch")
    senders = materialize(distinct_keys(counts, "vehicle_id"), "senders")
    totals = counts.groupBy("batch").agg(total("received"), total("invalid")).collect()
    return {
        batch: PingStats(received, invalid, senders)
        for batch, received, invalid in totals
    }


def dedup_earliest(pings: DataFrame) -> DataFrame:
    """Keep the earliest record per ``event_id``. All null ids are treated as a single event."""
    return first_per_key(pings.select(*PING.names), ["event_id"], DEDUP_ORDER)


def clean_telemetry(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Keep the earliest valid record per event. An invalid duplicate never displaces it."""
    return dedup_earliest(filter_valid_pings(telemetry, vehicles))


def clean_with_prefilter(
    telemetry: DataFrame, vehicles: DataFrame, stats: PingStats | None = None
) -> DataFrame:
    """Return the same rows as `clean_telemetry`, in a form that can be reread without a shuffle.

    A complete ping with a registered vehicle and a unique id needs no cleaning. The rest are
    identified from event and vehicle ids alone, and only those are shuffled, cleaned and eagerly
    materialized. Passing precomputed ``stats`` for the same pings saves two scans.
    """
    complete = _filter_valid_pings(telemetry).select(*PING.names)
    min_rows = int(
        telemetry.sparkSession.conf.get(
            MIN_PREFILTER_ROWS_SETTING, str(_MIN_PREFILTER_ROWS)
        )
    )
    row_count, senders = (
        (stats.received, stats.senders) if stats else (telemetry.count(), complete)
    )
    if row_count < min_rows:
        return materialize(clean_telemetry(complete, vehicles), "clean-pings")
    suspect_hashes = materialize(
        _suspect_id_hashes(complete, senders, vehicles), "doubtful-ids"
    )
    cleaned = clean_telemetry(
        apply_bloom_filter(complete, id_hash(), suspect_hashes), vehicles
    )
    passthrough = apply_bloom_filter(complete, id_hash(), suspect_hashes, passing=False)
    return union_by_name([passthrough, materialize(cleaned, "clean-pings")])


def clean_ping_keys(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the event id, timestamp and vehicle id of each `clean_telemetry` row.

    Reads only half the columns: timestamp and vehicle id come first in `DEDUP_ORDER`, so the
    remaining tie-breakers cannot change the result.
    """
    order_cols = DEDUP_ORDER[:2]
    ping_keys = filter_valid_pings(telemetry, vehicles).select("event_id", *order_cols)
    return first_per_key(ping_keys, ["event_id"], order_cols)


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """Drop vehicles with a null id or type. Duplicates are kept."""
    return drop_incomplete_rows(vehicles, REQUIRED_VEHICLE_FIELDS)


def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Drop drivers with a null ``driver_id``. Duplicates are kept."""
    return drop_incomplete_rows(drivers, REQUIRED_DRIVER_FIELDS)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop customers with a null ``customer_id``. Duplicates are kept."""
    return drop_incomplete_rows(customers, REQUIRED_CUSTOMER_FIELDS)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Drop trip plans with a null ``trip_id`` or ``vehicle_id``. Duplicates are kept."""
    return drop_incomplete_rows(trips, REQUIRED_TRIP_FIELDS)


def _filter_valid_pings(pings: DataFrame) -> DataFrame:
    return drop_incomplete_rows(pings, REQUIRED_PING_FIELDS).filter(has_valid_speed())


def _count_pings_by_vehicle(
    telemetry: DataFrame, vehicles: DataFrame, *group_cols: str
) -> DataFrame:
    by_vehicle = flag_faults(telemetry, vehicles).groupBy("vehicle_id", *group_cols)
    invalid_count = count_if(~col("is_valid")).alias("invalid")
    return materialize(
        by_vehicle.agg(count("*").alias("received"), invalid_count), "sender-counts"
    )


def _suspect_id_hashes(
    pings: DataFrame, senders: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return the `id_hash` of every duplicate or orphan ping. May include false positives."""
    event_hash = id_hash().alias("id_hash")
    vehicle_hash = xxhash64("vehicle_id")
    duplicates = (
        pings.groupBy(event_hash).count().filter(col("count") > 1).drop("count")
    )
    unregistered = find_orphan_pings(distinct_keys(senders, "vehicle_id"), vehicles)
    return union_by_name(
        [
            duplicates,
            apply_bloom_filter(
                pings, vehicle_hash, unregistered.select(vehicle_hash)
            ).select(event_hash),
        ]
    )
