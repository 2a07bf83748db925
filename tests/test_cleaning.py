"""Tests for telemetry validation, deduplication and rejection metrics."""

import math
from datetime import datetime

import pytest

from odograph.operators import cleaning, feed_health, quality
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import timestamp_at, ping, vehicle


def test_deduplication_keeps_earliest_valid_ping(warehouse_of):
    duplicates = [
        ping(0, event_id="a", speed_kmph=-1.0),
        ping(9, event_id="a"),
        ping(5, event_id="a"),
    ]
    assert collect_sorted_rows(warehouse_of(duplicates).pings, "event_timestamp") == [
        (timestamp_at(5),)
    ]


def test_null_event_ids_are_deduplicated_as_one_key(warehouse_of):
    pings = [ping(secs, event_id=None) for secs in (3, 1, 2)] + [ping(4, event_id="")]
    deduplicated_df = warehouse_of(pings).pings.select("event_id", "event_timestamp")
    assert_same_rows(deduplicated_df, [(None, timestamp_at(1)), ("", timestamp_at(4))])


def test_deduplication_breaks_ties_with_nulls_last(warehouse_of):
    duplicates = [
        ping(0, event_id="a", driver_id=driver_id) for driver_id in (None, "b", "B")
    ]
    assert collect_sorted_rows(warehouse_of(duplicates).pings, "driver_id") == [("B",)]


def test_nan_and_out_of_range_coordinates_are_not_rejected(warehouse_of):
    pings = [
        ping(0, latitude=math.nan),
        ping(1, speed_kmph=math.nan),
        ping(2, longitude=181.0),
    ]
    assert warehouse_of(pings).pings.count() == 3


def test_vehicle_ids_must_match_raw_vehicles_table_exactly(warehouse_of):
    pings = [
        ping(0, vehicle_id=vehicle_id)
        for vehicle_id in ("V1", "v1", "V1 ", "UNTYPED", None)
    ]
    vehicles = [vehicle(), vehicle(), vehicle("UNTYPED", None), vehicle(None)]
    valid_df = warehouse_of(pings, vehicles=vehicles).pings
    assert collect_sorted_rows(valid_df, "vehicle_id") == [("UNTYPED",), ("V1",)]


def test_cleaning_ignores_input_order_and_is_idempotent(messy):
    vehicles_df = messy.inputs.vehicles
    shuffled_df = messy.inputs.telemetry.repartition(5).sortWithinPartitions(
        "battery_level"
    )
    cleaned_twice_df = cleaning.clean_telemetry(
        cleaning.clean_telemetry(shuffled_df, vehicles_df), vehicles_df
    )
    assert_same_rows(cleaned_twice_df, messy.pings)


def test_quarantined_and_clean_counts_sum_to_input_count(messy):
    quarantined_df = feed_health.quarantined_pings(
        messy.inputs.telemetry, messy.inputs.vehicles
    )
    assert (
        quarantined_df.count() + messy.pings.count() == messy.inputs.telemetry.count()
    )


@pytest.mark.parametrize(
    ("fault", "register", "expected"),
    [
        ({"speed_kmph": None}, [vehicle()], (0, 0, 0, 1)),
        ({"latitude": None, "speed_kmph": -1.0}, [vehicle()], (1, 1, 0, 0)),
        ({"vehicle_id": "GHOST"}, [vehicle()], (0, 0, 1, 0)),
        ({"vehicle_id": "GHOST"}, [vehicle(), vehicle(None)], (0, 0, 0, 1)),
    ],
)
def test_unclassified_rejections_are_counted_as_duplicates(
    warehouse_of, fault, register, expected
):
    inputs = warehouse_of([ping(0), ping(1, **fault)], vehicles=register).inputs
    counts_df = quality.telemetry_rejections(inputs.telemetry, inputs.vehicles)
    assert collect_sorted_rows(
        counts_df, "null_fields", "negative_speed", "orphans", "duplicates"
    ) == [expected]


def test_quality_log_has_thirteen_rows_with_same_processing_time(warehouse_of):
    warehouse = warehouse_of([])
    times = collect_sorted_rows(warehouse.quality_log, "processed_at")
    assert [datetime.fromisoformat(time) for (time,) in times] == [
        warehouse.processed_at
    ] * 13
