"""Tests for the star schema against hand-calculated results."""

from datetime import datetime, timedelta

import pytest

from odograph.operators import dimensions, facts
from odograph.scratch import materialize
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import NOON, ping, vehicle


@pytest.fixture
def midnight_trip(warehouse_of):
    """Build a three-wheeler's Sunday-to-Monday trip with overspeeding, a GPS jump, idling and a stop."""
    start = datetime(2025, 1, 26, 23, 57)
    readings = [
        (0, 12.00, 40.0, "ON"),
        (1, 12.01, 55.0, "ON"),
        (2, 12.11, 61.0, "ON"),
        (4, 12.11, 0.0, "ON"),
        (7, 12.11, 0.0, "OFF"),
    ]
    pings = [
        ping(
            start + timedelta(minutes=minute),
            latitude=lat,
            speed_kmph=speed,
            ignition_status=ignition,
        )
        for minute, lat, speed, ignition in readings
    ]
    return warehouse_of(pings, vehicles=[vehicle("V1", "3W")])


def test_anomaly_events_for_trip_spanning_midnight(midnight_trip):
    events_df = facts.fact_anomaly_events(
        materialize(midnight_trip.anomalies, "anomalies")
    )
    columns = [
        "anomaly_id",
        "anomaly_type",
        "severity",
        "duration_secs",
        *events_df.columns[-3:],
    ]
    assert_same_rows(
        events_df.select(*columns),
        [
            (1, "OVERSPEEDING", "MEDIUM", 0, 20250126, 23, -1),
            (2, "GPS_JUMP", "HIGH", 60, 20250126, 23, -1),
            (3, "OVERSPEEDING", "HIGH", 0, 20250126, 23, -1),
        ],
    )


def test_trip_summary_for_trip_spanning_midnight(midnight_trip):
    summary_df = midnight_trip.trip_summary
    assert collect_sorted_rows(summary_df, *summary_df.columns[-5:]) == [
        (1.112, 31.2, 61.0, 2.0, 1)
    ]


def test_daily_summary_for_trip_spanning_midnight(midnight_trip):
    assert collect_sorted_rows(midnight_trip.daily_summary) == [
        (20250126, "V1", 1.112, 0.033, 0.0, 52.0, 61.0, 1, 3),
        (20250127, "V1", 0.0, 0.033, 0.033, 0.0, 0.0, 1, 0),
    ]


def test_overnight_gap_counts_as_running_if_next_ping_has_ignition_on(warehouse_of):
    pings = [
        ping(0),
        ping(1809),
        ping(10 * 3600, ignition_status="OFF"),
        ping(18 * 3600),
    ]
    hours = collect_sorted_rows(
        warehouse_of(pings).daily_summary, "date_id", "running_hours"
    )
    assert hours == [(20250120, 0.502), (20250121, 8.0)]


def test_trip_summary_left_joins_plans_and_fans_out_on_duplicates(warehouse_of):
    pings = [
        ping(0, driver_id=None),
        ping(60),
        ping(120, trip_id="T2"),
        ping(180, trip_id=None),
    ]
    planned_trips = [
        {"trip_id": "T1", "vehicle_id": "V9", "status": "A"},
        {"trip_id": "T1", "vehicle_id": "V1", "status": "B"},
        {"trip_id": "T2", "vehicle_id": None, "status": "C"},
        {"trip_id": "T3", "vehicle_id": "V1", "status": "D"},
    ]
    summary_df = warehouse_of(pings, trips=planned_trips).trip_summary
    assert collect_sorted_rows(
        summary_df, "trip_id", "vehicle_id", "driver_id", "status"
    ) == [
        ("T1", "V1", None, "A"),
        ("T1", "V1", None, "B"),
        ("T2", "V1", "D1", None),
    ]


def test_dim_date_is_sorted_and_encodes_sunday_as_minus_one(warehouse_of):
    days = [NOON + timedelta(days=offset) for offset in (7, 6, 5, 0, 0, -21)]
    date_rows = dimensions.dim_date(warehouse_of(list(map(ping, days))).pings).collect()
    assert [row.day_of_week for row in date_rows] == [0, 0, 5, -1, 0]
    assert date_rows[0] == (
        20241230,
        "2024-12-30",
        2024,
        12,
        "December",
        30,
        0,
        "Monday",
        1,
        4,
    )
