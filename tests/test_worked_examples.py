"""Test reports on small fleets against hand-computed results covering thresholds, ties and nulls.

Each example is named after its job and returns the input tables, the columns to compare and the
expected rows. All names in the test data are fictional.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from odograph.plans.catalog import all_jobs
from tests.comparing import assert_same_rows
from tests.fleets import (
    KM_PER_DEGREE,
    timestamp_at,
    make_idle_pings,
    ping,
    vehicle,
    write_fleet,
)

HOUR, DAY = 3600, 86400
EXAMPLES = {}


def example(build):
    EXAMPLES[build.__name__] = build
    return build


def fleet(*pings: dict, **tables: list[dict]) -> dict:
    return {
        "telemetry_events": list(pings),
        "vehicles": [vehicle(customer_id="C1")],
        **tables,
    }


def make_ping_north(secs: float, km: float, **overrides) -> dict:
    """Build a ping located ``km`` kilometers north of the equator."""
    return ping(secs, latitude=km / KM_PER_DEGREE, **overrides)


def make_trip_plan(
    trip_id: str, start: float | None, end: float | None, **overrides
) -> dict:
    start, end = (None if secs is None else timestamp_at(secs) for secs in (start, end))
    route = {"vehicle_id": "V1", "origin_city": "A", "destination_city": "B"}
    return {
        "trip_id": trip_id,
        "planned_start": start,
        "planned_end": end,
        **route,
        **overrides,
    }


def make_ownership_update(
    update_id: int, secs: float, customer_id: str | None, is_removed: bool = False
) -> dict:
    return vehicle(
        customer_id=customer_id,
        update_id=update_id,
        changed_at=timestamp_at(secs),
        is_removed=is_removed,
    )


# Two updates with the same timestamp, a no-op update, a delete, and a reinsert with an earlier update ID.
OWNERSHIP_UPDATES = [
    make_ownership_update(2, 100, "X"),
    make_ownership_update(3, 100, "C2"),
    make_ownership_update(4, 150, "C2"),
    make_ownership_update(5, 200, "C2", True),
]
OWNERSHIP_UPDATES.append(make_ownership_update(1, 300, None))


@example
def dim_vehicle_history():
    expected = [
        ("C1", 1, None, timestamp_at(100)),
        ("C2", 2, timestamp_at(100), timestamp_at(200)),
        (None, 3, timestamp_at(300), None),
    ]
    return (
        fleet(vehicle_updates=OWNERSHIP_UPDATES),
        "customer_id version_no valid_from valid_to",
        expected,
    )


@example
def customer_distance_as_of():
    pings = [
        make_ping_north(0, 0),
        make_ping_north(99.9, 1),
        make_ping_north(100, 1.01),
        make_ping_north(200, 3.01),
        make_ping_north(400, 7.01),
    ]
    expected = [("C1", 2, 1, 1.0), ("C2", 1, 1, 0.01), (None, 2, 1, 6.0)]
    columns = "customer_id ping_count vehicle_count distance_km"
    return fleet(*pings, vehicle_updates=OWNERSHIP_UPDATES), columns, expected


@example
def vehicle_directory():
    latest_registration = {"registration_date": date(2024, 2, 1)}
    vehicles = [
        vehicle("V1", "3W"),
        vehicle("V1", "LCV", **latest_registration),
        vehicle("V1", "HCV", **latest_registration),
    ]
    vehicles += [
        vehicle("V1", "HCV", customer_id="C1", **latest_registration),
        vehicle("V1", None),
        vehicle("V2"),
    ]
    customers = [
        {"customer_id": key, "customer_name": name}
        for key in ("C1", None)
        for name in ("a", "B")
    ]
    expected = [("V1", "HCV", 4, "B"), ("V2", "LCV", 1, None)]
    columns = "vehicle_id vehicle_type source_rows customer_name"
    return fleet(vehicles=vehicles, fleet_customers=customers), columns, expected


@example
def warehouse_integrity_checks():
    vehicles = [vehicle(customer_id="GONE")] * 2 + [vehicle("V2")]
    expected = [
        ("UNIQUE", "vehicle_id", 3, 2, 1),
        ("REFERENCE", "customer_id", 2, 2, 1),
    ]
    expected.append(("REFERENCE", "driver_id", 1, 1, 1))
    columns = "check_type column_name checked_rows failed_rows failed_values"
    return fleet(ping(0), vehicles=vehicles), columns, expected, "failed_rows > 0"


@example
def duplicate_event_report():
    pings = [
        ping(0, event_id=event_id) for event_id in ("a", "b", "c", "d", None, None)
    ]
    pings += [
        ping(0, event_id="a", received_at=timestamp_at(9)),
        ping(0, event_id="b", vehicle_id=None),
    ]
    pings.append(ping(0, event_id="c", vehicle_id="v1"))
    expected = [
        ("a", 1, "RESEND", timestamp_at(9)),
        ("b", 2, "CONFLICT", timestamp_at(0)),
        ("c", 2, "COLLISION", timestamp_at(0)),
    ]
    return fleet(*pings), "event_id version_count kind last_received_at", expected


@example
def unregistered_vehicles():
    pings = [
        ping(0, vehicle_id=vehicle_id)
        for vehicle_id in (" v1 ", " v1 ", "\tV1", "V1", None)
    ]
    pings.append(ping(0, vehicle_id="", event_timestamp=None))
    expected = [
        (" v1 ", 2, timestamp_at(0), "V1"),
        ("\tV1", 1, timestamp_at(0), None),
        ("", 1, None, None),
    ]
    columns = "vehicle_id ping_count first_seen likely_vehicle_id"
    return fleet(*pings, vehicles=[vehicle(), vehicle(None)]), columns, expected


@example
def tracker_health_daily():
    pings = [
        ping(0, received_at=timestamp_at(HOUR + 0.9)),
        ping(0.9, received_at=timestamp_at(HOUR + 1)),
    ]
    pings.append(
        ping(
            0, event_timestamp=None, latitude=None, gps_accuracy=8.0, battery_level=None
        )
    )
    columns = "ping_count no_fix_count late_count max_delay_secs avg_gps_accuracy min_battery_level"
    return fleet(*pings), columns, [(3, 1, 1, HOUR + 1, 6.0, 90.0)]


@example
def tracker_clock_skew():
    clock_ahead_pings = [
        ping(5, received_at=timestamp_at(0)),
        ping(16, received_at=timestamp_at(10)),
        ping(90, received_at=timestamp_at(20)),
    ]
    other_pings = [
        ping(0, received_at=timestamp_at(30)),
        ping(40, event_timestamp=None),
    ]
    other_pings += [ping(5.9, received_at=timestamp_at(0), vehicle_id="V2")]
    other_pings += [ping(99, received_at=timestamp_at(0), vehicle_id=None)]
    columns = "vehicle_id ping_count ahead_count lead_secs first_ahead_at last_ahead_at"
    return (
        fleet(*clock_ahead_pings, *other_pings),
        columns,
        [("V1", 4, 2, 70, timestamp_at(10), timestamp_at(20))],
    )


@example
def signal_gaps():
    pings = [
        make_ping_north(0, 0),
        make_ping_north(600.9, 1, trip_id=None),
        make_ping_north(1201, 99, ignition_status="on"),
    ]
    columns = "gap_start gap_secs trip_id moved_km"
    return (
        fleet(*pings, make_ping_north(9000, 99)),
        columns,
        [(timestamp_at(600.9), 601, None, 98.0)],
    )


@example
def customer_weekly_kpis():
    pings = [
        make_ping_north(-DAY, 0),
        make_ping_north(0, 10, speed_kmph=81.0),
        make_ping_north(6 * DAY, 50, speed_kmph=0.0),
    ]
    expected = [
        (date(2025, 1, 13), 1, 0.0, None, None),
        (date(2025, 1, 20), 2, 50.0, 6 / 7, 2.0),
    ]
    return (
        fleet(*pings),
        "week_start vehicle_days distance_km idle_share anomalies_per_100km",
        expected,
    )


@example
def fleet_utilization_daily():
    pings = [
        make_ping_north(0, 0),
        make_ping_north(60, 1),
        make_ping_north(0, 0, vehicle_id="V2"),
    ]
    pings.append(make_ping_north(60, 0.999, vehicle_id="V2"))
    vehicles = [*map(vehicle, ["V1", "V1", "V2", "V3", "V4"]), vehicle("V5", "lcv")]
    columns = (
        "vehicle_type active_vehicles standing_vehicles silent_vehicles utilization"
    )
    expected = [("LCV", 1, 1, 2, 0.25), ("lcv", 0, 0, 1, 0.0)]
    return fleet(*pings, vehicles=vehicles), columns, expected


@example
def vehicle_rolling_week():
    pings = [
        make_ping_north(6 * DAY, 0),
        make_ping_north(6 * DAY + 60, 1),
        make_ping_north(12 * DAY, 3),
        make_ping_north(13 * DAY, 7),
    ]
    expected = [(20250126, 1, 1.0, 1.0, None), (20250201, 2, 3.0, 3.0, None)]
    expected.append((20250202, 2, 6.0, 7.0, 1.0))
    return (
        fleet(*pings),
        "date_id days_7d distance_7d_km odometer_km week_ago_km",
        expected,
    )


@example
def unusual_vehicle_days():
    # Daily distances are 0, 2, 4 and 14 km: the median is 3 and the median absolute deviation is 2.
    pings = [make_ping_north(day * DAY, km) for day, km in enumerate([0, 2, 6, 20])]
    expected = [(20250123, "total_distance_km", 3.0, 11 / (1.4826 * 2))]
    return fleet(*pings), "date_id measure typical_value score", expected


@example
def top_anomaly_vehicles():
    speeds = {"a": [81], "b": [81], "B": [81], "C": [96], "y": [97], "z": [81, 81]}
    pings = [
        ping(0, vehicle_id=vehicle_id, speed_kmph=float(speed))
        for vehicle_id in speeds
        for speed in speeds[vehicle_id]
    ]
    expected = [
        (None, rank, vehicle_id, len(speeds[vehicle_id]) / 7)
        for rank, vehicle_id in enumerate("zyBCa", 1)
    ]
    columns = "customer_id rank_no vehicle_id customer_share"
    return fleet(*pings, vehicles=list(map(vehicle, speeds))), columns, expected


@example
def anomaly_hour_heatmap():
    pings = [
        ping(-DAY, speed_kmph=81.0),
        ping(-DAY + 1, speed_kmph=80.0),
        *make_idle_pings(3300, 901),
    ]
    expected = [(-1, 12, 1, 0, 500.0), (0, 12, 0, 1, 1000.0), (0, 13, 0, 0, 0.0)]
    columns = (
        "day_of_week hour_of_day overspeed_count idling_count anomalies_per_1000_pings"
    )
    return fleet(*pings), columns, expected, "anomalies_per_1000_pings IS NOT NULL"


@example
def anomaly_cube():
    pings = [
        make_ping_north(0, 0, speed_kmph=81.0),
        make_ping_north(10, 5, speed_kmph=97.0),
    ]
    expected = [(6, "HIGH", 2, 1, 10), (6, "MEDIUM", 1, 1, 0)]
    expected += [(7, None, 3, 1, 10), (15, None, 3, 1, 10)]
    columns = "total_mask severity anomaly_count vehicle_count duration_secs"
    return fleet(*pings), columns, expected, "total_mask IN (6, 7, 15)"


@example
def anomaly_hotspot_cells():
    indexed_latitudes = enumerate([-0.005, 0.005, 0.015])
    pings = [
        ping(n * HOUR, latitude=lat, speed_kmph=81.0) for n, lat in indexed_latitudes
    ]
    expected = [(-1, 2, 1.0), (0, 3, 1.0), (1, 2, 0.5)]
    columns = "cell_y nearby_count anomalies_per_ping"
    return fleet(*pings, ping(3 * HOUR, latitude=0.019)), columns, expected


@example
def vehicle_state_intervals():
    pings = [make_ping_north(0, 0), make_ping_north(DAY, 2)]
    for secs, ignition in enumerate(["ON", "OFF", "off", None], 1):
        pings.append(
            make_ping_north(DAY + secs, 2, speed_kmph=0.0, ignition_status=ignition)
        )
    expected = [
        (1, "MOVING", 2, DAY),
        (2, "IDLE", 1, 1),
        (3, "STOPPED", 1, 1),
        (4, "OTHER", 2, 2),
    ]
    return fleet(*pings), "interval_no state ping_count credited_secs", expected


@example
def overspeed_episodes():
    readings = [(300, 96.0), (601, 96.1), (602, 80.0), (603, 81.0)]
    pings = [ping(secs, speed_kmph=speed) for secs, speed in readings]
    pings.append(ping(0, speed_kmph=81.0, driver_id=None))
    expected = [(1, None, 2, "MEDIUM"), (2, "D1", 1, "HIGH"), (3, "D1", 1, "MEDIUM")]
    return fleet(*pings), "episode_no driver_id ping_count severity", expected


@example
def harsh_speed_changes():
    readings = [(0, 0.0), (0.9, 60.0), (1, 50.0), (6, 100.0), (12, 0.0), (14, 19.9)]
    pings = [ping(secs, speed_kmph=speed) for secs, speed in readings]
    expected = [
        (timestamp_at(1), -10.0, "BRAKING"),
        (timestamp_at(6), 10.0, "ACCELERATION"),
    ]
    return fleet(*pings), "event_timestamp kmph_per_sec kind", expected


@example
def driver_safety_scorecard():
    readings = [
        ("A", 0, 40.0),
        ("A", 50, 81.0),
        ("B", 52, 40.0),
        ("C", 55, 40.0),
        ("D", 55.9, 81.0),
    ]
    pings = [
        make_ping_north(n * HOUR, km, driver_id=driver_id, speed_kmph=speed)
        for n, (driver_id, km, speed) in enumerate(readings)
    ]
    drivers = [{"driver_id": "A", "driver_name": name} for name in ("al", "Bo", None)]
    expected = [
        ("A", "Bo", 2.0, 1),
        ("B", None, 0.0, 2),
        ("C", None, 0.0, 2),
        ("D", None, None, None),
    ]
    return (
        fleet(*pings, drivers=drivers),
        "driver_id driver_name events_per_100km risk_rank",
        expected,
    )


@example
def driver_driving_spells():
    offsets_secs = [*range(0, 7201, 1800), *range(9001, 16202, 1800)]
    pings = [
        *map(ping, offsets_secs),
        ping(8000, speed_kmph=0.0),
        ping(16202, vehicle_id="V2"),
    ]
    tables = fleet(*pings, vehicles=[vehicle(), vehicle("V2")])
    expected = [(1, 7200, 1, False), (2, 7201, 2, True)]
    return tables, "spell_no duration_secs vehicle_count is_too_long", expected


@example
def driver_vehicle_usage():
    pings = [
        make_ping_north(n * HOUR, n * n, driver_id=driver_id)
        for n, driver_id in enumerate(["A", "B", "a", None])
    ]
    assignments = [("A", "V1"), ("A", "V1"), ("A", "V2"), ("B", None)]
    drivers = [
        {"driver_id": driver_id, "vehicle_id": vehicle_id}
        for driver_id, vehicle_id in assignments
    ]
    expected = [
        ("ASSIGNED", 1, 0.0),
        ("NOT_ASSIGNED", 1, 1.0),
        ("UNKNOWN_DRIVER", 1, 3.0),
    ]
    expected.append(("NO_DRIVER", 1, 5.0))
    return fleet(*pings, drivers=drivers), "assignment ping_count distance_km", expected


@example
def trip_plan_reconciliation():
    trips = [
        make_trip_plan("T1", None, 0),
        make_trip_plan("T1", 10.9, 50),
        make_trip_plan("T2", 0, None, vehicle_id="V2"),
    ]
    trips += [make_trip_plan("T3", 0, 9), make_trip_plan("T4", 0, 9, vehicle_id=None)]
    pings = [ping(0), ping(60), ping(70, trip_id="T2"), ping(80, trip_id="T4")]
    expected = [("T1", "MATCHED", -10, 10), ("T2", "OTHER_VEHICLE", 70, None)]
    expected += [("T3", "NOT_DRIVEN", None, None), ("T4", "UNPLANNED", None, None)]
    return (
        fleet(*pings, trips=trips),
        "trip_id outcome start_delay_secs end_delay_secs",
        expected,
    )


# Plans that are adjacent, overlap or share a start time, plus three that are always excluded.
TRIP_PLANS = [
    make_trip_plan("a", 0, 100),
    make_trip_plan("b", 100, 200),
    make_trip_plan("C", 100, 9 * DAY),
    make_trip_plan("d", 50, 101),
]
TRIP_PLANS += [
    make_trip_plan("e", 0, 999, status="CANCELLED"),
    make_trip_plan("f", 150, 20),
    make_trip_plan("g", 0, None),
]


@example
def overlapping_trip_plans():
    expected = [
        ("C", "b", 100, 200),
        ("C", "d", 100, 101),
        ("a", "d", 50, 100),
        ("b", "d", 100, 101),
    ]
    expected = [
        (a, b, timestamp_at(start), timestamp_at(end)) for a, b, start, end in expected
    ]
    return (
        fleet(trips=TRIP_PLANS),
        "trip_id_a trip_id_b overlap_start overlap_end",
        expected,
    )


@example
def match_untagged_pings():
    expected = [
        (timestamp_at(0), 1, "a"),
        (timestamp_at(99), 2, "d"),
        (timestamp_at(100), 3, "C"),
        (timestamp_at(9 * DAY), 0, None),
    ]
    pings = [ping(5), *(ping(timestamp, trip_id=None) for timestamp, _, _ in expected)]
    return (
        fleet(*pings, trips=TRIP_PLANS),
        "event_timestamp candidate_count matched_trip_id",
        expected,
    )


@example
def off_trip_usage():
    pings = [
        make_ping_north(0, 0),
        make_ping_north(600, 1),
        make_ping_north(1200, 3, trip_id=None),
        make_ping_north(1800, 7, trip_id="T2"),
    ]
    pings += [
        make_ping_north(2400, 15, trip_id=None, speed_kmph=0.0),
        make_ping_north(DAY, 20),
    ]
    trips = [
        make_trip_plan("T1", 0, 1),
        make_trip_plan("T1", 0, 2),
        make_trip_plan("T2", 0, 1, vehicle_id=None),
    ]
    columns = "untagged_km unplanned_km moving_km first_time last_time"
    return (
        fleet(*pings, trips=trips),
        columns,
        [(2.0, 4.0, 7.0, timestamp_at(1200), timestamp_at(1800))],
    )


@example
def route_performance():
    durations = [1000, 2000, 3000, 4000]
    delays = [900, 901, 0, None]
    pings = [ping(secs, trip_id=str(end)) for end in durations for secs in (0, end)]
    planned_ends = [
        None if delay is None else end - delay for end, delay in zip(durations, delays)
    ]
    trips = [
        make_trip_plan(str(secs), 0, end) for secs, end in zip(durations, planned_ends)
    ] + [make_trip_plan("idle", 0, 1)]
    columns = "trip_count median_secs p90_secs late_trips late_share"
    return fleet(*pings, trips=trips), columns, [(4, 2000, 4000, 1, 1 / 3)]


@example
def vehicle_stops():
    pings = [ping(secs, speed_kmph=0.0) for secs in (0, 299.9, 700)] + [
        ping(300),
        ping(800),
    ]
    pings.append(ping(400.9, speed_kmph=0.0, trip_id=None, ignition_status="Off"))
    pings += [
        ping(900, speed_kmph=0.0),
        ping(DAY, speed_kmph=0.0, ignition_status="OFF"),
    ]
    expected = [
        (timestamp_at(400.9), 300, None, False),
        (timestamp_at(900), DAY - 900, "T1", True),
    ]
    return fleet(*pings), "start_time dwell_secs trip_id engine_off", expected


@example
def resample_tracks():
    readings = [(0, 0.0), (120, 0.02), (721, 0.03), (800, 5.0)]
    pings = [ping(secs, latitude=lat) for secs, lat in readings]
    return (
        fleet(*pings),
        "minute_time latitude",
        [(timestamp_at(60), 0.01), (timestamp_at(120), 0.02)],
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently because each leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def check_example(
        name: str, tables: dict, columns: str, expected: list, filter_expr: str = "true"
    ) -> None:
        result_df = all_jobs()[name](spark, write_fleet(root / name, **tables))
        assert_same_rows(
            result_df.filter(filter_expr).select(*columns.split()), expected
        )

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        names = [test.callspec.params["name"] for test in tests]
        yield {
            name: pool.submit(check_example, name, *EXAMPLES[name]()) for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(outcomes, name):
    outcomes[name].result()
