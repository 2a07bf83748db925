"""Boundary tests for segment metrics and the three anomaly rules."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from odograph.operators import anomalies, episodes
from odograph.rules import DEFAULT_RULES, Rules
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import KM_PER_DEGREE, timestamp_at, make_idle_pings, ping, vehicle

METRIC_COLUMNS = (
    "raw_dist_km",
    "time_to_prev_secs",
    "calc_speed_kmph",
    "dist_to_prev_km",
)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (ping(0.9), ping(1.1), (0.0, 1, 0.0, 0.0)),
        (ping(0.1), ping(0.9, latitude=13.0), (KM_PER_DEGREE, 0, None, KM_PER_DEGREE)),
        (
            ping(0),
            ping(1800, latitude=13.0),
            (KM_PER_DEGREE, 1800, 2 * KM_PER_DEGREE, 0.0),
        ),
        (ping(0), ping(60, longitude=math.inf), (math.nan, 60, math.nan, 0.0)),
        (
            ping(0),
            ping(0, latitude=-12.0, longitude=-103.0),
            (180 * KM_PER_DEGREE, 0, None, 180 * KM_PER_DEGREE),
        ),
        (
            ping(datetime(1969, 12, 31, 23, 59, 59, 900_000)),
            ping(datetime(1970, 1, 1, 0, 0, 0, 100_000)),
            (0.0, 1, 0.0, 0.0),
        ),
        (
            ping(datetime(2025, 3, 9, 2, 30)),
            ping(datetime(2025, 3, 9, 3)),
            (0.0, 1800, 0.0, 0.0),
        ),
    ],
    ids=[
        "boundary",
        "same second",
        "jump",
        "not finite",
        "antipodes",
        "epoch",
        "summer time",
    ],
)
def test_segment_metrics(warehouse_of, first, second, expected):
    metrics_df = warehouse_of([second, first]).metrics
    assert_same_rows(metrics_df.select(*METRIC_COLUMNS), [(None,) * 4, expected])


def test_overspeeding_thresholds_are_exclusive(warehouse_of):
    warehouse = warehouse_of(
        [ping(speed, speed_kmph=float(speed)) for speed in (80, 81, 96, 97)]
    )
    result_df = anomalies.detect_overspeeding(
        warehouse.pings, warehouse.inputs.vehicles
    )
    expected = [
        (timestamp_at(81), "MEDIUM"),
        (timestamp_at(96), "MEDIUM"),
        (timestamp_at(97), "HIGH"),
    ]
    assert_same_rows(result_df.select("start_time", "severity"), expected)


def test_overspeeding_is_evaluated_for_each_matching_vehicle_row(warehouse_of):
    vehicles = [
        vehicle("V1", vehicle_type)
        for vehicle_type in ("LCV", "LCV", "3W", "lcv", "VAN", None)
    ]
    warehouse = warehouse_of([ping(0, speed_kmph=85.0)], vehicles=vehicles)
    result_df = anomalies.detect_overspeeding(
        warehouse.pings, warehouse.inputs.vehicles
    )
    assert collect_sorted_rows(result_df, "severity") == [
        ("HIGH",),
        ("MEDIUM",),
        ("MEDIUM",),
    ]


def test_custom_high_speed_factor_has_no_floating_point_error(warehouse_of):
    rules = Rules(speed_limits={"LCV": 100}, high_speed_factor=1.15)
    warehouse = warehouse_of([ping(0, speed_kmph=115.0)])
    result_df = anomalies.detect_overspeeding(
        warehouse.pings, warehouse.inputs.vehicles, rules
    )
    assert collect_sorted_rows(result_df, "severity") == [("MEDIUM",)]


def test_idling_severity_and_ids_are_assigned_after_filtering(warehouse_of):
    durations = (900, 901, 1799, 1800, 3599, 3600)
    pings = [
        row
        for i, secs in enumerate(durations)
        for row in make_idle_pings(i * 5000, secs)
    ]
    result_df = anomalies.detect_excessive_idling(warehouse_of(pings).pings)
    assert collect_sorted_rows(result_df, "event_id", "duration_secs", "severity") == [
        ("IDLE_0000001", 901, "LOW"),
        ("IDLE_0000002", 1799, "LOW"),
        ("IDLE_0000003", 1800, "MEDIUM"),
        ("IDLE_0000004", 3599, "MEDIUM"),
        ("IDLE_0000005", 3600, "HIGH"),
    ]


def test_idle_episodes_split_only_on_gaps_over_five_minutes(warehouse_of):
    pings = [
        ping(0, speed_kmph=0.0, driver_id=None),
        ping(100),
        ping(300.9, speed_kmph=0.0),
        ping(601, speed_kmph=0.0),
    ]
    result_df = episodes.idle_episodes(warehouse_of(pings).pings)
    columns = ["episode_no", "duration_secs", "ping_count", "driver_id"]
    assert_same_rows(result_df.select(*columns), [(1, 300, 2, None), (2, 0, 1, "D1")])


@pytest.mark.parametrize(
    "mistake",
    [
        {"speed_limits": {}},
        {"speed_limits": {"LCV": 80.5}},
        {"idle_gap_secs": -1},
        {"idle_medium_secs": 4000},
    ],
)
def test_invalid_rules_raise_value_error(mistake):
    with pytest.raises(ValueError):
        replace(DEFAULT_RULES, **mistake)
