"""Tests for vehicle journeys and geofence visits against sequential reference implementations."""

import math
import random
from collections import Counter
from itertools import groupby

from odograph.operators.geofences import geofence_visits
from odograph.operators.logbook import vehicle_journeys
from odograph.plans import maps
from odograph.schemas import PING
from tests.comparing import assert_same_rows
from tests.fleets import create_dataframe, ping, vehicle

ZONES_SCHEMA = "name string, corners array<struct<latitude: double, longitude: double>>"


def compute_expected_journeys(track: list[dict]) -> list[tuple]:
    in_stop, journeys = [], []
    for is_stationary, run in groupby(track, lambda row: row["speed_kmph"] == 0):
        times = [row["event_timestamp"].replace(microsecond=0) for row in run]
        in_stop += [
            is_stationary and (times[-1] - times[0]).total_seconds() >= 300
        ] * len(times)
    for is_stop, group in groupby(range(len(track)), in_stop.__getitem__):
        indices = list(group)
        if is_stop or all(track[n]["speed_kmph"] == 0 for n in indices):
            continue
        first, last = max(indices[0] - 1, 0), min(indices[-1] + 1, len(track) - 1)
        columns = "event_timestamp", "latitude", "longitude"
        endpoints = [track[n][column] for n in (first, last) for column in columns]
        distance_km = sum(
            (row["dist_to_prev_km"] or 0 for row in track[first + 1 : last + 1]), 0.0
        )
        trip_counts = Counter(
            track[n]["trip_id"] for n in indices if track[n]["trip_id"] is not None
        )
        trip_id = min(
            trip_counts, key=lambda trip: (-trip_counts[trip], trip), default=None
        )
        journeys.append(
            (
                len(journeys) + 1,
                *endpoints,
                distance_km,
                trip_id,
                last - first == len(indices) + 1,
            )
        )
    return journeys


def test_journeys_are_delimited_by_stops(messy, as_if_large):
    def sort_key(row: dict) -> tuple:
        return (
            row["vehicle_id"],
            row["event_timestamp"],
            row["event_id"] is None,
            row["event_id"],
        )

    tracks = groupby(
        sorted(messy.metrics.toArrow().to_pylist(), key=sort_key),
        lambda r: sort_key(r)[0],
    )
    expected = [
        (vehicle_id, *journey)
        for vehicle_id, track in tracks
        for journey in compute_expected_journeys(list(track))
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(vehicle_journeys(messy.pings), expected)


def test_geofence_visits_handle_concave_overlapping_and_large_zones(
    spark, warehouse_of, as_if_large
):
    polygons = {
        "notched": [(-2, -2), (-2, 2), (2, 2), (1, 0), (2, -2)],
        "speck": [(0, 0), (0, 1e-6), (0, 1e-6), (1e-6, 0)],
        "vast": [(-80, -80), (80, 80), (80, -80)],
    }
    contains_point = {
        "notched": lambda y, x: abs(x) <= 2 and -2 <= y <= 1 + abs(x) / 2,
        "speck": lambda y, x: y == x == 0,
        "vast": lambda y, x: x <= y <= 80,
    }
    rng = random.Random(3)
    coordinates = [n / 2 for n in range(-5, 6)] + [0.0, 0.0, math.nan, 1e300]
    pings = [
        ping(
            n * 900,
            vehicle_id=vehicle_id,
            latitude=rng.choice(coordinates),
            longitude=rng.choice(coordinates),
        )
        for vehicle_id in "AB"
        for n in range(200)
    ]
    expected = []
    for track, zone in (
        (pings[start:][:200], zone) for start in (0, 200) for zone in polygons
    ):
        times = [row["event_timestamp"] for row in track] + [None]
        in_zone = [
            contains_point[zone](row["latitude"], row["longitude"]) for row in track
        ]
        runs = [
            list(run)
            for is_inside, run in groupby(range(200), in_zone.__getitem__)
            if is_inside
        ]
        for visit_no, run in enumerate(runs, 1):
            visit_times = times[run[0]], times[run[-1]], times[run[-1] + 1]
            expected.append(
                (track[0]["vehicle_id"], zone, visit_no, *visit_times, len(run))
            )

    input_dir = warehouse_of(pings, vehicles=list(map(vehicle, "AB"))).inputs.folder
    zone_rows = [
        (name, [(float(y), float(x)) for y, x in vertices])
        for name, vertices in polygons.items()
    ]
    spark.createDataFrame(zone_rows, ZONES_SCHEMA).write.parquet(
        f"{input_dir}/zones.parquet"
    )
    assert {row[1] for row in expected} == set(polygons)
    assert_same_rows(maps.geofence_visits(spark, input_dir), expected)
    assert geofence_visits(
        create_dataframe(spark, pings[:3], PING),
        create_dataframe(spark, [], ZONES_SCHEMA),
    ).isEmpty()
