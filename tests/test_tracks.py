"""Compare track operators with sequential pure-Python reference implementations."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from odograph.operators.simplification import simplify_tracks
from odograph.operators.smoothing import smooth_tracks
from odograph.operators.tracks import repair_spikes
from odograph.schemas import PING
from tests.comparing import assert_same_rows
from tests.fleets import create_dataframe, ping


def group_pings_into_tracks(pings: list[dict], *keys: str) -> list[list[dict]]:
    tracks = defaultdict(list)
    for row in pings:
        tracks[tuple(row[key] for key in keys)].append(row)
    return [
        sorted(
            rows,
            key=lambda r: (r["event_timestamp"], r["event_id"] is None, r["event_id"]),
        )
        for rows in tracks.values()
    ]


def secs_between(start_ping: dict, end_ping: dict) -> float:
    start, end = (
        row["event_timestamp"].replace(microsecond=0) for row in (start_ping, end_ping)
    )
    return (end - start).total_seconds()


def generate_winding_track(count: int, seed: int, **overrides: object) -> list[dict]:
    """Generate a continuous random-walk track with stops and multiple pings per second."""
    rng = random.Random(seed)
    lat = lon = bearing = secs = 0.0
    rows = []
    for _ in range(count):
        bearing += rng.gauss(0, 0.4)
        step = rng.choice([0, 0.0002, 0.0004])
        lat = lat + step * math.cos(bearing)
        lon = lon + step * math.sin(bearing)
        secs += rng.choice([0, 0, 0, 0.1, 1, 20])
        gps_fix = {
            "latitude": 40 + lat,
            "longitude": 60 + lon,
            "gps_accuracy": rng.uniform(1, 90),
        }
        rows.append(ping(secs, **gps_fix, **overrides))
    return rows


def compute_expected_filtered_track(track: list[dict]) -> list[tuple]:
    rows = []
    for prev_row, row in itertools.pairwise([None, *track]):
        accuracy, measurement = row["gps_accuracy"], (row["latitude"], row["longitude"])
        noise = (
            accuracy**2 if accuracy is not None and 0 < accuracy < math.inf else 100.0
        )
        if prev_row is None or secs_between(prev_row, row) > 600:
            estimate, variance = measurement, noise
        else:
            variance += 9 * secs_between(prev_row, row)
            gain = variance / (variance + noise)
            estimate = [
                prior + gain * (observed - prior)
                for prior, observed in zip(estimate, measurement)
            ]
            variance = gain * noise
        event_key = row["event_id"], row["vehicle_id"], row["event_timestamp"]
        rows.append((*event_key, *estimate, variance))
    return rows


@pytest.mark.parametrize("is_sliced", [False, True])
def test_smoothing_matches_sequential_kalman_filter(request, spark, messy, is_sliced):
    pings = messy.pings.toArrow().to_pylist() + generate_winding_track(
        1500, 1, vehicle_id="NEVER_RESETS"
    )
    latitude_by_secs = {0: 1.0, 1: math.inf, 2: math.inf, 3: 1.0, 700: 1.0}
    pings += [
        ping(secs, vehicle_id="LOST", latitude=lat)
        for secs, lat in latitude_by_secs.items()
    ]
    if is_sliced:
        request.getfixturevalue("as_if_large")
    expected = [
        row
        for track in group_pings_into_tracks(pings, "vehicle_id")
        for row in compute_expected_filtered_track(track)
    ]
    assert_same_rows(smooth_tracks(create_dataframe(spark, pings, PING)), expected)


def offset(point: tuple, start: tuple, end: tuple) -> float:
    chord = [b - a for a, b in zip(start, end)]
    squared_length = sum(delta * delta for delta in chord)
    projection = (
        sum((p - a) * delta for p, a, delta in zip(point, start, chord))
        / squared_length
        if squared_length
        else 0
    )
    return math.dist(
        point,
        [a + min(max(projection, 0), 1) * delta for a, delta in zip(start, chord)],
    )


def compute_expected_simplified_track(track: list[dict]) -> list[tuple]:
    points = [(row["latitude"], row["longitude"]) for row in track]
    retained_indices, spans = {0, len(points) - 1}, [(0, len(points) - 1)]
    if not all(map(math.isfinite, itertools.chain(*points))):
        retained_indices, spans = range(len(points)), []
    for first, last in spans:
        distances = [
            offset(point, points[first], points[last])
            for point in points[first + 1 : last]
        ]
        max_distance = max(distances, default=0)
        if max_distance > 0.0005 + 1e-12:
            split_index = (
                first
                + 1
                + [distance >= max_distance - 1e-12 for distance in distances].index(
                    True
                )
            )
            retained_indices.add(split_index)
            spans += [(first, split_index), (split_index, last)]
    track_key = track[0]["trip_id"], track[0]["vehicle_id"]
    return [
        (*track_key, index + 1, track[index]["event_timestamp"], *points[index])
        for index in retained_indices
    ]


@pytest.mark.parametrize("task_points", [10_000, 150])
def test_simplification_matches_douglas_peucker(spark, messy, as_if_large, task_points):
    spiky_track = generate_winding_track(900, 2, trip_id="SPIKY")
    for index, coordinates in zip(
        range(20, 500, 15), itertools.cycle([(0.0, 0.0)] * 2 + [(91.0, 181.0)])
    ):
        spiky_track[index]["latitude"], spiky_track[index]["longitude"] = coordinates
    nan_track = generate_winding_track(200, 3, trip_id="BROKEN")
    nan_track[70]["latitude"] = math.nan
    pings = [
        *messy.pings.filter("trip_id IS NOT NULL").toArrow().to_pylist(),
        *spiky_track,
        *nan_track,
        *(ping(n, trip_id="STRAIGHT", latitude=n / 1000) for n in range(400)),
        *(
            ping(n, trip_id="LOOP", latitude=abs(n % 200 - 100) / 1000)
            for n in range(401)
        ),
        ping(0, trip_id="SINGLE"),
    ]
    tracks = group_pings_into_tracks(pings, "trip_id", "vehicle_id")
    actual_df = simplify_tracks(
        create_dataframe(spark, pings, PING), task_points=task_points
    )
    assert_same_rows(
        actual_df,
        [row for track in tracks for row in compute_expected_simplified_track(track)],
    )


def compute_valid_segment_km(prev_row: dict | None, row: dict) -> float | None:
    """Return the segment distance in kilometers, or None for a GPS jump."""
    if prev_row is None:
        return 0.0
    coords_rad = [
        math.radians(endpoint[axis])
        for endpoint in (prev_row, row)
        for axis in ("latitude", "longitude")
    ]
    km, secs = math.nan, secs_between(prev_row, row)
    if all(map(math.isfinite, coords_rad)):
        unit_vectors = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lat, lon in (coords_rad[:2], coords_rad[2:])
        ]
        km = 2 * 6371 * math.asin(math.dist(*unit_vectors) / 2)
    return None if secs and not km / secs * 3600 <= 200 else km


def test_spike_repair_matches_distance_recomputed_without_spikes(
    spark, messy, as_if_large
):
    latitudes = [5, 1, 5, 1.01, 1.02, 7, 7, 1.03, 3, 9, 4, 1.04, 8, 2, 2.01, 6]
    pings = messy.pings.toArrow().to_pylist() + [
        ping(12 * 3600 + (n - 9) * 60, vehicle_id="MIDNIGHT", latitude=float(lat))
        for n, lat in enumerate(latitudes)
    ]
    daily_totals = defaultdict(lambda: [0, 0.0, 0.0])

    def get_daily_totals(row: dict) -> list:
        return daily_totals[int(f"{row['event_timestamp']:%Y%m%d}"), row["vehicle_id"]]

    for track in group_pings_into_tracks(pings, "vehicle_id"):
        distances = [
            compute_valid_segment_km(*pair)
            for pair in itertools.pairwise([None, *track])
        ]
        spike_flags = [
            pair == (None, None) for pair in itertools.pairwise([*distances, 0.0])
        ]
        for row, km, is_spike in zip(track, distances, spike_flags):
            get_daily_totals(row)[0] += is_spike
            get_daily_totals(row)[1] += km or 0
        clean_track = [row for row, is_spike in zip(track, spike_flags) if not is_spike]
        for prev_row, row in itertools.pairwise([None, *clean_track]):
            get_daily_totals(row)[2] += compute_valid_segment_km(prev_row, row) or 0
    expected = [(*key, *measures) for key, measures in daily_totals.items()]
    assert_same_rows(repair_spikes(create_dataframe(spark, pings, PING)), expected)
