"""Tests for stop neighbours, stop places, vehicle pools and routes against brute-force results."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest

from odograph.operators import driving, routes
from odograph.operators import similarity as route_similarity
from odograph.operators.neighbours import stop_neighbours
from odograph.operators.places import stop_places
from odograph.operators.similarity import similar_routes
from odograph.schemas import PING
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import timestamp_at, create_dataframe, ping

COORDINATE_COLUMNS = ("latitude", "longitude")
STOP_SCHEMA = (
    "vehicle_id string, start_time timestamp_ntz, end_time timestamp_ntz, dwell_secs long, "
    "latitude double, longitude double"
)


@pytest.fixture(scope="module")
def stops() -> list[dict]:
    """Generate stops in a dense cluster, near the date line and near a pole, some back to back."""
    rng = random.Random(5)
    rows = []
    for vehicle_no in range(120):
        start_secs = rng.randrange(4) * 300
        for _ in range(4):
            hotspot = (10 + rng.gauss(0, 0.001), 20 + rng.gauss(0, 0.001))
            date_line = (rng.gauss(0, 0.001), rng.choice([179.9995, -179.9995, 180.0]))
            pole = (90 - rng.random() / 500, rng.uniform(-180, 180))
            locations = [
                hotspot,
                (10.0, 20.0),
                date_line,
                pole,
                (91.0, 181.0),
                (math.nan, 20.0),
            ]
            lat, lon = rng.choices(locations, [60, 10, 12, 12, 3, 3])[0]
            dwell_secs = rng.choices([300, 1500, 10**8], [5, 4, 1])[0]
            times = {
                "start_time": timestamp_at(start_secs),
                "end_time": timestamp_at(start_secs + dwell_secs),
                "dwell_secs": dwell_secs,
            }
            rows.append(
                {
                    "vehicle_id": f"V{vehicle_no}",
                    **times,
                    "latitude": lat,
                    "longitude": lon,
                }
            )
            start_secs += dwell_secs + rng.choice([0, 0.5, 300, 300])
    return rows


def filter_valid_coordinates(rows: list[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
    ]


def haversine_km(point_a: dict, point_b: dict) -> float:
    lat_a = math.radians(point_a["latitude"])
    lat_b = math.radians(point_b["latitude"])
    delta_lon = math.radians(point_a["longitude"] - point_b["longitude"])
    lon_term = math.sin(delta_lon / 2) ** 2 * math.cos(lat_a) * math.cos(lat_b)
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def find_connected_components(edges: list[tuple]) -> list[set]:
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return components


@pytest.mark.parametrize("crowd", [1000, 8])
def test_stop_neighbours_match_brute_force_regardless_of_density(spark, stops, crowd):
    expected = []
    for stop in filter_valid_coordinates(stops):
        neighbours = [
            other
            for other in filter_valid_coordinates(stops)
            if other["vehicle_id"] != stop["vehicle_id"]
            and other["start_time"] <= stop["start_time"] <= other["end_time"]
            and haversine_km(stop, other) <= 0.2
        ]
        vehicle_count = len({other["vehicle_id"] for other in neighbours})
        earliest_start = min(
            (other["start_time"] for other in neighbours), default=None
        )
        stop_fields = stop["vehicle_id"], stop["start_time"], stop["dwell_secs"]
        expected.append((*stop_fields, vehicle_count, earliest_start))
    assert_same_rows(
        stop_neighbours(create_dataframe(spark, stops, STOP_SCHEMA), crowd=crowd),
        expected,
    )


def test_stop_places_are_connected_components_of_grid_cells(spark, stops, as_if_large):
    stops_by_cell = defaultdict(list)
    for stop in filter_valid_coordinates(stops):
        stops_by_cell[
            tuple(math.floor(stop[axis] * 1000) for axis in COORDINATE_COLUMNS)
        ].append(stop)
    edges = [
        pair
        for pair in itertools.product(stops_by_cell, repeat=2)
        if math.dist(*pair) < 1.5
    ]
    expected = []
    for cells in find_connected_components(edges):
        place_stops = [stop for cell in cells for stop in stops_by_cell[cell]]
        counts = (
            len(cells),
            len(place_stops),
            len({stop["vehicle_id"] for stop in place_stops}),
        )
        centroid = [
            statistics.mean(stop[axis] for stop in place_stops)
            for axis in COORDINATE_COLUMNS
        ]
        if len(place_stops) >= 3:
            expected.append(
                (
                    *min(cells),
                    *counts,
                    *centroid,
                    sum(s["dwell_secs"] for s in place_stops),
                )
            )
    assert_same_rows(stop_places(create_dataframe(spark, stops, STOP_SCHEMA)), expected)


def test_pools_distinguish_vehicles_and_drivers_with_same_id(spark, as_if_large):
    rng = random.Random(6)
    ids = ["", "～", "\U0001f69a", *map(str, range(80))]
    pairs = [(rng.choice(ids), rng.choice([*ids, *[None] * 9])) for _ in range(110)]
    pairs += [("～a", "shared"), ("\U0001f69aa", "shared")]
    edges = [
        [("v", vehicle_id)] + [("d", driver_id)] * (driver_id is not None)
        for vehicle_id, driver_id in pairs
    ]
    expected = []
    for pool in find_connected_components(edges):
        vehicles = [node_id for node_type, node_id in pool if node_type == "v"]
        expected += [
            (vehicle_id, min(vehicles), len(vehicles), len(pool) - len(vehicles))
            for vehicle_id in vehicles
        ]
    pings = [
        ping(0, vehicle_id=vehicle_id, driver_id=driver_id)
        for vehicle_id, driver_id in pairs
    ]
    assert_same_rows(
        driving.vehicle_pools(create_dataframe(spark, pings, PING)), expected
    )


def test_fastest_routes_combine_directed_lanes(spark):
    lanes = [
        ("A", "B", 10),
        ("B", "C", 10),
        ("A", "C", 25),
        ("C", "C", 5),
        ("C", "a", 0),
    ]
    rows = [dict(zip([*routes.ROUTE_KEYS, "median_secs"], lane)) for lane in lanes]
    schema = "origin_city string, destination_city string, median_secs long"
    expected = [("A", "B", 10, 1, 10), ("A", "C", 20, 2, 25), ("B", "C", 10, 1, 10)]
    assert (
        collect_sorted_rows(
            routes.fastest_routes(create_dataframe(spark, rows, schema))
        )
        == expected
    )


def test_similar_routes_have_no_false_positives_and_high_recall(spark, as_if_large):
    rng = random.Random(7)
    pings = [ping(0, trip_id="0", latitude=91.0, vehicle_id=""), ping(0, trip_id=None)]
    cells_by_trip, vehicle_by_trip = {}, {}
    for trip in map(str, range(400)):
        road, start, length = (
            rng.randrange(-15, 15),
            rng.randrange(-6, 4),
            rng.randrange(3, 14),
        )
        cells_by_trip[trip] = {
            (start + n, road + (rng.random() < 0.08)) for n in range(length)
        }
        vehicle_by_trip[trip] = "SOLE" if road < -10 else rng.choice("AABC")
        for cell in cells_by_trip[trip]:
            cell_centre = {
                axis: (index + 0.5) / 50
                for axis, index in zip(COORDINATE_COLUMNS, cell)
            }
            pings.append(
                ping(0, trip_id=trip, vehicle_id=vehicle_by_trip[trip], **cell_centre)
            )
    expected_matches = defaultdict(dict)
    for trip, other in itertools.permutations(cells_by_trip, 2):
        cells = cells_by_trip[trip]
        other_cells = cells_by_trip[other]
        jaccard = len(cells & other_cells) / len(cells | other_cells)
        if (
            min(len(cells), len(other_cells)) >= 5
            and vehicle_by_trip[trip] != vehicle_by_trip[other]
            and jaccard >= 0.7
        ):
            expected_matches[trip][other] = jaccard
    actual = collect_sorted_rows(similar_routes(create_dataframe(spark, pings, PING)))
    for trip, cell_count, other, jaccard in actual:
        assert (cell_count, jaccard) == (
            len(cells_by_trip[trip]),
            expected_matches[trip][other],
        )
    assert (
        len({row[0] for row in actual})
        == len(actual)
        >= 0.95 * len(expected_matches)
        > 50
    )


def test_candidate_pairs_scale_linearly_with_trips_on_busy_corridor(spark, monkeypatch):
    original_matcher = route_similarity._best_mates
    candidate_counts = {}

    def count_and_match(candidates, tiles):
        candidate_counts[trip_count] = (
            candidate_counts.get(trip_count, 0) + candidates.count()
        )
        return original_matcher(candidates, tiles)

    monkeypatch.setattr(route_similarity, "_best_mates", count_and_match)
    for trip_count in (300, 1200):
        pings = []
        # All trips share 15 of their 20 cells. Only the first 20 form pairs that share four more.
        for trip in range(trip_count):
            extra_cells = [
                (2 + (trip // 2 if trip < 20 and n < 4 else 20 + trip), n)
                for n in range(5)
            ]
            for cell in [(0, n) for n in range(15)] + extra_cells:
                cell_centre = {
                    axis: (index + 0.5) / 50
                    for axis, index in zip(COORDINATE_COLUMNS, cell)
                }
                pings.append(
                    ping(0, trip_id=str(trip), vehicle_id=str(trip), **cell_centre)
                )
        result_df = similar_routes(create_dataframe(spark, pings, PING))
        assert_same_rows(
            result_df, [(str(n), 20, str(n ^ 1), 19 / 21) for n in range(20)]
        )
    assert candidate_counts[1200] < 5 * candidate_counts[300]
