"""Tests for models and approximate aggregates, using held-out data and known ground truth."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from odograph.models import (
    activity_forecast,
    driving_styles,
    road_network,
    vehicle_types,
)
from odograph.models.trip_outcomes import DurationModel, LatenessModel, split_trips
from odograph.models.unusual_trips import score_trips
from odograph.operators import sketches
from odograph.plans import learning
from odograph.schemas import DAILY_SUMMARY, PING, VEHICLES
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import KM_PER_DEGREE, create_dataframe, ping, vehicle


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def test_duration_model_beats_median_baseline_on_holdout(spark, large_dir, tmp_path):
    scored = learning.trip_duration_model(spark, large_dir, str(tmp_path)).toPandas()
    mae = (scored.predicted_secs - scored.actual_secs).abs().mean(skipna=False)
    baseline_mae = (scored.baseline_secs - scored.actual_secs).abs().mean()
    assert len(scored) > 1000 and mae < 0.7 * baseline_mae
    report_df = spark.read.parquet(f"{tmp_path}/quality")
    assert_same_rows(report_df, [(len(scored), mae, baseline_mae)])


def test_lateness_model_meets_auc_and_calibration_on_holdout(
    spark, large_dir, tmp_path
):
    scored = learning.late_arrival_model(spark, large_dir, str(tmp_path)).toPandas()
    probs = scored.late_probability.to_numpy()
    auc = (np.sign(probs[scored.is_late, None] - probs[~scored.is_late]).mean() + 1) / 2
    assert auc > 0.7 and abs(probs.mean() - scored.is_late.mean()) < 0.04
    report_df = spark.read.parquet(f"{tmp_path}/quality")
    assert_same_rows(
        report_df, [(len(scored), auc, probs.mean(), scored.is_late.mean())]
    )


def test_saved_model_scores_unlabelled_trips_with_unseen_values(spark, messy, tmp_path):
    train_df, test_df = split_trips(
        messy.reconciled_trips, messy.fleet, learning.TRAINING_CUTOFF
    )
    DurationModel(spark, str(tmp_path)).fit(train_df)
    unlabelled_df = test_df.drop("actual_end", "actual_secs", "is_late").withColumns(
        {"vehicle_id": lit("NEW"), "origin_city": lit(None).cast("string")}
    )
    predictions = collect_sorted_rows(
        DurationModel(spark, str(tmp_path)).predict(unlabelled_df), "predicted_secs"
    )
    assert len(predictions) == test_df.count() > 0
    assert all(0 <= secs < math.inf for (secs,) in predictions)


@pytest.mark.parametrize("trip_count", [0, 1])
def test_trip_models_handle_empty_or_single_row_training_set(
    spark, messy, tmp_path, trip_count
):
    train_df, test_df = split_trips(
        messy.reconciled_trips, messy.fleet, learning.TRAINING_CUTOFF
    )
    for model_cls, output_col in (
        (DurationModel, "predicted_secs"),
        (LatenessModel, "late_probability"),
    ):
        model = model_cls(spark, f"{tmp_path}/{output_col}")
        model.fit(train_df.orderBy("trip_id").limit(trip_count))
        predictions = [
            value
            for (value,) in collect_sorted_rows(model.predict(test_df), output_col)
        ]
        assert all(
            math.isfinite(value) if trip_count else value is None
            for value in predictions
        )


def test_driving_styles_have_low_within_cluster_variance(spark, large_dir):
    styles = learning.driver_style_clusters(spark, large_dir).toPandas()
    features = styles[list(driving_styles.DRIVING_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(styles.cluster_no).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(styles)), styles.cluster_no].sum()
        < 0.5 * scaled.size
    )
    assert (squared_distances.argmin(axis=1) == styles.cluster_no).mean() > 0.95


def test_driving_speed_features_use_only_finite_moving_pings(warehouse_of):
    speeds = [40.0] * 15 + [100.0] * 5 + [0.0] * 4 + [math.nan]
    pings = [ping(n, speed_kmph=speed) for n, speed in enumerate(speeds)]
    warehouse = warehouse_of(pings + [ping(n, driver_id="RARE") for n in range(19)])
    features_df = driving_styles.compute_driving_features(
        warehouse.pings, warehouse.fleet
    )
    assert collect_sorted_rows(driving_styles.cluster_styles(features_df)) == [
        ("D1", 55.0, 0.25, 0.16, 0)
    ]


def test_vehicle_type_inference_meets_accuracy_on_holdout(spark, large_dir, tmp_path):
    predictions = learning.vehicle_type_inference(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    labelled = predictions.dropna(subset="known_type")
    accuracy = (labelled.known_type == labelled.predicted_type).mean()
    assert accuracy > 0.75 and set(predictions.predicted_type) == {
        "BIKE",
        "3W",
        "LCV",
        "HCV",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quality"), [(len(labelled), accuracy)]
    )


def test_vehicle_type_inference_has_no_label_leakage(warehouse_of):
    vehicles = [vehicle("KNOWN", "HCV"), vehicle("ODD", "VAN")]
    pings = [
        ping(n, vehicle_id=row["vehicle_id"]) for row in vehicles for n in range(20)
    ]
    warehouse = warehouse_of(pings, vehicles=vehicles)
    predictions_df = vehicle_types.infer_vehicle_types(warehouse.pings, warehouse.fleet)
    assert collect_sorted_rows(predictions_df) == [
        ("KNOWN", 20, "HCV", None),
        ("ODD", 20, None, "HCV"),
    ]


def test_forecast_beats_daily_mean_baseline(spark, large_dir):
    forecast = learning.active_vehicle_forecast(spark, large_dir).toPandas()
    mae = (
        (forecast.forecast_vehicles - forecast.actual_vehicles).abs().mean(skipna=False)
    )
    assert (
        mae < 0.7 * (forecast.baseline_vehicles - forecast.actual_vehicles).abs().mean()
    )


def test_forecast_counts_inactive_days_and_ignores_data_after_cutoff(spark):
    fleet_df = create_dataframe(
        spark, [vehicle(f"V{n}", customer_id=f"C{n}") for n in (1, 2)], VEHICLES
    )
    rows = [(20250106, "V1", 5.0), (20250107, "UNOWNED", 5.0), (20250107, "V2", 0.9)]
    rows += [(20250114, "V1", 5.0), (20250114, "V2", 5.0)]
    daily_df = create_dataframe(
        spark, [dict(zip(DAILY_SUMMARY.names, row)) for row in rows], DAILY_SUMMARY
    )
    assert collect_sorted_rows(
        activity_forecast.forecast_active_vehicles(
            daily_df, fleet_df, date(2025, 1, 13)
        )
    ) == [
        ("C1", 20250113, 0, 0.5, 1.0),
        ("C1", 20250114, 1, 0.5, 0.0),
        ("C1", 20250115, 0, 0.5, 0.5),
    ]


def generate_route_pings(
    trip_id: str, waypoints: list[tuple], speed_kmph: float, rng: random.Random
) -> list[dict]:
    """Generate noisy pings 400 m apart on a route near (0, 0); ``trip_id`` is also the vehicle ID."""
    rows = []
    for start, end in zip(waypoints, waypoints[1:]):
        num_steps = round(math.dist(start, end) * KM_PER_DEGREE / 0.4)
        for fraction in (np.arange(num_steps) + rng.random()) / num_steps:
            lat, lon = (
                a + (b - a) * fraction + rng.gauss(0, 5e-5) for a, b in zip(start, end)
            )
            ids = {"vehicle_id": trip_id, "trip_id": trip_id}
            secs = len(rows) * 0.4 / speed_kmph * 3600
            rows.append(
                ping(secs, latitude=lat, longitude=lon, speed_kmph=speed_kmph, **ids)
            )
    return rows


def test_detours_and_slow_trips_are_flagged_as_route_outliers(warehouse_of):
    rng = random.Random(10)
    direct_path = [(0.01, 0.01), (0.01, 0.3)]
    pings_by_trip = {
        str(n): generate_route_pings(str(n), direct_path, rng.uniform(40, 50), rng)
        for n in range(20)
    }
    pings_by_trip["DETOUR"] = generate_route_pings(
        "DETOUR", [direct_path[0], (0.2, 0.15), direct_path[1]], 45.0, rng
    )
    pings_by_trip["CRAWL"] = generate_route_pings("CRAWL", direct_path, 12.0, rng)
    pings_by_trip["3"][9]["latitude"] = 91.0
    route = {"origin_city": "A", "destination_city": "B"}
    warehouse = warehouse_of(
        sum(pings_by_trip.values(), []),
        vehicles=list(map(vehicle, pings_by_trip)),
        trips=[
            {"trip_id": trip_id, "vehicle_id": trip_id, **route}
            for trip_id in pings_by_trip
        ],
    )
    scores = (
        score_trips(warehouse.pings, warehouse.inputs.trips)
        .toPandas()
        .set_index("trip_id")
    )
    assert len(scores) == 22 and set(scores.index[scores.is_unusual]) == {
        "CRAWL",
        "DETOUR",
    }
    assert scores.main_sign["CRAWL"] == "slowness"
    assert scores.main_sign["DETOUR"] in ("detour", "off_corridor")


def test_inferred_roads_have_expected_length_and_speed(warehouse_of):
    rng = random.Random(11)
    # The fast road runs along a grid line, the slow one crosses it, and one vehicle goes off-road.
    roads = {70.0: [(0.0, 0.0), (0.0, 0.2)], 30.0: [(-0.1, 0.102), (0.1, 0.102)]}
    trips = {
        f"{kmph}/{n}": (waypoints, kmph)
        for kmph, waypoints in roads.items()
        for n in range(12)
    }
    trips["LONER"] = ([(0.5, 0.5), (0.6, 0.6)], 50.0)
    pings = [
        row
        for trip_id, trip in trips.items()
        for row in generate_route_pings(trip_id, *trip, rng)
    ]
    metrics_df = warehouse_of(pings, vehicles=list(map(vehicle, trips))).metrics
    segments = road_network.road_statistics(
        *road_network.learn_roads(metrics_df)
    ).toPandas()
    assert segments.segment_id.is_unique and segments.from_lat.max() < 0.2
    assert segments.length_km.sum() == pytest.approx(0.4 * KM_PER_DEGREE, rel=0.06)
    assert segments.matched_pings.sum() > 0.9 * len(pings)
    length_by_speed = segments.groupby("avg_speed_kmph").length_km.sum().to_dict()
    assert length_by_speed == pytest.approx(
        dict.fromkeys(roads, 0.2 * KM_PER_DEGREE), rel=0.06
    )


def test_map_matching_assigns_segment_or_reason_to_every_moving_ping(warehouse_of):
    def make_grid_ping(secs: float, cells_east: float, **overrides) -> dict:
        return ping(
            secs, **{"latitude": 0.0025, "longitude": cells_east / 200, **overrides}
        )

    # Two vehicles drive east through the middle of cells 0 to 5.
    pings = [
        make_grid_ping(60 * n, n + 0.5, vehicle_id=vehicle_id, heading=90.0)
        for vehicle_id in "AB"
        for n in range(6)
    ]
    cases = {
        "first": (make_grid_ping(0.1, 2.0, heading=90.0), "0:1>0:2", "MATCHED"),
        "same second": (make_grid_ping(0.2, 3.0, heading=85.0), "0:2>0:3", "MATCHED"),
        "after a gap": (make_grid_ping(900, 4.0, heading=450.0), "0:3>0:4", "MATCHED"),
        "by its stretch": (
            make_grid_ping(960, 5.0, heading=None),
            "0:4>0:5",
            "MATCHED",
        ),
        "wrong way": (make_grid_ping(2000, 3.0, heading=270.0), None, "NO_ROAD_NEARBY"),
        "no heading": (
            make_grid_ping(3000, 3.0, heading=math.nan),
            None,
            "NO_DIRECTION",
        ),
        "off the globe": (
            make_grid_ping(4000, 3.0, latitude=91.0),
            None,
            "NO_POSITION",
        ),
    }
    pings += [{**row, "event_id": event_id} for event_id, (row, _, _) in cases.items()]
    stationary_ping = make_grid_ping(5000, 3.0, speed_kmph=0.0)
    warehouse = warehouse_of(
        [*pings, stationary_ping], vehicles=list(map(vehicle, ["A", "B", "V1"]))
    )
    _, matches_df = road_network.learn_roads(warehouse.metrics)
    actual = collect_sorted_rows(matches_df, "event_id", "segment_id", "outcome")
    assert len(actual) == len(pings)
    assert {(event_id, *case[1:]) for event_id, case in cases.items()} <= set(actual)


def test_speed_percentiles_distinguish_infinity_from_nan(spark):
    pings = [ping(0, speed_kmph=speed) for speed in [10.0, *[math.inf] * 8, math.nan]]
    result_df = sketches.speed_percentiles(
        create_dataframe(spark, pings, PING), create_dataframe(spark, [], VEHICLES)
    )
    assert_same_rows(result_df, [(None, 12, 10, math.inf, math.inf, math.nan)])


def test_speed_percentile_rank_error_is_within_half_a_percent(spark, as_if_large):
    rng = random.Random(12)
    speeds = {
        "LCV": sorted(rng.lognormvariate(3, 0.5) for _ in range(6000)),
        None: [1.0, 2.0, 3.0, math.nan],
    }
    pings = [
        ping(0, vehicle_id=str(vehicle_type), speed_kmph=s)
        for vehicle_type in speeds
        for s in speeds[vehicle_type]
    ]
    rng.shuffle(pings)
    fleet_df = create_dataframe(spark, [vehicle("LCV", "LCV")], VEHICLES)
    result_df = sketches.speed_percentiles(
        create_dataframe(spark, [*pings, ping(0, speed_kmph=0.0)], PING), fleet_df
    )
    (_, _, count, *estimates), unknown_type_row = collect_sorted_rows(result_df)
    for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
        assert (
            abs(speeds["LCV"].index(estimate) + 1 - quantile * count) <= 0.005 * count
        )
    assert_same_rows([unknown_type_row], [(None, 12, 4, 2.0, math.nan, math.nan)])


def test_approximate_distinct_counts_are_close_to_exact_counts(spark):
    rng = random.Random(13)
    pings_by_day = defaultdict(list)
    for _ in range(20_000):
        day = rng.choice([0, 1, 2, 6, 7])
        ids = {"vehicle_id": str(rng.randrange(9000)), "trip_id": str(rng.random())}
        pings_by_day[day].append(ping(day * 86400, driver_id=None, **ids))
    pings_by_day[30].append(ping(30 * 86400, driver_id=""))
    sketches_df = sketches.daily_sketches(
        create_dataframe(spark, sum(pings_by_day.values(), []), PING)
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.active_counts(sketches_df))
    }
    assert len(actual) == 2 * len(pings_by_day)
    for day in list(pings_by_day):
        for window_days in (1, 7):
            pings = [
                row
                for offset in range(window_days)
                for row in pings_by_day[day - offset]
            ]
            columns = ("vehicle_id", "driver_id", "trip_id")
            exact_counts = [
                len({row[column] for row in pings} - {None}) for column in columns
            ]
            count, *estimates = actual[
                int(f"{date(2025, 1, 20) + timedelta(day):%Y%m%d}"), window_days
            ]
            assert (count, estimates) == (
                len(pings),
                pytest.approx(exact_counts, rel=0.03),
            )
