"""Tests for arrival time predictions on synthetic trips with inaccurate schedules."""

import math
from itertools import groupby

import numpy as np
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from odograph.models import arrival_times
from odograph.models.arrival_times import (
    ArrivalModel,
    evaluate_arrival_predictions,
    get_labelled_pings,
)
from odograph.schemas import PING, TIME, TRIPS, build_schema
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import KM_PER_DEGREE, timestamp_at, create_dataframe, ping


def create_tracks_df(spark, trip_count: int, *extra_pings: dict):
    """Create labelled pings for 10-29 km trips to one town at 1 km/min, each planned for an hour."""
    trips, pings = [], list(extra_pings)
    for trip_index in range(trip_count):
        trip_id, km = f"T{trip_index}", 10 + trip_index % 20
        times = {
            "planned_start": timestamp_at(0),
            "planned_end": timestamp_at(3600),
            "actual_end": timestamp_at(60 * km),
        }
        trips.append(
            {
                "trip_id": trip_id,
                "destination_city": "Town" if trip_index else None,
                **times,
            }
        )
        pings += [
            ping(
                60 * km_driven,
                trip_id=trip_id,
                latitude=12 + (km - km_driven) / KM_PER_DEGREE,
            )
            for km_driven in range(km + 1)
        ]
    trips_df = create_dataframe(spark, trips, build_schema(TRIPS, actual_end=TIME))
    return get_labelled_pings(trips_df, create_dataframe(spark, pings, PING))


def test_model_outperforms_baseline_without_data_leakage(spark, tmp_path):
    model = ArrivalModel(spark, str(tmp_path))
    model.fit(create_tracks_df(spark, 40))
    invalid_pings = [
        ping(1, latitude=math.nan, speed_kmph=math.inf),
        ping(-1, latitude=91.0),
    ]
    test_df = create_tracks_df(spark, 7, *invalid_pings, ping(2, speed_kmph=math.nan))
    scored_df = spark.createDataFrame(model.predict(test_df).toArrow())

    predictions = [secs for (secs,) in collect_sorted_rows(scored_df, "predicted_secs")]
    assert len(predictions) == test_df.count() and all(
        0 <= secs < math.inf for secs in predictions
    )
    errors = dict(collect_sorted_rows(evaluate_arrival_predictions(scored_df)))
    assert errors["baseline"] == 3600 - 13 * 60 and errors["model"] < 120

    is_early = col("remaining_secs") > 300
    early_scored_df = model.predict(test_df.filter(is_early).drop("remaining_secs"))
    columns = ["event_id", "predicted_secs"]
    assert_same_rows(
        early_scored_df.select(columns), scored_df.filter(is_early).select(columns)
    )


def test_predicts_only_baseline_without_training_data(spark, tmp_path):
    model = ArrivalModel(spark, str(tmp_path))
    model.fit(create_tracks_df(spark, 0))
    scored_df = model.predict(
        create_tracks_df(spark, 1, ping(4000, trip_id="T0"))
    ).filter("remaining_secs <= 0")
    assert collect_sorted_rows(scored_df, "baseline_secs", "predicted_secs") == [
        (0, None),
        (3000, None),
    ]


def test_fit_uses_all_examples_in_few_partitions_sorted_by_feature_bucket(
    spark, configure, monkeypatch, tmp_path
):
    fit_inputs = []
    original_fit = arrival_times.RandomForestRegressor.fit

    def spy_fit(forest, train_df):
        tagged_df = train_df.select("*", input_file_name(), spark_partition_id())
        fit_inputs.append(
            [
                ((*values, label), *location)
                for values, label, *location in tagged_df.collect()
            ]
        )
        return original_fit(forest, train_df)

    monkeypatch.setattr(arrival_times.RandomForestRegressor, "fit", spy_fit)
    history_df = create_tracks_df(spark, 20)
    model = ArrivalModel(spark, str(tmp_path))
    model.fit(history_df)
    monkeypatch.setattr(arrival_times, "_MIN_ORDERED_PINGS", 0, raising=False)
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": 10,
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    model.fit(history_df)

    unordered_rows, ordered_rows = fit_inputs
    assert sorted(row[0] for row in ordered_rows) == sorted(
        row[0] for row in unordered_rows
    )
    assert (
        len({partition_id for _, _, partition_id in ordered_rows})
        <= spark.sparkContext.defaultParallelism
    )
    for _, rows in groupby(ordered_rows, lambda row: row[1]):
        features = np.array([example[:-1] for example, _, _ in rows])
        feature_buckets = np.floor(np.sign(features) * np.log1p(abs(features))).tolist()
        assert feature_buckets == sorted(feature_buckets)
