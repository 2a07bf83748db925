"""Machine learning jobs that train on fleet history and evaluate on held-out data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from odograph.models import (
    activity_forecast,
    arrival_times,
    driving_styles,
    road_network,
    trip_outcomes,
    unusual_trips,
    vehicle_types,
)
from odograph.operators.facts import daily_activity
from odograph.scratch import scratch_path
from odograph.sources.tables import replace_table
from odograph.warehouse import BloomFilteredWarehouse, Warehouse

TRAINING_CUTOFF = datetime(2025, 1, 2)


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the actual duration of planned trips; save the model, predictions and metrics."""
    warehouse = Warehouse.over(spark, data_dir)
    output = output or scratch_path(spark, "durations")
    train, test = trip_outcomes.split_trips(
        warehouse.reconciled_trips, warehouse.fleet, cutoff
    )
    model = trip_outcomes.DurationModel(spark, f"{output}/model")
    model.fit(train)
    columns = ["trip_id", "actual_secs", "baseline_secs", "predicted_secs"]
    scored = replace_table(
        model.predict(test).select(*columns), f"{output}/predictions"
    )
    replace_table(
        trip_outcomes.evaluate_duration_predictions(scored), f"{output}/quality"
    )
    return scored


def late_arrival_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict which trips will be over 15 minutes late; save the model, predictions and metrics."""
    warehouse = Warehouse.over(spark, data_dir)
    output = output or scratch_path(spark, "lateness")
    train, test = trip_outcomes.split_trips(
        warehouse.reconciled_trips, warehouse.fleet, cutoff
    )
    model = trip_outcomes.LatenessModel(spark, f"{output}/model")
    model.fit(train)
    columns = ["trip_id", "is_late", "late_probability"]
    scored = replace_table(
        model.predict(test).select(*columns), f"{output}/predictions"
    )
    replace_table(
        trip_outcomes.evaluate_lateness_predictions(scored), f"{output}/quality"
    )
    return scored


def en_route_arrival_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the remaining trip time at each ping; save the model, predictions and metrics."""
    warehouse = BloomFilteredWarehouse.over(spark, data_dir)
    output = output or scratch_path(spark, "arrivals")
    train, test = trip_outcomes.split_trips(
        warehouse.reconciled_trips, warehouse.fleet, cutoff
    )
    model = arrival_times.ArrivalModel(spark, f"{output}/model")
    model.fit(arrival_times.get_labelled_pings(train, warehouse.pings))
    predictions = model.predict(
        arrival_times.get_labelled_pings(test, warehouse.pings)
    ).select(
        "event_id",
        "trip_id",
        "event_timestamp",
        "remaining_secs",
        "baseline_secs",
        "predicted_secs",
    )
    scored = replace_table(predictions, f"{output}/predictions")
    replace_table(
        arrival_times.evaluate_arrival_predictions(scored), f"{output}/quality"
    )
    return scored


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four styles by speed, overspeeding and idling, to target coaching."""
    warehouse = Warehouse.over(spark, data_dir)
    features = driving_styles.compute_driving_features(warehouse.pings, warehouse.fleet)
    return driving_styles.cluster_styles(features)


def vehicle_type_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer vehicle types from driving behaviour so every vehicle can be assigned a speed limit."""
    warehouse = Warehouse.over(spark, data_dir)
    output = output or scratch_path(spark, "vehicle-types")
    inferred_types = vehicle_types.infer_vehicle_types(warehouse.pings, warehouse.fleet)
    predictions = replace_table(inferred_types, f"{output}/predictions")
    replace_table(vehicle_types.held_out_accuracy(predictions), f"{output}/quality")
    return predictions


def active_vehicle_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 3)
) -> DataFrame:
    """Forecast each customer's active vehicle count for the next three days."""
    warehouse = Warehouse.over(spark, data_dir)
    activity = daily_activity(warehouse.metrics)
    return activity_forecast.forecast_active_vehicles(
        activity, warehouse.fleet, first_day
    )


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for detours and anomalous behaviour relative to its city pair."""
    warehouse = Warehouse.over(spark, data_dir)
    trips = warehouse.inputs.trips
    return unusual_trips.score_trips(warehouse.pings, trips, outline=warehouse.outline)


def learn_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer road segments from vehicle tracks and report their lengths, traffic and speeds."""
    roads, matches = road_network.learn_roads(
        BloomFilteredWarehouse.over(spark, data_dir).metrics
    )
    return road_network.road_statistics(roads, matches)


def ping_road_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match moving pings to inferred road segments so incidents can be traced to roads."""
    _, matches = road_network.learn_roads(
        BloomFilteredWarehouse.over(spark, data_dir).metrics
    )
    return matches
