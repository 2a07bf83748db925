"""ETA prediction: estimate the remaining time at each ping of an in-progress trip.

Trip plans have city names but no coordinates, so city positions are estimated from historical trip
endpoints. A random forest then predicts from the remaining distance, the speed so far and the plan.
Features never use later pings, so scoring a partial trip gives the same predictions.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from odograph.functions.columns import is_finite
from odograph.functions.geo import haversine_km, is_valid_position
from odograph.functions.states import is_moving, is_running
from odograph.functions.times import hour_key, secs_between
from odograph.operators.movement import PING_ORDER
from odograph.primitives.joins import lookup, apply_bloom_filter
from odograph.primitives.ordering import Ordering, running_max, running_min, running_sum
from odograph.primitives.quantiles import medians
from odograph.primitives.ranking import top_per_key
from odograph.scratch import materialize
from odograph.sources.tables import read_parquet, replace_table

_TRIP_PING_ORDERING = Ordering(("trip_id",), PING_ORDER)
_PLAN_COLUMNS = ("origin_city", "destination_city", "planned_start", "planned_end")
# Higher reported speeds are faulty readings and are capped at this value.
_MAX_SPEED_KMPH = 130.0
# Sentinel for features that cannot be computed; lower than any valid value.
_MISSING_VALUE = -1e15
# Minimum number of training pings at which sorting the examples saves more time than it costs.
_MIN_ORDERED_PINGS = 500_000
# Target partition size. Each task sends histograms for all nodes, however few examples it has.
_EXAMPLES_PER_TASK = 500_000


def get_labelled_pings(trips: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the pings of completed ``trips`` with plan columns and a ``remaining_secs`` label."""
    sensor_cols = ["latitude", "longitude", "speed_kmph", "ignition_status"]
    plans = trips.select("trip_id", *_PLAN_COLUMNS, "actual_end")
    trip_hash = xxhash64("trip_id")
    candidates = apply_bloom_filter(
        pings.select("trip_id", *PING_ORDER, *sensor_cols),
        trip_hash,
        plans.select(trip_hash),
    )
    tracks = lookup(candidates, plans, ["trip_id"], "inner")
    remaining_secs = secs_between("event_timestamp", "actual_end")
    return materialize(
        tracks.withColumn("remaining_secs", remaining_secs).drop("actual_end"), "tracks"
    )


@dataclass(frozen=True)
class ArrivalModel:
    """A model of remaining trip time, persisted at ``path``."""

    spark: SparkSession
    path: str

    def fit(self, tracks: DataFrame, pings_per_trip: int = 24) -> None:
        """Train on the output of `get_labelled_pings` and save, overwriting any existing model.

        Up to ``pings_per_trip`` pings are sampled from each trip so that high-frequency trackers
        do not dominate the training set.
        """
        cities = replace_table(_estimate_city_positions(tracks), f"{self.path}/cities")
        features_df = _with_features(tracks, cities).withColumn(
            "lot", xxhash64("event_id")
        )
        sample = top_per_key(features_df, ["trip_id"], ["lot"], pings_per_trip, "draw")
        # Take the square root of the label to reduce the influence of unusually long trips.
        examples = sample.select("features", sqrt("remaining_secs").alias("label"))
        if tracks.count() >= _MIN_ORDERED_PINGS:
            examples = _sort_partitions_by_features(examples)
        examples = materialize(examples, "examples")
        count_df = replace_table(
            examples.groupBy().count(), f"{self.path}/example_count"
        )
        if num_examples := count_df.first()[0]:
            cores = self.spark.sparkContext.defaultParallelism
            examples = examples.coalesce(
                cores * math.ceil(num_examples / cores / _EXAMPLES_PER_TASK)
            )
            regressor = RandomForestRegressor(
                numTrees=20,
                maxDepth=10,
                maxBins=64,
                minInstancesPerNode=10,
                featureSubsetStrategy="onethird",
                seed=0,
            )
            model = regressor.fit(
                examples.withColumn("features", array_to_vector("features"))
            )
            model.write().overwrite().save(f"{self.path}/forest")

    def predict(self, tracks: DataFrame) -> DataFrame:
        """Add ``predicted_secs`` (null if trained on no data) and plan-based ``baseline_secs``.

        ``tracks`` holds the pings so far with their plan columns; ``remaining_secs`` is not needed.
        """
        baseline_secs = greatest(secs_between("event_timestamp", "planned_end"), lit(0))
        tracks = tracks.withColumn("baseline_secs", baseline_secs)
        if not read_parquet(self.spark, f"{self.path}/example_count").first()[0]:
            return tracks.withColumn("predicted_secs", lit(None).cast("double"))
        features_df = _with_features(
            tracks, read_parquet(self.spark, f"{self.path}/cities")
        )
        model = RandomForestRegressionModel.load(f"{self.path}/forest")
        predictions = model.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        return predictions.select(
            *tracks.columns, F.pow("prediction", 2).alias("predicted_secs")
        )


def evaluate_arrival_predictions(predictions: DataFrame) -> DataFrame:
    """Return the median per-trip mean absolute error for the model and the baseline."""
    errors = predictions.groupBy("trip_id").agg(
        avg(expr("abs(predicted_secs - remaining_secs)")).alias("model"),
        avg(expr("abs(baseline_secs - remaining_secs)")).alias("baseline"),
    )
    errors = errors.unpivot("trip_id", ["model", "baseline"], "estimate", "error_secs")
    return medians(
        materialize(errors, "errors"), ["estimate"], "error_secs", "median_error_secs"
    )


def _sort_partitions_by_features(examples: DataFrame) -> DataFrame:
    """Sort the examples within each partition by feature magnitude.

    Adjacent rows then follow the same tree branches, improving CPU cache locality in training.
    """
    magnitudes = transform("features", lambda x: floor(signum(x) * log1p(F.abs(x))))
    # Add the sort key as a column so it is computed once per row, not once per comparison.
    return (
        examples.withColumn("_kind", magnitudes)
        .sortWithinPartitions("_kind")
        .drop("_kind")
    )


def _normalize_city(name: str) -> Column:
    return upper(trim(name))


def _fix() -> Column:
    """Return a GPS fix struct that sorts in ping order; null if the position is invalid or (0, 0)."""
    is_valid = is_valid_position() & ((col("latitude") != 0) | (col("longitude") != 0))
    return when(is_valid, struct(*PING_ORDER, "latitude", "longitude"))


def _estimate_city_positions(tracks: DataFrame) -> DataFrame:
    """Estimate the position of each ``city`` as the median of its trip start and end points."""
    trips = tracks.groupBy("trip_id", "origin_city", "destination_city").agg(
        F.min(_fix()).alias("first"), F.max(_fix()).alias("last")
    )
    endpoints = (
        struct(
            _normalize_city(city_col).alias("city"),
            f"{fix}.latitude",
            f"{fix}.longitude",
        )
        for city_col, fix in (("origin_city", "first"), ("destination_city", "last"))
    )
    return (
        trips.select(inline(array(*endpoints)))
        .dropna()
        .groupBy("city")
        .agg(
            percentile_approx("latitude", 0.5).alias("city_lat"),
            percentile_approx("longitude", 0.5).alias("city_lon"),
        )
    )


def _with_features(tracks: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a ``features`` array of finite values from the plan and the trip up to each ping."""
    event_time = col("event_timestamp")
    speed = least("speed_kmph", lit(_MAX_SPEED_KMPH))
    running_stats = _TRIP_PING_ORDERING.running(
        tracks,
        began=running_min(event_time),
        last_moved=running_max(when(is_moving(), event_time)),
        first_fix=running_min(_fix()),
        last_fix=running_max(_fix()),
        pings=running_sum(lit(1)),
        moving_pings=running_sum(is_moving().cast("int")),
        speed_sum=running_sum(F.round(speed).cast("long")),
    )
    with_destination = lookup(
        running_stats.withColumn("city", _normalize_city("destination_city")),
        cities,
        ["city"],
    )
    start_coords, current_coords = (
        (f"{fix}.latitude", f"{fix}.longitude") for fix in ("first_fix", "last_fix")
    )
    base_features = {
        "km_left": haversine_km(*current_coords, "city_lat", "city_lon"),
        "km_done": haversine_km(*start_coords, *current_coords),
        "elapsed_secs": secs_between("began", event_time),
        "standing_secs": secs_between("last_moved", event_time),
        "planned_secs": secs_between("planned_start", "planned_end"),
        "due_secs": secs_between(event_time, "planned_end"),
        "kmph": speed,
        "mean_kmph": col("speed_sum") / col("pings"),
        "moving_kmph": try_divide("speed_sum", "moving_pings"),
        "is_local": _normalize_city("origin_city") == col("city"),
        "is_running": is_running(),
        "hour": hour_key(event_time),
    }
    # Trees cannot express products or ratios, so add rough remaining-time estimates as features.
    derived_features = [
        expr("planned_secs - elapsed_secs"),
        expr("try_divide(km_left, moving_kmph)"),
        expr("try_divide(km_left, km_done) * elapsed_secs"),
        expr("try_divide(km_left, km_left + km_done) * planned_secs"),
        expr("planned_secs - elapsed_secs * moving_pings / pings"),
    ]
    values = [
        value.cast("double") for value in (*map(col, base_features), *derived_features)
    ]
    features = [
        when(is_finite(value), value).otherwise(_MISSING_VALUE) for value in values
    ]
    features_df = with_destination.withColumns(base_features)
    return features_df.select(*tracks.columns, array(*features).alias("features"))
