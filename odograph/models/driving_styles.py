"""Cluster drivers by driving style for targeted coaching."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from odograph.concurrency import map_concurrently
from odograph.functions.columns import is_finite
from odograph.functions.states import is_idle, is_moving
from odograph.operators.cleaning import drop_incomplete_rows
from odograph.operators.dimensions import attach_speed_limit
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize

DRIVING_FEATURES = ("avg_moving_speed", "overspeed_share", "idle_share")


def compute_driving_features(
    pings: DataFrame,
    fleet: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_pings: int = 20,
) -> DataFrame:
    """Compute `DRIVING_FEATURES` per ``driver_id`` with at least ``min_pings`` moving pings."""
    speed = col("speed_kmph")
    moving = is_moving() & is_finite(speed)
    speeding = moving & (speed > col("limit_kmph"))
    return (
        attach_speed_limit(
            drop_incomplete_rows(pings, ["driver_id"]), fleet, rules, how="left"
        )
        .groupBy("driver_id")
        .agg(
            count_if(moving).alias("_moving"),
            avg(when(moving, speed)).alias("avg_moving_speed"),
            try_divide(count_if(speeding), count_if(moving)).alias("overspeed_share"),
            (count_if(is_idle()) / count("*")).alias("idle_share"),
        )
        .filter(col("_moving") >= min_pings)
        .drop("_moving")
    )


def cluster_styles(
    features_df: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost k-means run on the standardised features."""
    features_df = materialize(features_df, "habits")
    feature_stats = features_df.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in DRIVING_FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return features_df.withColumn("cluster_no", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    scaled_df = features_df.withColumn(
        "features", array_to_vector(array(*map(standardize, DRIVING_FEATURES)))
    )
    runs = (
        (
            seed,
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=60,
                tol=0.005,
                predictionCol="cluster_no",
            ),
        )
        for seed in range(num_runs)
    )
    models = map_concurrently(
        features_df.sparkSession, lambda _, kmeans: kmeans.fit(scaled_df), runs
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("features")
