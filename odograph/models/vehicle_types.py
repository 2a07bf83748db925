"""Infer a vehicle's type from its driving behaviour using linear discriminant analysis (LDA).

LDA needs only sums of products of the features. A single aggregation therefore trains the models
for all folds, whereas an iterative classifier would take dozens of passes per fold.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    zip_with,
)

from odograph.functions.geo import is_valid_position
from odograph.functions.states import is_idle, is_moving, is_stopped
from odograph.functions.times import hour_key, weekday_key
from odograph.operators.dimensions import attach_vehicle_details
from odograph.primitives.joins import union_by_name
from odograph.primitives.ordering import Ordering
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize

_SPEED_QUANTILES = [0.1, 0.5, 0.9]
_QUANTILE_ACCURACY = 200
# Driving at these hours of a workday is slower regardless of vehicle type.
_RUSH_HOURS = [7, 8, 9, 16, 17, 18]
# Added to each feature's variance to keep the model stable on small training sets.
_RIDGE_PENALTY = 1e-4


def build_driving_profiles(pings: DataFrame, rules: Rules, min_pings: int) -> DataFrame:
    """Return each vehicle's ``moving_pings`` and ``profile`` of speed, range and usage features."""
    speed = when(
        is_moving() & (col("speed_kmph") <= rules.jump_kmph), col("speed_kmph")
    )
    quantiles = percentile_approx(speed, _SPEED_QUANTILES, _QUANTILE_ACCURACY)
    speed_stats = [avg(speed), *(quantiles[i] for i in range(len(_SPEED_QUANTILES)))]
    hour = hour_key("event_timestamp")
    is_workday = weekday_key("event_timestamp").between(0, 4)
    is_rush_hour_driving = is_moving() & is_workday & hour.isin(_RUSH_HOURS)
    states = (is_idle(), is_stopped(), ~hour.between(6, 20))

    def interdecile_range(axis: str) -> Column:
        coord = when(is_moving() & is_valid_position(), col(axis))
        bounds = percentile_approx(coord, [0.1, 0.9], _QUANTILE_ACCURACY)
        return bounds[1] - bounds[0]

    features = [
        *map(log1p, speed_stats),
        try_divide(stddev_pop(speed), avg(speed)),
        log1p((interdecile_range("latitude") + interdecile_range("longitude")) * 100),
        try_divide(count_if(is_rush_hour_driving), count_if(is_moving())),
        *(count_if(state) / count("*") for state in states),
    ]
    return (
        pings.groupBy("vehicle_id")
        .agg(
            count_if(is_moving()).alias("moving_pings"),
            array(*(coalesce(feature, lit(0.0)) for feature in features)).alias(
                "profile"
            ),
        )
        .filter(col("moving_pings") >= min_pings)
    )


def infer_vehicle_types(
    pings: DataFrame,
    fleet: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_pings: int = 20,
    num_folds: int = 3,
) -> DataFrame:
    """Predict the type of every vehicle with at least ``min_pings`` moving pings.

    The classes are the types that have a speed limit. Labelled vehicles are split into stratified
    folds, each predicted by a model trained on the others, so ``predicted_type`` can be evaluated
    against ``known_type`` without leakage.
    """
    profiles = attach_vehicle_details(
        build_driving_profiles(pings, rules, min_pings), fleet, "vehicle_type"
    )
    known_type = when(
        col("vehicle_type").isin(*rules.speed_limits), col("vehicle_type")
    )
    profiles = materialize(profiles.withColumn("known_type", known_type), "profiles")
    is_known = col("known_type").isNotNull()
    numbered = Ordering((), ("known_type", "vehicle_id")).numbered(
        profiles.filter(is_known), "_turn"
    )
    labelled = numbered.withColumn("fold", col("_turn") % num_folds)
    moments = _compute_moments(labelled)
    predicted = when(~is_known, _predict_type(moments, held_out=None))
    for fold in range(num_folds):
        predicted = predicted.when(col("fold") == fold, _predict_type(moments, fold))
    return union_by_name([labelled, profiles.filter(~is_known)]).select(
        "vehicle_id", "moving_pings", "known_type", predicted.alias("predicted_type")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled vehicles and the prediction accuracy on them."""
    is_correct = col("known_type") == col("predicted_type")
    return predictions.agg(
        count("known_type").alias("known_vehicles"),
        try_divide(count_if(is_correct), count("known_type")).alias("accuracy"),
    )


def _compute_moments(labelled: DataFrame) -> dict[tuple[int, str], np.ndarray]:
    """Sum the outer products of the profiles, each with a 1 prepended, per fold and type."""
    augmented = array_prepend("profile", 1.0)
    sums = (
        labelled.select("*", posexplode(augmented).alias("row", "left"))
        .select("*", posexplode(augmented).alias("column", "right"))
        .groupBy("fold", "known_type", "row", "column")
        .agg(F.sum(col("left") * col("right")))
        .collect()
    )
    size = 1 + max((entry.row for entry in sums), default=0)
    moments = defaultdict(lambda: np.zeros((size, size)))
    for fold, label, row, column, value in sums:
        moments[fold, label][row, column] = value
    return moments


def _predict_type(
    moments: dict[tuple[int, str], np.ndarray], held_out: int | None
) -> Column:
    """Predict with a model trained on all folds except ``held_out``; null if they are empty."""
    by_type = {}
    for (fold, label), sums in moments.items():
        if fold != held_out:
            by_type[label] = by_type.get(label, 0) + sums
    if not by_type:
        return lit(None).cast("string")
    counts = {label: sums[0, 0] for label, sums in by_type.items()}
    means = {label: sums[0, 1:] / counts[label] for label, sums in by_type.items()}
    between_scatter = sum(
        counts[label] * np.outer(mean, mean) for label, mean in means.items()
    )
    within_scatter = sum(by_type.values())[1:, 1:] - between_scatter
    covariance = within_scatter / sum(counts.values()) + _RIDGE_PENALTY * np.eye(
        len(within_scatter)
    )

    def score_class(label: str) -> Column:
        weights = np.linalg.solve(covariance, means[label])
        intercept = float(np.log(counts[label]) - weights @ means[label] / 2)
        products = zip_with("profile", lit(weights.tolist()), lambda x, w: x * w)
        score = aggregate(products, lit(intercept), lambda acc, x: acc + x)
        return struct(score.alias("fit"), lit(label).alias("kind"))

    return array_max(array(*map(score_class, by_type)))["kind"]
