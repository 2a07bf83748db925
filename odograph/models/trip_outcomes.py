"""Predict a trip's duration and probability of late arrival from its plan.

Vehicle and route cardinality grows with the fleet, so categorical features are target encoded
rather than one-hot encoded. Each category is replaced by its effect: the mean deviation of its
past trips from the global mean, shrunk towards zero for rare categories. The encodings are joined
from a lookup table and fed to a small linear model.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    pmod,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from odograph.functions.columns import total
from odograph.functions.times import (
    hour_key,
    timestamp_literal,
    secs_between,
    weekday_key,
)
from odograph.operators.dimensions import attach_vehicle_details
from odograph.operators.trips import LATE_SECS
from odograph.primitives.joins import lookup
from odograph.primitives.ordering import Ordering, running_sum
from odograph.primitives.quantiles import values_at_ranks
from odograph.scratch import materialize
from odograph.sources.tables import read_parquet, replace_table

# Smoothing strength: the effect of a category with this many trips is shrunk by half.
_PRIOR_TRIPS = 8
# Training trips are encoded out-of-fold to prevent target leakage.
_FOLDS = 5
# Cap planned durations at this multiple of the median trip; longer ones are data entry errors.
_LONGEST_PLAN = 5
# Added to durations before the log transform, so that a trip of 0 seconds is not an outlier.
_PADDING_SECS = 300


def split_trips(
    reconciled: DataFrame, fleet: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split matched trips into train (ended before ``cutoff``) and test (planned from then on)."""
    valid_trips = (
        reconciled.filter(col("outcome") == "MATCHED")
        .filter(col("planned_end") > col("planned_start"))
        .select(
            "trip_id",
            col("planned_vehicle_id").alias("vehicle_id"),
            "origin_city",
            "destination_city",
            "planned_start",
            "planned_end",
            "actual_end",
            "actual_secs",
            (col("end_delay_secs") > LATE_SECS).alias("is_late"),
        )
    )
    trips = materialize(
        attach_vehicle_details(valid_trips, fleet, "vehicle_type", "customer_id"),
        "trips",
    )
    is_test = col("planned_start") >= timestamp_literal(cutoff)
    return trips.filter(
        ~is_test & (col("actual_end") < timestamp_literal(cutoff))
    ), trips.filter(is_test)


@dataclass(frozen=True)
class DurationModel:
    """Regression model for the log ratio of actual to planned duration, stored at ``path``."""

    spark: SparkSession
    path: str

    def fit(self, trips: DataFrame) -> None:
        """Train on historical trips and save the model, overwriting any existing one."""
        median = values_at_ranks(
            trips, [], "actual_secs", baseline_secs=lambda size: size / 2
        )
        replace_table(median, f"{self.path}/baseline")
        log_ratio = log((col("actual_secs") + _PADDING_SECS) / self._padded_plan_secs())
        labelled = self._with_baseline(trips).withColumn("label", log_ratio)
        _fit(labelled, LinearRegression(regParam=0.001, solver="normal"), self.path)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_secs``, and the median training duration as ``baseline_secs``."""
        scored = _predict(self._with_baseline(trips), self.path, col("prediction"))
        ratio = exp(when(col("_output") > 3, 3).otherwise(col("_output")))
        secs = ratio * self._padded_plan_secs() - _PADDING_SECS
        predicted = when(secs < 0, 0.0).otherwise(secs)
        return scored.withColumn("predicted_secs", predicted).drop("_output")

    def _with_baseline(self, trips: DataFrame) -> DataFrame:
        baseline = read_parquet(self.spark, f"{self.path}/baseline")
        return trips.withColumn("baseline_secs", baseline.scalar())

    @staticmethod
    def _padded_plan_secs() -> Column:
        return (
            least(_planned_secs(), col("baseline_secs") * _LONGEST_PLAN) + _PADDING_SECS
        )


@dataclass(frozen=True)
class LatenessModel:
    """Classifier for the probability that a trip arrives late, stored at ``path``."""

    spark: SparkSession
    path: str

    def fit(self, trips: DataFrame) -> None:
        """Train on historical trips and save the model, overwriting any existing one."""
        labelled = trips.withColumn("label", col("is_late").cast("double"))
        estimator = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=25, tol=1e-4
        )
        _fit(labelled, estimator, self.path)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``late_probability``."""
        scored = _predict(trips, self.path, vector_to_array("probability")[1])
        return scored.withColumnRenamed("_output", "late_probability")


def evaluate_duration_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the baseline, in seconds."""
    return predictions.agg(
        count("*").alias("trip_count"),
        avg(expr("abs(predicted_secs - actual_secs)")).alias("model_error_secs"),
        avg(expr("abs(baseline_secs - actual_secs)")).alias("baseline_error_secs"),
    )


def evaluate_lateness_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and the predicted and observed late rates."""
    label_counts = predictions.groupBy("late_probability").agg(
        count_if("is_late").alias("late"), count_if(~col("is_late")).alias("punctual")
    )
    ranked = Ordering((), ("late_probability",)).running(
        label_counts, reached=running_sum("punctual")
    )
    trip_count = col("late") + col("punctual")
    concordant_pairs = F.sum(expr("late * (reached - punctual / 2)"))
    return ranked.agg(
        total(trip_count).alias("trip_count"),
        try_divide(
            try_divide(concordant_pairs, F.sum("late")), F.sum("punctual")
        ).alias("auc"),
        (F.sum(trip_count * col("late_probability")) / F.sum(trip_count)).alias(
            "mean_probability"
        ),
        (F.sum("late") / F.sum(trip_count)).alias("late_share"),
    )


def _planned_secs() -> Column:
    return secs_between("planned_start", "planned_end")


def _categorical_features() -> dict[str, list[Column | str]]:
    """Return the features available before a trip starts. Null is treated as its own category."""
    is_local = col("origin_city") == col("destination_city")
    is_workday = weekday_key("planned_start").between(0, 4)
    return {
        "vehicle": ["vehicle_id"],
        "owner": ["customer_id"],
        "vehicle_type": ["vehicle_type", is_local],
        "route": ["origin_city", "destination_city"],
        "origin": ["origin_city"],
        "destination": ["destination_city"],
        "start_hour": [hour_key("planned_start"), is_workday],
        "plan_length": [floor(log2(_planned_secs() + 1) * 2), is_local],
    }


def _unpivot_features(trips: DataFrame, *extra_cols: Column | str) -> DataFrame:
    features = [
        struct(lit(name).alias("trait"), to_json(struct(*cols)).alias("value"))
        for name, cols in _categorical_features().items()
    ]
    return trips.select("trip_id", *extra_cols, inline(array(*features)))


def _with_target_encoding(trips: DataFrame, feature_stats: DataFrame) -> DataFrame:
    """Add one encoded column per feature from its residual sum (``excess``) and ``trips`` count."""
    effect = col("excess") / (col("trips") + _PRIOR_TRIPS)
    effects = [
        total(effect, col("trait") == name).alias(f"{name}_effect")
        for name in _categorical_features()
    ]
    return trips.join(feature_stats.groupBy("trip_id").agg(*effects), "trip_id")


def _fit(trips: DataFrame, estimator: Estimator, path: str) -> None:
    """Save target encoding statistics for ``label`` and, if there are trips, the fitted model."""
    label_mean = trips.agg(avg("label")).first()[0]
    fold = pmod(xxhash64("trip_id"), _FOLDS).alias("fold")
    features = _unpivot_features(
        trips, fold, (col("label") - lit(label_mean)).alias("excess")
    )
    keys = ["trait", "value"]
    aggs = [F.sum("excess").alias("excess"), count("*").alias("trips")]
    category_stats = replace_table(
        features.groupBy(*keys).agg(*aggs), f"{path}/effects"
    )
    if label_mean is None:
        return
    in_fold = (
        features.groupBy(*keys, "fold")
        .agg(*aggs)
        .toDF(*keys, "fold", "own_excess", "own_trips")
    )
    out_of_fold = in_fold.join(category_stats, keys).selectExpr(
        *keys, "fold", "excess - own_excess AS excess", "trips - own_trips AS trips"
    )
    encoded = _with_target_encoding(
        trips, lookup(features.drop("excess"), out_of_fold, [*keys, "fold"])
    )
    feature_cols = [f"{name}_effect" for name in _categorical_features()]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(
        materialize(encoded.select("label", *feature_cols), "examples")
    )
    model.write().overwrite().save(f"{path}/weights")


def _predict(trips: DataFrame, path: str, output: Column) -> DataFrame:
    """Add the saved model's ``output`` as ``_output``, or null if the training set was empty."""
    category_stats = read_parquet(trips.sparkSession, f"{path}/effects")
    if category_stats.isEmpty():
        return trips.withColumn("_output", lit(None).cast("double"))
    encoded = _with_target_encoding(
        trips, lookup(_unpivot_features(trips), category_stats, ["trait", "value"])
    )
    scored = PipelineModel.load(f"{path}/weights").transform(encoded)
    return scored.select(*trips.columns, output.alias("_output"))
