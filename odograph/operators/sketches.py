"""Approximate statistics computed from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    least,
    lit,
    nanvl,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from odograph.functions.states import is_moving
from odograph.functions.times import date_key, date_of, hour_key
from odograph.operators.dimensions import attach_vehicle_details

_PERCENTILES = (50, 85, 99)
# Limits the percentile rank error to 0.1% of the group size.
_PERCENTILE_ACCURACY = 1000

_COUNTED_ENTITIES = ("vehicle", "driver", "trip")
# 2**14 registers per sketch: about 8 KB, and a standard error of 0.8%.
_SKETCH_BITS = 14


def speed_percentiles(pings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Estimate the p50, p85 and p99 driving speeds per vehicle type and hour of day."""
    # The sketch cannot order NaN, which sorts above every number, so replace it with infinity.
    speed = nanvl("speed_kmph", lit(float("inf")))
    quantiles = [percentile / 100 for percentile in _PERCENTILES]

    def get_estimate(index: int) -> Column:
        is_number = _PERCENTILES[index] * col("ping_count") <= 100 * col("_numbers")
        value = least(col("_estimates")[index], "_top")
        return when(is_number, value).otherwise(float("nan"))

    return (
        attach_vehicle_details(pings.filter(is_moving()), fleet, "vehicle_type")
        .groupBy("vehicle_type", hour_key("event_timestamp").alias("hour_of_day"))
        .agg(
            count("*").alias("ping_count"),
            percentile_approx(speed, quantiles, _PERCENTILE_ACCURACY).alias(
                "_estimates"
            ),
            count_if(~isnan("speed_kmph")).alias("_numbers"),
            F.max(nanvl("speed_kmph", lit(0.0))).alias("_top"),
        )
        .withColumns(
            {f"p{pct}_kmph": get_estimate(i) for i, pct in enumerate(_PERCENTILES)}
        )
        .drop("_estimates", "_numbers", "_top")
    )


def daily_sketches(pings: DataFrame) -> DataFrame:
    """Return the ping count and HyperLogLog sketches of vehicle, driver and trip IDs per day."""

    def build_sketch(entity: str) -> Column:
        # Hash first so that empty IDs are counted; the sketch would otherwise skip them.
        hashed_id = when(col(f"{entity}_id").isNotNull(), xxhash64(f"{entity}_id"))
        return hll_sketch_agg(hashed_id, _SKETCH_BITS).alias(f"{entity}_sketch")

    by_day = pings.groupBy(date_of("event_timestamp").alias("day"))
    return by_day.agg(
        count("*").alias("ping_count"), *map(build_sketch, _COUNTED_ENTITIES)
    )


def active_counts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7)
) -> DataFrame:
    """Estimate distinct vehicles, drivers and trips over windows ending on each input day."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{entity}_sketch")).alias(
            f"{entity}_estimate"
        )
        for entity in _COUNTED_ENTITIES
    ]
    return (
        sketches.withColumn("period_days", explode(lit(list(window_days))))
        .withColumn("_age", explode(sequence(lit(0), col("period_days") - 1)))
        .groupBy(date_key(date_add("day", "_age")).alias("date_id"), "period_days")
        .agg(
            F.sum("ping_count").alias("ping_count"),
            *estimates,
            F.min("_age").alias("_age"),
        )
        .filter(col("_age") == 0)
        .drop("_age")
    )
