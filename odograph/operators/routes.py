"""Observed travel times and shortest paths between cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from odograph.operators.cleaning import drop_incomplete_rows
from odograph.operators.trips import LATE_SECS
from odograph.primitives.graphs import shortest_paths
from odograph.primitives.quantiles import values_at_ranks
from odograph.scratch import materialize

ROUTE_KEYS = ["origin_city", "destination_city"]


def route_performance(
    reconciled_trips: DataFrame, late_secs: int = LATE_SECS
) -> DataFrame:
    """Compute exact median and p90 duration, median distance and lateness per city pair."""
    measures = ["actual_secs", "actual_distance_km"]
    driven_trips = reconciled_trips.filter(
        col("outcome").isin("MATCHED", "OTHER_VEHICLE")
    )
    trips = materialize(
        drop_incomplete_rows(driven_trips, ROUTE_KEYS).select(
            *ROUTE_KEYS, *measures, "end_delay_secs"
        ),
        "route-trips",
    )
    quantiles = values_at_ranks(
        trips.unpivot(ROUTE_KEYS, measures, "measure", "value"),
        [*ROUTE_KEYS, "measure"],
        "value",
        p50=lambda size: size / 2,
        p90=lambda size: size * 9 / 10,
    )

    def get_quantile(measure: str, quantile: str) -> Column:
        return F.max(when(col("measure") == measure, col(quantile)))

    route_quantiles = quantiles.groupBy(*ROUTE_KEYS).agg(
        get_quantile("actual_secs", "p50").cast("long").alias("median_secs"),
        get_quantile("actual_secs", "p90").cast("long").alias("p90_secs"),
        get_quantile("actual_distance_km", "p50").alias("median_distance_km"),
    )
    late_trips = count_if(col("end_delay_secs") > late_secs)
    punctuality = trips.groupBy(*ROUTE_KEYS).agg(
        count("*").alias("trip_count"),
        late_trips.alias("late_trips"),
        try_divide(late_trips, count("end_delay_secs")).alias("late_share"),
    )
    return punctuality.join(route_quantiles, ROUTE_KEYS).select(
        *ROUTE_KEYS,
        "trip_count",
        *route_quantiles.columns[2:],
        "late_trips",
        "late_share"
    )


def fastest_routes(performance: DataFrame) -> DataFrame:
    """Compute the shortest travel time between all connected cities over observed lanes."""
    is_lane = (col("origin_city") != col("destination_city")) & (col("median_secs") > 0)
    lanes = materialize(
        performance.filter(is_lane).select(*ROUTE_KEYS, "median_secs"), "lanes"
    )
    paths = shortest_paths(lanes.toDF("source", "target", "cost"))
    direct_lanes = lanes.withColumnRenamed("median_secs", "direct_secs")
    return paths.toDF(*ROUTE_KEYS, "total_secs", "lane_count").join(
        direct_lanes, ROUTE_KEYS, "left"
    )
