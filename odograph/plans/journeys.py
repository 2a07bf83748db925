"""Trip reconciliation and intercity route analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import logbook, routes, similarity, trips
from odograph.sources.inputs import Inputs
from odograph.warehouse import Warehouse


def vehicle_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's stop-to-stop journeys, including unplanned and untagged ones."""
    warehouse = Warehouse.over(spark, data_dir)
    return logbook.vehicle_journeys(warehouse.pings, outline=warehouse.outline)


def trip_plan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip delays, unfulfilled plans, unplanned trips and vehicle mismatches."""
    return Warehouse.over(spark, data_dir).reconciled_trips


def overlapping_trip_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles booked for two trips at the same time."""
    return trips.overlapping_plans(Inputs(spark, data_dir).trips)


def match_untagged_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ping without a trip ID to its most likely planned trip."""
    warehouse = Warehouse.over(spark, data_dir)
    return trips.match_untagged_pings(warehouse.pings, warehouse.inputs.trips)


def off_trip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance driven outside planned trips to detect unauthorised use."""
    warehouse = Warehouse.over(spark, data_dir)
    return trips.off_trip_usage(warehouse.metrics, warehouse.inputs.trips)


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and upper-percentile travel time, distance and punctuality per city pair."""
    return routes.route_performance(Warehouse.over(spark, data_dir).reconciled_trips)


def fastest_city_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a travel-time matrix between cities, including pairs with no direct trips."""
    return routes.fastest_routes(route_performance(spark, data_dir))


def similar_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to another vehicle's trip on a near-identical route, for load sharing."""
    return similarity.similar_routes(Warehouse.over(spark, data_dir).pings)
