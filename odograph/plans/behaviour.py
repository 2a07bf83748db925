"""Driving behaviour and vehicle usage jobs."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import driving, episodes, movement
from odograph.warehouse import Warehouse


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all idle episodes, including short ones, for tuning the alert threshold."""
    return episodes.idle_episodes(Warehouse.over(spark, data_dir).pings)


def vehicle_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's timeline of moving, idle and stopped intervals."""
    warehouse = Warehouse.over(spark, data_dir)
    return episodes.state_intervals(warehouse.pings, outline=warehouse.outline)


def overspeed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive overspeed pings into episodes to avoid overcounting high-rate trackers."""
    warehouse = Warehouse.over(spark, data_dir)
    return episodes.overspeed_episodes(
        warehouse.pings, warehouse.fleet, outline=warehouse.outline
    )


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration."""
    warehouse = Warehouse.over(spark, data_dir)
    return movement.harsh_speed_changes(warehouse.pings, outline=warehouse.outline)


def driver_safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by overspeeding and excessive idling per 100 km."""
    warehouse = Warehouse.over(spark, data_dir)
    drivers = warehouse.inputs.drivers
    return driving.safety_scorecard(warehouse.metrics, warehouse.anomalies, drivers)


def driver_driving_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driving sessions between rest breaks to flag driver fatigue."""
    return driving.driving_sessions(Warehouse.over(spark, data_dir).pings)


def driver_vehicle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's actual drivers with the registered assignments."""
    warehouse = Warehouse.over(spark, data_dir)
    return driving.vehicle_usage(warehouse.metrics, warehouse.inputs.drivers)


def driver_vehicle_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles that share drivers and must therefore be scheduled together."""
    return driving.vehicle_pools(Warehouse.over(spark, data_dir).pings)
