"""Entry points for the star schema's dimension, fact and intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import anomalies, dimensions, facts
from odograph.scratch import materialize
from odograph.sources.inputs import Inputs
from odograph.warehouse import Warehouse


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate GPS pings, keeping the earliest valid record of each."""
    return Warehouse.over(spark, data_dir).pings


def movement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean pings with the distance, time and speed since the vehicle's previous ping."""
    return Warehouse.over(spark, data_dir).metrics


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension."""
    return dimensions.dim_vehicle(Inputs(spark, data_dir).vehicles)


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver dimension."""
    return dimensions.dim_driver(Inputs(spark, data_dir).drivers)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return dimensions.dim_customer(Inputs(spark, data_dir).customers)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates that have at least one clean ping."""
    return dimensions.dim_date(Warehouse.over(spark, data_dir).pings)


def vehicle_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per vehicle with its owner, so reports never double-count a vehicle."""
    return Warehouse.over(spark, data_dir).directory


def anomaly_overspeeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings whose reported speed exceeds the limit for their vehicle type."""
    warehouse = Warehouse.over(spark, data_dir)
    return anomalies.detect_overspeeding(warehouse.pings, warehouse.inputs.vehicles)


def anomaly_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings whose distance from the previous ping implies an impossible speed."""
    return anomalies.detect_gps_jumps(Warehouse.over(spark, data_dir).metrics)


def anomaly_excessive_idling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idling episodes (stationary with the engine on) longer than 15 minutes."""
    return anomalies.detect_excessive_idling(Warehouse.over(spark, data_dir).pings)


def fact_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of all anomalies, numbered chronologically and with date keys."""
    anomalies_df = materialize(Warehouse.over(spark, data_dir).anomalies, "anomalies")
    return facts.fact_anomaly_events(anomalies_df)


def fact_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each observed trip's times, distance, speeds, idling and stops with its plan."""
    return Warehouse.over(spark, data_dir).trip_summary


def fact_daily_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily distance, running and idle hours, speeds, trips and anomalies per vehicle."""
    return Warehouse.over(spark, data_dir).daily_summary
