"""Data quality and health checks for the inputs, trackers and warehouse."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import feed_health, movement, quality
from odograph.primitives.profile import profile_columns
from odograph.scratch import materialize, scratch_path
from odograph.sources.inputs import Inputs
from odograph.sources.tables import replace_table
from odograph.warehouse import StagedWarehouse, Warehouse


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained, rejected or produced by each stage of a full run."""
    warehouse = StagedWarehouse.over(spark, data_dir)
    return warehouse.stage_row_counts(warehouse.build(lambda _, df: df))


def warehouse_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for duplicate keys and orphaned foreign keys."""
    tables = StagedWarehouse.over(spark, data_dir).build(
        lambda name, df: materialize(df, name)
    )
    return quality.integrity_checks(tables)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every input column for missing, distinct, blank, padded and oversized values."""
    tables = {
        source.table: df for source, df in Inputs(spark, data_dir).sources.items()
    }
    return profile_columns(tables).drop("column_no")


def telemetry_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine pings rejected during cleaning, with the reason, for inspection and replay."""
    inputs = Inputs(spark, data_dir)
    output = output or scratch_path(spark, "quarantine")
    rejected_pings = feed_health.quarantined_pings(inputs.telemetry, inputs.vehicles)
    return replace_table(rejected_pings, f"{output}/telemetry_quarantine")


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event IDs: retransmissions, conflicting records and ID collisions."""
    return feed_health.duplicate_events(Inputs(spark, data_dir).telemetry)


def unregistered_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered vehicle IDs in the telemetry and suggest likely corrections."""
    inputs = Inputs(spark, data_dir)
    return feed_health.unregistered_vehicles(inputs.telemetry, inputs.vehicles)


def tracker_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily missing fixes, latency, accuracy and battery per tracker, to plan repairs."""
    return feed_health.tracker_health(Inputs(spark, data_dir).telemetry)


def tracker_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tracker clocks that run ahead, causing incorrect event times and missed alerts."""
    return feed_health.detect_clock_skew(Inputs(spark, data_dir).telemetry)


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engine-on signal gaps of over ten minutes, which suggest lost coverage or tampering."""
    warehouse = Warehouse.over(spark, data_dir)
    return movement.signal_gaps(warehouse.pings, outline=warehouse.outline)
