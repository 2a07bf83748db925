"""Dashboard reports on fleet activity, customers and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import anomaly_reports, fleet_reports, sketches, vehicle_history
from odograph.operators.facts import daily_activity
from odograph.scratch import materialize, scratch_path
from odograph.sources.tables import replace_table
from odograph.warehouse import Warehouse


def customer_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's weekly activity, idling and anomaly rate."""
    warehouse = Warehouse.over(spark, data_dir)
    return fleet_reports.customer_weekly_kpis(
        warehouse.daily_summary, warehouse.directory
    )


def fleet_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active, stationary and non-reporting vehicles per day and vehicle type."""
    warehouse = Warehouse.over(spark, data_dir)
    daily = daily_activity(warehouse.metrics).select(
        "date_id", "vehicle_id", "total_distance_km"
    )
    return fleet_reports.fleet_utilization(materialize(daily, "daily"), warehouse.fleet)


def vehicle_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's rolling seven-day activity and cumulative distance."""
    return fleet_reports.rolling_week_metrics(
        Warehouse.over(spark, data_dir).daily_summary
    )


def unusual_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle-days whose distance or idle time is an outlier for the vehicle type."""
    warehouse = Warehouse.over(spark, data_dir)
    return fleet_reports.unusual_vehicle_days(
        daily_activity(warehouse.metrics), warehouse.fleet
    )


def customer_distance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance per customer by point-in-time vehicle ownership, for usage billing."""
    warehouse = Warehouse.over(spark, data_dir)
    history = vehicle_history.vehicle_history(
        warehouse.fleet, warehouse.inputs.vehicle_updates
    )
    return vehicle_history.customer_distance_as_of(warehouse.metrics, history)


def top_anomaly_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five worst vehicles per anomaly type."""
    warehouse = Warehouse.over(spark, data_dir)
    return anomaly_reports.top_anomaly_vehicles(warehouse.anomalies, warehouse.fleet)


def anomaly_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomaly counts and traffic volume for each hour of the week."""
    warehouse = Warehouse.over(spark, data_dir)
    return anomaly_reports.hour_heatmap(warehouse.anomalies, warehouse.pings)


def anomaly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of anomaly totals by industry, vehicle type, anomaly type and severity."""
    warehouse = Warehouse.over(spark, data_dir)
    return anomaly_reports.anomaly_cube(warehouse.anomalies, warehouse.directory)


def anomaly_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspot grid cells for each anomaly type, relative to local traffic volume."""
    warehouse = Warehouse.over(spark, data_dir)
    return anomaly_reports.hotspot_cells(warehouse.anomalies, warehouse.pings)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per vehicle type and hour, for reviewing speed limits."""
    warehouse = Warehouse.over(spark, data_dir)
    return sketches.speed_percentiles(warehouse.pings, warehouse.fleet)


def approx_active_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily sketches and estimate active vehicles, drivers and trips per day and week."""
    daily_sketches = sketches.daily_sketches(Warehouse.over(spark, data_dir).pings)
    output = output or scratch_path(spark, "sketches")
    return sketches.active_counts(
        replace_table(daily_sketches, f"{output}/daily_sketches")
    )
