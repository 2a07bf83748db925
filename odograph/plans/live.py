"""Streaming jobs, run by replaying all stored pings in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from odograph.scratch import scratch_path
from odograph.sources.inputs import Inputs
from odograph.streaming.alerts import GpsJumpAlerts, IdlingAlerts, OverspeedAlerts
from odograph.streaming.dashboards import FleetActivity, LatestPositions, QualityMonitor
from odograph.streaming.job import StreamingJob
from odograph.streaming.replay import replay
from odograph.streaming.tables import (
    CleanTelemetryStream,
    DailySummaryStream,
    TripProgressStream,
)


def _run_replay(
    job: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return replay(job(scratch_path(spark, "stream"), inputs), inputs.telemetry)


def stream_clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously validate and deduplicate incoming pings into the clean table."""
    return _run_replay(CleanTelemetryStream, spark, data_dir)


def stream_trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update trip summaries, correcting for late and duplicate pings."""
    return _run_replay(TripProgressStream, spark, data_dir)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily vehicle summary as pings arrive."""
    return _run_replay(DailySummaryStream, spark, data_dir)


def stream_overspeed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a ping exceeds its speed limit, once per reading."""
    return _run_replay(OverspeedAlerts, spark, data_dir)


def stream_gps_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on impossible position jumps, processing out-of-order pings in event-time order."""
    return _run_replay(GpsJumpAlerts, spark, data_dir)


def stream_idling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on excessive idling, tracking episodes across micro-batches and restarts."""
    return _run_replay(IdlingAlerts, spark, data_dir)


def stream_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's reporting and moving vehicles over a 15-minute sliding window."""
    return _run_replay(FleetActivity, spark, data_dir)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's last known position and state for a live map."""
    return _run_replay(LatestPositions, spark, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, invalid speeds, unknown vehicles and late pings per arrival hour."""
    return _run_replay(QualityMonitor, spark, data_dir)
