"""Geospatial jobs for vehicle tracks and stops."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import (
    episodes,
    geofences,
    neighbours,
    places,
    simplification,
    smoothing,
    tracks,
)
from odograph.sources.tables import read_parquet
from odograph.warehouse import Warehouse


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops of at least five minutes, with their location and dwell time."""
    warehouse = Warehouse.over(spark, data_dir)
    return episodes.vehicle_stops(warehouse.pings, outline=warehouse.outline)


def stop_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles stopped nearby as each stop starts, to separate queues from isolated stops."""
    return neighbours.stop_neighbours(vehicle_stops(spark, data_dir))


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify frequent stop locations, such as depots and docks."""
    return places.stop_places(vehicle_stops(spark, data_dir))


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's geofence entry and exit times, as proof of arrival and dwell time."""
    zones = read_parquet(spark, f"{data_dir}/zones.parquet")
    warehouse = Warehouse.over(spark, data_dir)
    return geofences.geofence_visits(warehouse.pings, zones, warehouse.outline)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each vehicle's position at minute boundaries for map replay."""
    return tracks.resample_tracks(Warehouse.over(spark, data_dir).metrics)


def repair_gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance without GPS spikes, recovering distance lost by zeroing jumps."""
    warehouse = Warehouse.over(spark, data_dir)
    return tracks.repair_spikes(warehouse.pings, outline=warehouse.outline)


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth positions with a Kalman filter, weighting each GPS fix by its reported accuracy."""
    warehouse = Warehouse.over(spark, data_dir)
    return smoothing.smooth_tracks(warehouse.pings, outline=warehouse.outline)


def simplify_trip_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track to the points needed to render it."""
    return simplification.simplify_tracks(Warehouse.over(spark, data_dir).pings)
