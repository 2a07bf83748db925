"""Individual pipeline stages, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from odograph.functions import states
from odograph.operators import cleaning, dimensions, episodes, facts
from odograph.operators.movement import PING_ORDER
from odograph.primitives.ordering import Ordering
from odograph.sources.inputs import TELEMETRY, Inputs
from odograph.sources.tables import read_parquet
from odograph.warehouse import Warehouse


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw pings using the Parquet file's schema, including unused columns."""
    return read_parquet(spark, f"{data_dir}/{TELEMETRY.file}")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw pings that have a vehicle ID, timestamp and position."""
    return cleaning.drop_incomplete_rows(
        Inputs(spark, data_dir).telemetry, cleaning.REQUIRED_PING_FIELDS
    )


def valid_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw pings with a non-negative speed."""
    return Inputs(spark, data_dir).telemetry.filter(cleaning.has_valid_speed())


def known_vehicle_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw pings from registered vehicles."""
    inputs = Inputs(spark, data_dir)
    return cleaning.filter_known_vehicle_pings(inputs.telemetry, inputs.vehicles)


def orphan_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw pings that reference an unregistered vehicle."""
    inputs = Inputs(spark, data_dir)
    return cleaning.find_orphan_pings(inputs.telemetry, inputs.vehicles)


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw pings, keeping the earliest record per event regardless of validity."""
    return cleaning.dedup_earliest(Inputs(spark, data_dir).telemetry)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip plans that have a trip ID and a vehicle ID."""
    return cleaning.clean_trips(Inputs(spark, data_dir).trips)


def ping_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running, idle, stopped and on-trip flags for each clean ping."""
    predicates = (
        states.is_running,
        states.is_idle,
        states.is_stopped,
        states.is_on_trip,
    )
    flags = [
        predicate().eqNullSafe(True).alias(predicate.__name__)
        for predicate in predicates
    ]
    return Warehouse.over(spark, data_dir).pings.select(
        "event_id", "vehicle_id", *flags
    )


def attach_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean pings to every matching speed limit in the vehicles table."""
    warehouse = Warehouse.over(spark, data_dir)
    return dimensions.attach_speed_limit(warehouse.pings, warehouse.inputs.vehicles)


def episode_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each idle ping with its episode number."""
    return episodes.label_idle_pings(Warehouse.over(spark, data_dir).pings)


def global_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive fleet-wide sequence numbers to clean pings in event-time order."""
    pings = Warehouse.over(spark, data_dir).outline.select("vehicle_id", *PING_ORDER)
    return Ordering((), PING_ORDER, sample_by=("event_id",)).numbered(pings, "ping_no")


def trip_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics per observed trip, before join fan-out from duplicate plans."""
    return facts.trip_actuals(
        facts.trip_totals(Warehouse.over(spark, data_dir).metrics)
    )


def daily_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per vehicle-day, omitting vehicle-days with none."""
    return facts.daily_anomaly_count(Warehouse.over(spark, data_dir).anomalies)
