"""Vehicle state expressions for pings. Ignition matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_running() -> Column:
    """Return whether the engine is on."""
    return col("ignition_status") == "ON"


def is_engine_off() -> Column:
    """Return whether the engine is off."""
    return col("ignition_status") == "OFF"


def is_moving() -> Column:
    """Return whether the speed is positive, regardless of ignition status."""
    return col("speed_kmph") > 0


def is_stationary() -> Column:
    """Return whether the speed is zero, regardless of ignition status."""
    return col("speed_kmph") == 0


def is_idle() -> Column:
    """Return whether the vehicle is stationary with its engine on."""
    return is_running() & is_stationary()


def is_stopped() -> Column:
    """Return whether the vehicle is stationary with its engine off."""
    return is_engine_off() & is_stationary()


def is_on_trip() -> Column:
    """Return whether the ping has a trip id."""
    return col("trip_id").isNotNull()


def vehicle_state() -> Column:
    """Classify a ping as ``IDLE``, ``MOVING``, ``STOPPED`` or ``OTHER`` (invalid/inconsistent)."""
    return (
        when(is_idle(), "IDLE")
        .when(is_running() & is_moving(), "MOVING")
        .when(is_stopped(), "STOPPED")
        .otherwise("OTHER")
    )
