"""Schemas for inputs and persisted summaries. All columns are nullable and resolved by name."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, dtype) for name, dtype in columns.items()]
    return StructType([*(base or []), *new_fields])


PING = build_schema(
    event_id=TEXT,
    vehicle_id=TEXT,
    driver_id=TEXT,
    trip_id=TEXT,
    event_timestamp=TIME,
    latitude=DOUBLE,
    longitude=DOUBLE,
    speed_kmph=DOUBLE,
    heading=DOUBLE,
    gps_accuracy=DOUBLE,
    ignition_status=TEXT,
    battery_level=DOUBLE,
)
TELEMETRY = build_schema(PING, received_at=TIME)
VEHICLES = build_schema(
    vehicle_id=TEXT,
    vehicle_number=TEXT,
    vehicle_type=TEXT,
    customer_id=TEXT,
    registration_date=DATE,
)
DRIVERS = build_schema(
    driver_id=TEXT,
    driver_name=TEXT,
    phone=TEXT,
    license_number=TEXT,
    vehicle_id=TEXT,
    joining_date=DATE,
)
CUSTOMERS = build_schema(customer_id=TEXT, customer_name=TEXT, city=TEXT, industry=TEXT)
TRIPS = build_schema(
    trip_id=TEXT,
    vehicle_id=TEXT,
    origin_city=TEXT,
    destination_city=TEXT,
    status=TEXT,
    planned_start=TIME,
    planned_end=TIME,
)
VEHICLE_UPDATES = build_schema(
    VEHICLES, update_id=BIGINT, changed_at=TIME, is_removed=BOOLEAN
)
TRIP_FILES = build_schema(file_name=TEXT, delivered_at=TIME, csv_text=TEXT)

TRIP_SUMMARY = build_schema(
    trip_id=TEXT,
    vehicle_id=TEXT,
    driver_id=TEXT,
    origin_city=TEXT,
    destination_city=TEXT,
    status=TEXT,
    planned_start=TIME,
    planned_end=TIME,
    actual_start=TIME,
    actual_end=TIME,
    actual_distance_km=DOUBLE,
    avg_speed=DOUBLE,
    max_speed=DOUBLE,
    idle_time_mins=DOUBLE,
    stoppage_count=BIGINT,
)
DAILY_SUMMARY = build_schema(
    date_id=INT,
    vehicle_id=TEXT,
    total_distance_km=DOUBLE,
    running_hours=DOUBLE,
    idle_hours=DOUBLE,
    avg_speed=DOUBLE,
    max_speed=DOUBLE,
    trip_count=BIGINT,
    anomaly_count=BIGINT,
)
