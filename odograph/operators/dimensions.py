"""Star schema dimension tables and deduplicated vehicle lookups for reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    month,
    quarter,
    unix_date,
    weekofyear,
    year,
)

from odograph import schemas
from odograph.functions.columns import first_by
from odograph.functions.severity import speed_limit
from odograph.functions.times import date_key, date_of, weekday_key
from odograph.operators.cleaning import clean_customers, clean_drivers, clean_vehicles
from odograph.primitives.joins import lookup
from odograph.primitives.ranking import first_per_key
from odograph.rules import DEFAULT_RULES, Rules


def dim_vehicle(vehicles: DataFrame) -> DataFrame:
    """Build the vehicle dimension from rows with an id and a type. Duplicate ids are kept."""
    return clean_vehicles(vehicles).select(*schemas.VEHICLES.names)


def dim_driver(drivers: DataFrame) -> DataFrame:
    """Build the driver dimension from rows with a ``driver_id``. Duplicate ids are kept."""
    return clean_drivers(drivers).select(*schemas.DRIVERS.names)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from rows with a ``customer_id``. Duplicate ids are kept."""
    return clean_customers(customers).select(*schemas.CUSTOMERS.names)


def dim_date(pings: DataFrame) -> DataFrame:
    """Build the date dimension from distinct ping dates, sorted. ``week_number`` is the ISO week."""
    day = col("_day")
    return (
        pings.select(date_of("event_timestamp").alias("_day"))
        .distinct()
        .select(
            date_key(day).alias("date_id"),
            day.cast("string").alias("full_date"),
            year(day).cast("long").alias("year"),
            month(day).cast("long").alias("month"),
            date_format(day, "MMMM").alias("month_name"),
            dayofmonth(day).cast("long").alias("day"),
            weekday_key(day).alias("day_of_week"),
            date_format(day, "EEEE").alias("day_name"),
            weekofyear(day).cast("long").alias("week_number"),
            quarter(day).cast("long").alias("quarter"),
        )
        .orderBy("date_id")
    )


def deduplicate_vehicles(vehicles: DataFrame) -> DataFrame:
    """Keep the most recently registered record per vehicle and add a ``source_rows`` count."""
    latest_first = [
        -unix_date("registration_date"),
        "vehicle_type",
        "customer_id",
        "vehicle_number",
    ]
    detail_cols = [name for name in schemas.VEHICLES.names if name != "vehicle_id"]
    return (
        clean_vehicles(vehicles)
        .groupBy("vehicle_id")
        .agg(
            first_by(latest_first, *detail_cols).alias("_record"),
            count("*").alias("source_rows"),
        )
        .select(
            "vehicle_id", *(f"_record.{name}" for name in detail_cols), "source_rows"
        )
    )


def vehicle_directory(vehicles: DataFrame, customers: DataFrame) -> DataFrame:
    """Join `deduplicate_vehicles` to deduplicated customers, so downstream joins never fan out."""
    unique_customers = first_per_key(
        dim_customer(customers), ["customer_id"], ["customer_name", "city", "industry"]
    )
    return lookup(deduplicate_vehicles(vehicles), unique_customers, ["customer_id"])


def attach_vehicle_details(
    df: DataFrame, fleet: DataFrame, *detail_cols: str, how: str = "left"
) -> DataFrame:
    """Add ``detail_cols`` from ``fleet``, which must be unique on the join key ``vehicle_id``."""
    return lookup(df, fleet.select("vehicle_id", *detail_cols), ["vehicle_id"], how)


def attach_speed_limit(
    pings: DataFrame,
    vehicles: DataFrame,
    rules: Rules = DEFAULT_RULES,
    how: str = "inner",
) -> DataFrame:
    """Add ``limit_kmph``. A ping is repeated for each matching ``vehicles`` row with a limit."""
    limits = clean_vehicles(vehicles).select(
        "vehicle_id", speed_limit(rules).alias("limit_kmph")
    )
    return lookup(
        pings, limits.filter(col("limit_kmph").isNotNull()), ["vehicle_id"], how
    )
