"""Data quality reporting for a load: source counts, rejection counts and integrity checks."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    stack,
    struct,
    when,
)

from odograph.functions.columns import total
from odograph.operators import cleaning
from odograph.primitives.joins import flag_listed, union_by_name
from odograph.schemas import TEXT
from odograph.sources.inputs import (
    CUSTOMERS,
    DRIVERS,
    SOURCES,
    TELEMETRY,
    TRIPS,
    VEHICLES,
    Source,
)

_REQUIRED_FIELDS = (
    (VEHICLES, cleaning.REQUIRED_VEHICLE_FIELDS),
    (DRIVERS, cleaning.REQUIRED_DRIVER_FIELDS),
    (CUSTOMERS, cleaning.REQUIRED_CUSTOMER_FIELDS),
    (TRIPS, cleaning.REQUIRED_TRIP_FIELDS),
)

_UNIQUE_KEYS = {
    "dim_vehicle": "vehicle_id",
    "dim_driver": "driver_id",
    "dim_customer": "customer_id",
    "fact_trip_summary": "trip_id",
}
_FOREIGN_KEYS = {
    "dim_vehicle": ["customer_id"],
    "dim_driver": ["vehicle_id"],
    "fact_anomaly_events": ["vehicle_id", "driver_id", "date_id"],
    "fact_trip_summary": ["vehicle_id", "driver_id"],
    "fact_daily_vehicle_summary": ["vehicle_id", "date_id"],
}
_DIMENSION_BY_KEY = {
    "customer_id": "dim_customer",
    "vehicle_id": "dim_vehicle",
    "driver_id": "dim_driver",
    "date_id": "dim_date",
}


def source_counts(sources: Mapping[Source, DataFrame]) -> DataFrame:
    """Count rows and text characters per source, to verify that no data was lost on read."""

    def count_source(source: Source, df: DataFrame) -> DataFrame:
        lengths = [
            total(length(field.name)) for field in df.schema if field.dataType == TEXT
        ]
        return df.agg(
            lit(source.file).alias("source_file"),
            lit(source.view).alias("view_name"),
            F.count("*").alias("total_records"),
            sum(lengths).alias("text_chars"),
        )

    return union_by_name(count_source(source, sources[source]) for source in SOURCES)


def telemetry_rejections(
    telemetry: DataFrame, vehicles: DataFrame, clean_pings: DataFrame | None = None
) -> DataFrame:
    """Return one row of ping rejection counts for the audit log, computed in a single pass.

    The checks overlap, and ``duplicates`` is only a residual: a ping that fails two checks lowers
    it and a null speed raises it. A null id in ``vehicles`` makes membership unknown, as with SQL
    ``NOT IN``, so ``orphans`` is then 0. The quarantine table has the exact reason for each ping.
    Passing the stored ``clean_pings`` avoids shuffling all event ids for a distinct count.
    """
    if clean_pings is None:
        clean_count = count_distinct(when(col("is_valid"), struct("event_id")))
    else:
        clean_count = lit(clean_pings.count())
    has_no_null_vehicle_ids = vehicles.agg(count_if(isnull("vehicle_id"))).scalar() == 0
    counts = cleaning.flag_faults(telemetry, vehicles).agg(
        F.count("*").alias("total_records"),
        count_if("null_fields").alias("null_fields"),
        count_if("negative_speed").alias("negative_speed"),
        count_if("orphan_vehicle").alias("orphans"),
        clean_count.alias("kept"),
    )
    orphan_count = when(has_no_null_vehicle_ids, col("orphans")).otherwise(0)
    return add_duplicate_count(counts.withColumn("orphans", orphan_count))


def add_duplicate_count(counts: DataFrame) -> DataFrame:
    """Add ``duplicates``, the number of dropped pings not accounted for by the other checks."""
    residual = expr("total_records - null_fields - negative_speed - orphans - kept")
    return counts.withColumn("duplicates", greatest(residual, lit(0)))


def master_rejections(df: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Count a master source's ``total_records`` and those ``rejected`` for a null required field."""
    return df.agg(
        F.count("*").alias("total_records"),
        count_if(cleaning.has_any_null(required_fields)).alias("rejected"),
    )


def data_quality_log(
    sources: Mapping[Source, DataFrame],
    processed_at: datetime,
    clean_pings: DataFrame | None = None,
) -> DataFrame:
    """Return the audit log, which always has 13 rows: one per source and check."""
    ping_counts = telemetry_rejections(
        sources[TELEMETRY], sources[VEHICLES], clean_pings
    )
    return build_quality_log(ping_counts, sources, processed_at)


def build_quality_log(
    ping_counts: DataFrame,
    master_sources: Mapping[Source, DataFrame],
    processed_at: datetime,
) -> DataFrame:
    """Build the audit log from the master sources and a row shaped like `telemetry_rejections`."""
    logs = [
        _build_source_log(
            TELEMETRY,
            ping_counts,
            # The published stage and rejection reason for each telemetry check.
            _log_entry(
                "CLEAN - null fields", col("null_fields"), "null vehicle/timestamp/GPS"
            ),
            _log_entry(
                "CLEAN - negative speed", col("negative_speed"), "negative speed_kmph"
            ),
            _log_entry(
                "CLEAN - orphan vehicles", col("orphans"), "vehicle not in vehicles.csv"
            ),
            _log_entry(
                "CLEAN - duplicate event_id",
                col("duplicates"),
                "kept first by timestamp",
            ),
        )
    ]
    rejected_count = col("rejected")
    reason = when(rejected_count > 0, "null key fields").otherwise("")
    for source, required_fields in _REQUIRED_FIELDS:
        counts = master_rejections(master_sources[source], required_fields)
        logs.append(
            _build_source_log(
                source, counts, _log_entry("CLEAN", rejected_count, reason)
            )
        )
    return union_by_name(logs).withColumn("processed_at", lit(processed_at.isoformat()))


def _log_entry(stage: str, rejected_count: Column, reason: Column | str) -> Column:
    return struct(
        lit(stage).alias("stage"),
        "total_records",
        rejected_count.cast("long").alias("rejected_records"),
        lit(reason).alias("rejection_reason"),
    )


def _build_source_log(source: Source, counts: DataFrame, *checks: Column) -> DataFrame:
    entries = array(_log_entry("EXTRACT", lit(0), ""), *checks)
    return counts.select(lit(source.file).alias("source_file"), inline(entries))


def stage_counts(stage: str, df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate ``df`` into run report rows of ``stage``, ``measure`` and ``row_count``."""
    counts = df.agg(*(count.alias(name) for name, count in measures.items()))
    return counts.unpivot(
        [lit(stage).alias("stage")], list(measures), "measure", "row_count"
    )


def integrity_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check key uniqueness and referential integrity in the star schema. Nulls never fail.

    Each check counts rows per key value first, so facts are aggregated before the dimension join.
    """

    def select_key_values(check_type: str, table: str, key: str) -> DataFrame:
        return tables[table].select(
            lit(check_type).alias("check_type"),
            lit(table).alias("table_name"),
            lit(key).alias("column_name"),
            col(key).cast(TEXT).alias("value"),
        )

    checks = [("UNIQUE", table, key) for table, key in _UNIQUE_KEYS.items()]
    checks += [
        ("REFERENCE", table, key)
        for table, keys in _FOREIGN_KEYS.items()
        for key in keys
    ]
    check_columns = ["check_type", "table_name", "column_name"]
    spark = tables["dim_date"].sparkSession
    # A null placeholder per check gives empty tables a result row without affecting the counts.
    placeholders = spark.range(1).select(
        stack(lit(len(checks)), *(lit(part) for check in checks for part in check))
    )
    key_values = union_by_name(
        [
            *(select_key_values(*check) for check in checks),
            placeholders.toDF(*check_columns),
        ]
    )
    dimension_keys = union_by_name(
        select_key_values("", table, key) for key, table in _DIMENSION_BY_KEY.items()
    )
    value_counts = key_values.groupBy(*check_columns, "value").count()
    has_value = col("value").isNotNull()
    is_unique_check = col("check_type") == "UNIQUE"
    is_violation = has_value & when(is_unique_check, col("count") > 1).otherwise(
        ~col("_listed")
    )
    return (
        flag_listed(value_counts, dimension_keys, ["column_name", "value"], "_listed")
        .groupBy(*check_columns)
        .agg(
            total("count", has_value).alias("checked_rows"),
            total("count", is_violation).alias("failed_rows"),
            count_if(is_violation).alias("failed_values"),
        )
    )
