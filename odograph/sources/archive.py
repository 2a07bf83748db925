"""An archive of raw pings, partitioned by event date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from odograph.functions.times import date_of
from odograph.schemas import DATE, TELEMETRY, build_schema
from odograph.sources.tables import read_parquet, replace_partitioned_table


def write_archive(telemetry: DataFrame, path: str) -> DataFrame:
    """Overwrite the archive with ``telemetry``. Pings with a null timestamp share one partition."""
    with_event_date = telemetry.withColumn("event_date", date_of("event_timestamp"))
    return replace_partitioned_table(with_event_date, path, "event_date")


def read_archived_day(
    spark: SparkSession, path: str, event_date: date | None
) -> DataFrame:
    """Read one date's pings using partition pruning. ``None`` selects null-timestamp pings."""
    archive = read_parquet(spark, path, build_schema(TELEMETRY, event_date=DATE))
    return archive.filter(col("event_date").eqNullSafe(event_date)).drop("event_date")


def describe_archive(archive: DataFrame) -> DataFrame:
    """Summarize each partition's rows, vehicles and late arrivals (received on a later date)."""
    return archive.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        count_if(date_of("received_at") > col("event_date")).alias("late_rows"),
        F.max("received_at").alias("last_received_at"),
    )
