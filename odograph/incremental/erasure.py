"""Erase inactive drivers while preserving all fleet metrics.

Parquet files are immutable, so each table is rewritten. The input tables are not modified: their
owner must switch to the new tables and then delete the old ones.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from odograph.concurrency import map_concurrently
from odograph.functions.times import timestamp_literal
from odograph.primitives.joins import distinct_keys, flag_listed, union_by_name
from odograph.scratch import materialize_with_cleanup, materialize
from odograph.sources import folders
from odograph.sources.tables import read_parquet

PINGS, REGISTER = "telemetry_events", "dim_driver"


def erase_inactive_drivers(
    tables: Mapping[str, DataFrame], output: str, cutoff: datetime
) -> DataFrame:
    """Write each table to ``output/NAME`` without inactive drivers and return an erasure report.

    A ``driver_id`` is inactive unless a `PINGS` row with exactly that id was received at or after
    ``cutoff``. Its rows are deleted from the driver dimension (`REGISTER`), and the id is set to
    null in every other table.

    Each table is written atomically, and a retry writes only the missing tables. Every output table
    is then checked for inactive ids. `FileExistsError` is raised if any remain because ``output``
    was already used for other tables or an earlier cutoff.
    """
    spark = tables[PINGS].sparkSession

    def erase_from_all_tables() -> DataFrame:
        recent_pings = tables[PINGS].filter(
            col("received_at") >= timestamp_literal(cutoff)
        )
        active_drivers = materialize(
            distinct_keys(recent_pings, "driver_id"), "active-drivers"
        )

        def erase_and_verify(table_name: str, df: DataFrame) -> DataFrame:
            path = f"{output}/{table_name}"
            output_df = _read_or_create_table(
                _erase_from_table(
                    df, active_drivers, whole_rows=table_name == REGISTER
                ),
                path,
            )
            if (
                not distinct_keys(output_df, "driver_id")
                .subtract(active_drivers)
                .isEmpty()
            ):
                raise FileExistsError(
                    f"{path} names lapsed drivers; choose a new output folder"
                )
            return _build_erasure_report(table_name, df, output_df)

        return union_by_name(
            map_concurrently(spark, erase_and_verify, tables.items()).values()
        )

    return materialize_with_cleanup(spark, "erasure-account", erase_from_all_tables)


def _erase_from_table(
    df: DataFrame, active_drivers: DataFrame, whole_rows: bool
) -> DataFrame:
    flagged_df = flag_listed(df, active_drivers, ["driver_id"], "_active")
    driver_id = col("driver_id")
    is_active = col("_active")
    if whole_rows:
        return flagged_df.filter(is_active | driver_id.isNull()).drop("_active")
    return flagged_df.withColumn("driver_id", when(is_active, driver_id)).drop(
        "_active"
    )


def _read_or_create_table(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path``, first creating it from ``df`` if it does not exist."""
    spark = df.sparkSession
    if not folders.exists(spark, path):
        staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        folders.move(spark, staging_path, path)
    return read_parquet(spark, path, df.schema)


def _build_erasure_report(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Report row counts. The drop in non-null driver ids covers both deleted and nulled rows."""
    row_count = count("*")
    rows_with_driver = count("driver_id")
    counts_before = before_df.agg(
        struct(row_count.alias("rows"), rows_with_driver.alias("named"))
    ).scalar()
    return after_df.agg(
        lit(table_name).alias("table_name"),
        counts_before["rows"].alias("rows_before"),
        (counts_before["named"] - rows_with_driver).alias("erased_rows"),
        row_count.alias("rows_after"),
        rows_with_driver.alias("rows_with_driver"),
        count_distinct("driver_id").alias("driver_count"),
    )
