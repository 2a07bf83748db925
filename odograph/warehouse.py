"""Define the dependencies between the star schema's tables and publish them."""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from odograph.concurrency import map_concurrently
from odograph.functions.columns import total
from odograph.operators import (
    anomalies,
    cleaning,
    dimensions,
    facts,
    movement,
    quality,
    trips,
)
from odograph.primitives.joins import union_by_name
from odograph.rules import DEFAULT_RULES, Rules
from odograph.scratch import materialize, temporary_scratch
from odograph.sources.csv_files import read_csv, write_csv
from odograph.sources.database import Database
from odograph.sources.inputs import CUSTOMERS, DRIVERS, VEHICLES, Inputs
from odograph.sources.tables import read_parquet, replace_table

logger = logging.getLogger(__name__)

DIMENSIONS = ("dim_vehicle", "dim_driver", "dim_customer", "dim_date")
FACTS = ("fact_anomaly_events", "fact_trip_summary", "fact_daily_vehicle_summary")

_DETECTORS = {
    "anomaly_overspeeding": anomalies.OVERSPEEDING,
    "anomaly_gps_jumps": anomalies.GPS_JUMP,
    "anomaly_excessive_idling": anomalies.EXCESSIVE_IDLING,
}
# Columns summed as control totals, so consumers can verify that a published table is complete.
_CONTROL_COLUMNS = {
    "fact_anomaly_events": "duration_secs",
    "fact_trip_summary": "actual_distance_km",
    "fact_daily_vehicle_summary": "total_distance_km",
    "data_quality_log": "rejected_records",
}
# No published table depends on these columns of the movement metrics.
UNPUBLISHED_COLUMNS = (
    "heading",
    "gps_accuracy",
    "battery_level",
    "prev_lat",
    "prev_lon",
    "prev_ts",
    "raw_dist_km",
)


@dataclass(frozen=True)
class Warehouse:
    """Warehouse tables derived from a set of inputs, exposed as lazy DataFrames for reports.

    Only the sampling that detects high-volume vehicles runs eagerly. Within one query, Spark
    reuses the deduplication shuffle for all consumers of the pings. Use `StagedWarehouse` when
    running multiple actions.
    """

    inputs: Inputs
    rules: Rules = DEFAULT_RULES
    processed_at: datetime = field(default_factory=datetime.now)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse from the inputs in ``data_dir`` using the default rules."""
        return cls(Inputs(spark, data_dir))

    @cached_property
    def pings(self) -> DataFrame:
        """The valid, deduplicated pings."""
        return cleaning.clean_telemetry(self.inputs.telemetry, self.inputs.vehicles)

    @cached_property
    def outline(self) -> DataFrame:
        """The ID, timestamp and vehicle of each clean ping; far cheaper to deduplicate."""
        return cleaning.clean_ping_keys(self.inputs.telemetry, self.inputs.vehicles)

    @cached_property
    def metrics(self) -> DataFrame:
        """The pings enriched with distance, elapsed time and speed since the previous ping."""
        return movement.movement_metrics(self.pings, self.rules, self.outline)

    @cached_property
    def anomalies(self) -> DataFrame:
        """Overspeeding, GPS jump and excessive idling anomalies, before IDs are assigned."""
        vehicles_df = self.inputs.vehicles
        return anomalies.detect_anomalies(
            self.pings, self.metrics, vehicles_df, self.rules
        )

    @cached_property
    def daily_summary(self) -> DataFrame:
        """The fact table with one row per vehicle and day."""
        return facts.fact_daily_vehicle_summary(
            self.metrics, self.anomalies, self.rules
        )

    @cached_property
    def trip_summary(self) -> DataFrame:
        """The fact table of observed trips."""
        return facts.fact_trip_summary(self.metrics, self.inputs.trips)

    @cached_property
    def reconciled_trips(self) -> DataFrame:
        """One row per planned or observed trip, with planned and actual values."""
        actuals_df = facts.trip_actuals(facts.trip_totals(self.metrics))
        return trips.reconcile_plans(actuals_df, self.inputs.trips)

    @cached_property
    def fleet(self) -> DataFrame:
        """The vehicles, deduplicated to one record each."""
        return dimensions.deduplicate_vehicles(self.inputs.vehicles)

    @cached_property
    def directory(self) -> DataFrame:
        """One record per vehicle, enriched with customer details."""
        return dimensions.vehicle_directory(self.inputs.vehicles, self.inputs.customers)

    @cached_property
    def quality_log(self) -> DataFrame:
        """The audit log of rows read and rejected."""
        return quality.data_quality_log(self.inputs.sources, self.processed_at)


class BloomFilteredWarehouse(Warehouse):
    """A warehouse that eagerly resolves candidate duplicates, so other pings skip the shuffle."""

    @cached_property
    def pings(self) -> DataFrame:
        """The valid, deduplicated pings."""
        return cleaning.clean_with_prefilter(
            self.inputs.telemetry, self.inputs.vehicles
        )


class StagedWarehouse(Warehouse):
    """A warehouse that materializes metrics and anomalies once for reuse by downstream tables."""

    @cached_property
    def metrics(self) -> DataFrame:
        """The materialized metrics, pruned to the columns that published tables need."""
        metrics_df = Warehouse(self.inputs, self.rules).metrics
        return materialize(metrics_df.drop(*UNPUBLISHED_COLUMNS), "metrics")

    @cached_property
    def pings(self) -> DataFrame:
        """The clean pings, read from the materialized metrics."""
        return self.metrics

    @cached_property
    def anomalies(self) -> DataFrame:
        """The materialized anomalies from the three detection rules."""
        return materialize(super().anomalies, "anomalies")

    @cached_property
    def quality_log(self) -> DataFrame:
        """The audit log, with accepted pings counted from the materialized metrics."""
        return quality.data_quality_log(
            self.inputs.sources, self.processed_at, self.pings
        )

    def build(
        self, writer: Callable[[str, DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        """Call ``writer`` on the eight tables concurrently and return its results by table name."""
        spark = self.inputs.spark
        return map_concurrently(
            spark, lambda name, builder: writer(name, builder()), self._plans()
        )

    def _plans(self) -> Iterator[tuple[str, Callable[[], DataFrame]]]:
        """Yield each table's name and builder as soon as its upstream stages are materialized."""
        # Open all sources first so a missing file or column fails before any write starts.
        sources = self.inputs.sources
        yield "dim_vehicle", lambda: dimensions.dim_vehicle(sources[VEHICLES])
        yield "dim_driver", lambda: dimensions.dim_driver(sources[DRIVERS])
        yield "dim_customer", lambda: dimensions.dim_customer(sources[CUSTOMERS])
        metrics_df = self.metrics
        yield "data_quality_log", lambda: self.quality_log
        yield "dim_date", lambda: dimensions.dim_date(metrics_df)
        yield "fact_trip_summary", lambda: self.trip_summary
        anomalies_df = self.anomalies
        yield "fact_anomaly_events", lambda: facts.fact_anomaly_events(anomalies_df)
        yield "fact_daily_vehicle_summary", lambda: self.daily_summary

    def stage_row_counts(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Count the rows each stage accepted, rejected or produced while building ``tables``."""
        row_count = F.count("*")
        input_count = self.inputs.telemetry.agg(row_count).scalar()
        jump_count = count_if(movement.is_jump(self.rules))
        anomaly_counts = {
            name: count_if(anomalies.is_anomaly_type(kind))
            for name, kind in _DETECTORS.items()
        }
        reports = [
            quality.stage_counts(
                "clean", self.pings, kept=row_count, rejected=input_count - row_count
            ),
            quality.stage_counts("metrics", self.metrics, jumps_zeroed=jump_count),
            quality.stage_counts("anomalies", self.anomalies, **anomaly_counts),
        ]
        for stage, names in (("dimensions", DIMENSIONS), ("facts", FACTS)):
            reports += [
                quality.stage_counts(stage, tables[name], **{name: row_count})
                for name in names
            ]
        return union_by_name(reports)


def publish_table(name: str, table: DataFrame, output: str) -> DataFrame:
    """Overwrite a table in ``output/tables`` and ``output/csv``, and return the stored table."""
    stored_df = replace_table(table, f"{output}/tables/{name}")
    write_csv(stored_df, f"{output}/csv/{name}")
    logger.info("published %s", name)
    return stored_df


def full_refresh(
    inputs: Inputs,
    output: str,
    rules: Rules = DEFAULT_RULES,
    database: Database | None = None,
) -> dict[str, DataFrame]:
    """Rebuild and publish all eight tables, and return the stored tables.

    Each is written to ``output/tables`` as Parquet, to ``output/csv``, and to ``database`` if
    given. Per-stage row counts and invalid CSV dates go to ``output/reports``. Every write is an
    overwrite, so rerunning, even after an interrupted run, leaves one complete warehouse.
    """
    warehouse = StagedWarehouse(inputs, rules)
    with temporary_scratch(inputs.spark):
        published_tables = warehouse.build(partial(publish_table, output=output))
        replace_table(
            warehouse.stage_row_counts(published_tables), stage_report_path(output)
        )
        report_invalid_dates(inputs, output)
    if database:
        for name, table in published_tables.items():
            database.replace_table(name, table)
    return published_tables


def report_invalid_dates(inputs: Inputs, output: str) -> None:
    """Write unparseable dates (read as null) from any CSV sources to ``output/reports``."""
    if parse_results := inputs.date_outcomes():
        invalid_df = (
            union_by_name(parse_results)
            .filter("outcome = 'BAD_VALUE'")
            .drop("outcome", "parsed_value")
        )
        if count := replace_table(invalid_df, f"{output}/reports/bad_values").count():
            logger.warning(
                "%d dates did not parse; see %s/reports/bad_values", count, output
            )


def stage_report_path(output: str) -> str:
    """Return the path where `full_refresh` writes its per-stage row counts."""
    return f"{output}/reports/stage_row_counts"


def register_published(spark: SparkSession, output: str) -> None:
    """Register the tables that `full_refresh` wrote to ``output`` as temp views, by table name."""
    for name in (*DIMENSIONS, *FACTS, "data_quality_log"):
        read_parquet(spark, f"{output}/tables/{name}").createOrReplaceTempView(name)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, except for dimensions, the sum of its main measure."""

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        control_total = (
            total(_CONTROL_COLUMNS[name]) if name in _CONTROL_COLUMNS else lit(None)
        )
        return table.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            control_total.cast("double").alias("control_total"),
        )

    return union_by_name(compute_totals(name, table) for name, table in tables.items())


def export_csv(
    inputs: Inputs, output: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Overwrite the CSV exports of the eight tables in ``output`` and read them back."""

    def export_table(name: str, table: DataFrame) -> DataFrame:
        write_csv(table, f"{output}/{name}")
        return read_csv(inputs.spark, f"{output}/{name}", table.schema)

    with temporary_scratch(inputs.spark):
        return StagedWarehouse(inputs, rules).build(export_table)


def load_database(
    inputs: Inputs, database: Database, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Overwrite the eight tables in ``database`` sequentially and return their names."""
    with temporary_scratch(inputs.spark):
        staged_tables = StagedWarehouse(inputs, rules).build(
            lambda name, table: materialize(table, name)
        )
        for name, table in staged_tables.items():
            database.replace_table(name, table)
    return list(staged_tables)
