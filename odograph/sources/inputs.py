"""Raw input sources for the warehouse."""

from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from odograph import schemas
from odograph.sources import folders
from odograph.sources.csv_files import date_outcomes, try_cast_to_schema, read_csv_text
from odograph.sources.deliveries import read_delivery


class Source(NamedTuple):
    """An input source's table name, file name, SQL view name and schema."""

    table: str
    file: str
    view: str
    schema: StructType


TELEMETRY = Source(
    "telemetry_events", "telemetry_events.parquet", "raw_telemetry", schemas.TELEMETRY
)
VEHICLES = Source("vehicles", "vehicles.csv", "raw_vehicles", schemas.VEHICLES)
DRIVERS = Source("drivers", "drivers.csv", "raw_drivers", schemas.DRIVERS)
CUSTOMERS = Source(
    "fleet_customers", "customers.csv", "raw_customers", schemas.CUSTOMERS
)
TRIPS = Source("trips", "trips.csv", "raw_trips", schemas.TRIPS)

MASTER_SOURCES = (VEHICLES, DRIVERS, CUSTOMERS, TRIPS)
DATED_SOURCES = (VEHICLES, DRIVERS, TRIPS)
SOURCES = (TELEMETRY, *MASTER_SOURCES)


@dataclass(frozen=True)
class Inputs:
    """Input sources in one directory, loaded lazily so a job needs only the ones it uses.

    Master data is read from its CSV file if present, and otherwise from the source's Parquet
    table. Loading a source with a missing column raises `MissingColumnsError`. Only
    ``received_at`` is optional, since a full rebuild does not use it.

    Attributes:
        spark: The Spark session used for reads.
        folder: The directory containing the Parquet tables.
        csv_folder: The directory containing the CSV files. Defaults to ``folder``.
        delimiter: The field separator of the CSV files.
    """

    spark: SparkSession
    folder: str
    csv_folder: str | None = None
    delimiter: str = ","
    _texts: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def read(self, source: Source) -> DataFrame:
        """Read a source and cast it to its schema. Unparseable CSV dates become null."""
        raw_df = self._csv_text(source)
        if raw_df is None:
            return self._table(source.table, source.schema)
        return try_cast_to_schema(raw_df, source.schema)

    def date_outcomes(self) -> list[DataFrame]:
        """Return date parse statuses (OK, EMPTY or BAD_VALUE) for each CSV source with dates."""
        return [
            date_outcomes(raw_df, source.schema).select(
                lit(source.file).alias("source_file"), "*"
            )
            for source in DATED_SOURCES
            if (raw_df := self._csv_text(source)) is not None
        ]

    def register_views(self) -> None:
        """Create or replace a temporary view for each of the five sources."""
        for source, df in self.sources.items():
            df.createOrReplaceTempView(source.view)

    @cached_property
    def sources(self) -> dict[Source, DataFrame]:
        """The five warehouse sources, mapped to their DataFrames."""
        tables = (
            self.telemetry,
            self.vehicles,
            self.drivers,
            self.customers,
            self.trips,
        )
        return dict(zip(SOURCES, tables))

    @cached_property
    def telemetry(self) -> DataFrame:
        """All received GPS pings."""
        return self.read(TELEMETRY)

    @cached_property
    def vehicles(self) -> DataFrame:
        """Vehicle master data."""
        return self.read(VEHICLES)

    @cached_property
    def drivers(self) -> DataFrame:
        """Driver master data."""
        return self.read(DRIVERS)

    @cached_property
    def customers(self) -> DataFrame:
        """The companies that own vehicles."""
        return self.read(CUSTOMERS)

    @cached_property
    def trips(self) -> DataFrame:
        """The trip plans."""
        return self.read(TRIPS)

    @cached_property
    def vehicle_updates(self) -> DataFrame:
        """Incremental updates to the vehicle master data."""
        return self._table("vehicle_updates", schemas.VEHICLE_UPDATES)

    @cached_property
    def trip_files(self) -> DataFrame:
        """Incremental deliveries of trip plans, one unparsed CSV file per row."""
        return self._table("trip_files", schemas.TRIP_FILES)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return read_delivery(
            self.spark, f"{self.folder}/{name}.parquet", schema, ["received_at"]
        )

    def _csv_text(self, source: Source) -> DataFrame | None:
        path = f"{self.csv_folder or self.folder}/{source.file}"
        if (
            path not in self._texts
            and source != TELEMETRY
            and folders.exists(self.spark, path)
        ):
            self._texts[path] = read_csv_text(
                self.spark, path, source.schema.names, self.delimiter
            )
        return self._texts.get(path)
