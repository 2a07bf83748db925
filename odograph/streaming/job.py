"""Shared streaming infrastructure: the telemetry source, checkpoints and exactly-once batches."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import TELEMETRY
from odograph.scratch import materialize, temporary_scratch
from odograph.sources.inputs import Inputs


def read_telemetry_stream(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Stream raw pings from the Parquet files in ``inbox`` and its subdirectories."""
    reader = spark.readStream.schema(TELEMETRY).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(inbox)


class StreamingJob(ABC):
    """Base class for jobs that update the tables in ``folder`` from a stream of raw pings.

    Vehicles and trip plans are static tables read from ``master_data``.

    The checkpoint is stored in the same folder. On restart, Spark replays an incomplete batch
    with its original ID. The tables apply each ID once, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = master_data.spark
        self.folder = folder
        self.vehicles = master_data.vehicles
        self.rules = rules

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the stream every ``interval``; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so the streaming plan runs once and downstream queries can use AQE.
        with temporary_scratch(self.spark):
            materialized_df = materialize(batch_df, "micro-batch", self.spark)
            if not materialized_df.isEmpty():
                self.apply(_batch_name(batch_id), materialized_df)


class ReplayableSourceJob(StreamingJob):
    """A job that consumes the source untransformed, rereading batches instead of materializing.

    The source must return the same rows on every read. File sources do, and restart recovery
    already requires it.
    """

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A global temp view passes the batch from the stream's session to the job's session.
        view_name = f"odograph_batch_{uuid.uuid4().hex}"
        catalog = self.spark.catalog
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        batch_df.createGlobalTempView(view_name)
        try:
            with temporary_scratch(self.spark):
                view_df = self.spark.table(f"{database}.{view_name}")
                if not view_df.isEmpty():
                    self.apply(_batch_name(batch_id), view_df)
        finally:
            catalog.dropGlobalTempView(view_name)


def _batch_name(batch_id: int) -> str:
    return f"stream-{batch_id:010d}"
