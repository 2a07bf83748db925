"""Streaming jobs that keep warehouse tables equal to a full rebuild, however late pings arrive."""

from pyspark.sql import DataFrame

from odograph.incremental.pings import PingStore
from odograph.incremental.summaries import DailySummaryStore, TripSummaryStore
from odograph.rules import DEFAULT_RULES, Rules
from odograph.sources.inputs import Inputs
from odograph.streaming.job import ReplayableSourceJob


class CleanTelemetryStream(ReplayableSourceJob):
    """Maintain the cleaned pings. The store's ledger records rejected row counts per batch.

    A duplicate that takes precedence may arrive days later and must replace the stored record.
    A watermarked ``dropDuplicates`` cannot do this, so the stored table serves as the state.
    """

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        self.store = PingStore(folder, master_data.vehicles)

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        self.store.load(batch, batch_df)

    def read(self) -> DataFrame:
        return self.store.pings()


class TripProgressStream(ReplayableSourceJob):
    """Maintain the trip summary, correcting trips affected by late or duplicate pings."""

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        self.store = TripSummaryStore(
            folder, master_data.vehicles, master_data.trips, rules
        )

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        self.store.load(batch, batch_df)

    def read(self) -> DataFrame:
        return self.store.read()


class DailySummaryStream(ReplayableSourceJob):
    """Maintain the daily vehicle summary, recomputing the days affected by each batch."""

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        self.store = DailySummaryStore(folder, master_data.vehicles, rules)

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        self.store.load(batch, batch_df)

    def read(self) -> DataFrame:
        return self.store.read()
