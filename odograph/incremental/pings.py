"""The clean pings table and the load ledger that reconciles row counts for every batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, xxhash64

from odograph.concurrency import map_concurrently
from odograph.functions.columns import sort_key
from odograph.functions.times import date_key, date_of
from odograph.incremental.batching import collect_date_ids
from odograph.incremental.id_index import IdIndex, split_by_id_index
from odograph.operators.cleaning import (
    DEDUP_ORDER,
    PingStats,
    clean_with_prefilter,
    compute_ping_stats_by_batch,
    compute_ping_stats,
)
from odograph.operators.facts import VEHICLE_DAY_KEYS
from odograph.primitives.joins import lookup, apply_bloom_filter
from odograph.primitives.ordering import Ordering, running_sum
from odograph.schemas import BIGINT, INT, PING, TELEMETRY, TEXT, build_schema
from odograph.scratch import materialize, scratch_path, temporary_scratch
from odograph.sources import folders
from odograph.sources.keyed_table import IS_TOMBSTONE, KeyedTable
from odograph.sources.tables import read_parquet

_BATCH_LOG_SCHEMA = build_schema(
    batch=TEXT,
    received_rows=BIGINT,
    invalid_rows=BIGINT,
    inserted_rows=BIGINT,
    replaced_rows=BIGINT,
)


class PingStore:
    """Clean pings in ``folder``. After each batch, they match a full recompute over all input.

    The table is partitioned by date. A merge reads only the partitions, however old, in which the
    batch's ids have occurred, and a restatement reads only the requested dates. For both the stored
    table and a large batch, a merge shuffles little more than the pings with duplicate ids.
    """

    def __init__(self, folder: str, vehicles: DataFrame) -> None:
        self.spark = vehicles.sparkSession
        self.vehicles = vehicles
        table_schema = build_schema(PING, date_id=INT)
        self.table = KeyedTable(
            self.spark,
            f"{folder}/clean_pings",
            table_schema,
            ["event_id"],
            by="date_id",
        )
        self.index = IdIndex(self.spark, f"{folder}/id_index", deduplicated=True)
        self.ledger = KeyedTable(
            self.spark, f"{folder}/load_ledger", _BATCH_LOG_SCHEMA, ["batch"]
        )

    def load(self, batch: str, arrivals: DataFrame) -> None:
        """Merge a batch of raw pings and record it in the ledger, unless it is already loaded."""
        if batch in self.ledger.batches():
            return
        with temporary_scratch(self.spark):
            stats = compute_ping_stats(arrivals, self.vehicles)
            self.merge(batch, arrivals, stats)
            self.account(batch, stats)

    def load_by_arrival_date(self, telemetry: DataFrame) -> None:
        """Load each arrival date not yet in the ledger as one batch, oldest first.

        Each date is loaded only once, so pass only dates whose data is complete.
        """
        batched_df = telemetry.withColumn("batch", date_of("received_at").cast(TEXT))
        with temporary_scratch(self.spark):
            # Partition the backlog once up front to avoid a full scan for each batch.
            staging_path = scratch_path(self.spark, "arrivals")
            pending_df = batched_df.filter(~col("batch").isin(self.ledger.batches()))
            pending_df.write.parquet(staging_path, partitionBy="batch")
            backlog = read_parquet(
                self.spark, staging_path, build_schema(TELEMETRY, batch=TEXT)
            )
            stats_by_batch = compute_ping_stats_by_batch(backlog, self.vehicles)

            def merge_partition(path: str) -> tuple[str, PingStats]:
                batch = path.rpartition("=")[2]
                arrivals = read_parquet(self.spark, path, TELEMETRY)
                # Pings with a null arrival time get a partition, but no stats under its name.
                stats = stats_by_batch.get(batch) or compute_ping_stats(
                    arrivals, self.vehicles
                )
                self.merge(batch, arrivals, stats)
                return batch, stats

            partition_paths = sorted(
                folders.glob(self.spark, f"{staging_path}/batch=*")
            )
            # Record each batch in the ledger while the next one is being merged.
            map_concurrently(
                self.spark,
                self.account,
                map(merge_partition, partition_paths),
                threads=1,
            )

    def merge(
        self, batch: str, arrivals: DataFrame, stats: PingStats | None = None
    ) -> None:
        """Upsert pings, replacing a stored row when the new one sorts first by `DEDUP_ORDER`."""
        merged_batches = self.table.batches()
        if batch in merged_batches:
            return
        with temporary_scratch(self.spark):
            stats = stats or compute_ping_stats(arrivals, self.vehicles)
            valid_count = stats.received - stats.invalid
            clean_df = _with_date_id(
                clean_with_prefilter(arrivals, self.vehicles, stats)
            )
            index_entries = (
                self.index.entries_of(clean_df, at_most=valid_count)
                if merged_batches
                else None
            )
            # Write the index first so it covers every stored ping even after a failure.
            self.index.add(clean_df, at_most=valid_count)
            if merged_batches and (date_ids := collect_date_ids(index_entries)):
                self.table.merge(
                    batch,
                    materialize(
                        split_by_id_index(clean_df, index_entries), "repeated-pings"
                    ),
                    sort_key(*DEDUP_ORDER),
                    least_wins=True,
                    partitions=date_ids,
                    sieve=lambda stored_df: split_by_id_index(stored_df, index_entries),
                    newcomers=split_by_id_index(clean_df, index_entries, passing=False),
                )
            else:
                self.table.append(batch, clean_df)

    def account(self, batch: str, stats: PingStats) -> None:
        """Record a merged batch's row counts in the ledger."""
        replaced_count = count_if(IS_TOMBSTONE)
        ledger_entry = self.table.changes(batch).agg(
            lit(batch).alias("batch"),
            lit(stats.received).alias("received_rows"),
            lit(stats.invalid).alias("invalid_rows"),
            (count_if(~col(IS_TOMBSTONE)) - replaced_count).alias("inserted_rows"),
            replaced_count.alias("replaced_rows"),
        )
        self.ledger.append(batch, ledger_entry)

    def pings(self) -> DataFrame:
        """Return all clean pings."""
        return self.table.read().drop("date_id")

    def pings_on(self, vehicle_days: DataFrame) -> DataFrame:
        """Return the clean pings for ``vehicle_days``, reading only their date partitions."""
        pruned_df = self.table.read(collect_date_ids(vehicle_days))
        return lookup(pruned_df, vehicle_days, VEHICLE_DAY_KEYS, "left_semi").drop(
            "date_id"
        )

    def pings_covering(self, vehicle_days: DataFrame) -> DataFrame:
        """Like `pings_on`, but use a Bloom filter to avoid a shuffle.

        False positives may add a few other vehicle-days, each with all of its pings.
        """
        vehicle_day_hash = xxhash64(*VEHICLE_DAY_KEYS)
        return apply_bloom_filter(
            self.table.read(collect_date_ids(vehicle_days)),
            vehicle_day_hash,
            vehicle_days.select(vehicle_day_hash),
        ).drop("date_id")

    def batches_missing_from(self, downstream_table: KeyedTable) -> list[str]:
        """Return the merged batches not yet applied to ``downstream_table``, oldest first."""
        applied_batches = set(downstream_table.batches())
        return [batch for batch in self.table.batches() if batch not in applied_batches]

    def touched_days(self, batch: str) -> DataFrame:
        """Return the vehicle-days in which ``batch`` added or removed a ping."""
        return self.table.changes(batch).select(*VEHICLE_DAY_KEYS).distinct()

    def report(self) -> DataFrame:
        """Return the ledger with ignored row counts and the running table size by batch name."""
        ignored_count = expr(
            "received_rows - invalid_rows - inserted_rows - replaced_rows"
        )
        entries = self.ledger.read().withColumn("ignored_rows", ignored_count)
        return Ordering((), ("batch",)).running(
            entries, table_rows=running_sum("inserted_rows")
        )


def _with_date_id(pings: DataFrame) -> DataFrame:
    return pings.withColumn("date_id", date_key("event_timestamp"))
