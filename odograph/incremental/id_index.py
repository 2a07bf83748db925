"""Index from event id to the dates it occurs on, used for partition pruning during merges."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from odograph.operators.cleaning import id_hash
from odograph.primitives.joins import apply_bloom_filter
from odograph.scratch import materialize
from odograph.sources import folders

# Bucket count for a new index, and therefore the task count of a lookup. Defaults to the cluster's
# core count, or enough for batches twice the size of the first, whichever is larger.
BUCKETS_SETTING = "spark.odograph.idBuckets"
# Upper bound on the average number of batch ids per task.
_IDS_PER_TASK = 1_000_000


class IdIndex:
    """Index in ``folder`` (12 bytes per ping), bucketed by id so lookups shuffle only the batch.

    The index must list every date that contains an id. False positives from replaced pings,
    replayed batches or hash collisions only cost an extra read, so the index is append-only.
    Batches that are already ``deduplicated`` have no hot keys and skip the distinct shuffle.

    A batch too large for one task per bucket uses more tasks, and the index is repartitioned to
    match. Sizing requires counting the pings, unless the caller passes an ``at_most`` upper bound.
    """

    def __init__(
        self, spark: SparkSession, folder: str, deduplicated: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.deduplicated = deduplicated

    def entries_of(self, pings: DataFrame, at_most: int | None = None) -> DataFrame:
        """Return the ``id_hash`` and ``date_id`` of each index entry matching ``pings``."""
        with self._sightings(pings, at_most) as entries:
            return materialize(entries, "seen-ids")

    def repeats_of(self, pings: DataFrame) -> DataFrame:
        """Like `entries_of` for already indexed pings, but only for ids with multiple entries."""
        with self._sightings(pings) as entries:
            counted_entries = entries.withColumn(
                "seen", count("*").over(Window.partitionBy("id_hash"))
            )
            return materialize(
                counted_entries.filter("seen > 1").drop("seen"), "repeated-ids"
            )

    def add(self, pings: DataFrame, at_most: int | None = None) -> None:
        """Append the hashed ``event_id`` and the ``date_id`` of ``pings`` to the index."""
        entries = self._hashed(pings, "date_id")
        required_tasks = _estimate_task_count(pings, at_most)
        with self._table(2 * required_tasks) as (table_name, num_buckets):
            # Use a multiple of the bucket count so each task still writes to a single bucket.
            num_partitions = num_buckets * math.ceil(required_tasks / num_buckets)
            entries.repartition(num_partitions, "id_hash").write.insertInto(table_name)

    def _hashed(self, pings: DataFrame, *extra_columns: str) -> DataFrame:
        hashed_df = pings.select(id_hash().alias("id_hash"), *extra_columns)
        return hashed_df if self.deduplicated else hashed_df.distinct()

    @contextmanager
    def _sightings(
        self, pings: DataFrame, at_most: int | None = None
    ) -> Iterator[DataFrame]:
        lookup_keys = self._hashed(pings)
        required_tasks = _estimate_task_count(pings, at_most)
        with self._table(2 * required_tasks) as (table_name, num_buckets):
            entries = self.spark.table(table_name)
            if required_tasks > num_buckets:
                entries = entries.repartition(required_tasks, "id_hash")
            lookup_keys = lookup_keys.repartition(
                max(required_tasks, num_buckets), "id_hash"
            ).hint("shuffle_hash")
            yield entries.join(lookup_keys, "id_hash", "left_semi")

    @contextmanager
    def _table(self, min_new_buckets: int) -> Iterator[tuple[str, int]]:
        """Temporarily register the index as a table, since bucketing requires catalog metadata."""
        num_cores = self.spark.sparkContext.defaultParallelism
        default_buckets = self.spark.conf.get(
            BUCKETS_SETTING, str(max(num_cores, min_new_buckets))
        )
        existing_paths = folders.glob(self.spark, f"{self.folder}/buckets-*")
        num_buckets = int(
            existing_paths[0].rpartition("-")[2] if existing_paths else default_buckets
        )
        table_name = f"odograph_ids_{uuid.uuid4().hex}"
        path = f"{self.folder}/buckets-{num_buckets}"
        folders.make_dirs(self.spark, path)
        location = (
            folders.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (id_hash BIGINT, date_id INT) USING parquet "
            f"CLUSTERED BY (id_hash) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name, num_buckets
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def split_by_id_index(
    pings: DataFrame, entries: DataFrame, passing: bool = True
) -> DataFrame:
    """Filter pings by whether their id may be in the index ``entries``; see `apply_bloom_filter`."""
    return apply_bloom_filter(pings, id_hash(), entries.select("id_hash"), passing)


def _estimate_task_count(pings: DataFrame, at_most: int | None) -> int:
    row_count = pings.count() if at_most is None else at_most
    return max(math.ceil(row_count / _IDS_PER_TASK), 1)
