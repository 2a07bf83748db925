"""A versioned Parquet table that applies batches of upserts and deletes exactly once."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from odograph.primitives.joins import (
    fits_broadcast,
    lookup,
    apply_bloom_filter,
    union_by_name,
)
from odograph.schemas import INT, TEXT, build_schema
from odograph.sources import folders
from odograph.sources.tables import empty_table

IS_TOMBSTONE = "is_retraction"

_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_ENTRY_PATTERN = re.compile(r".*/version=(\d+)/batch_name=([^/]+)/([^/]+)/?([^/]*)")
_SNAPSHOT_PREFIX = "snapshot."

_RowFilter = Callable[[DataFrame], DataFrame]


class _Version(NamedTuple):
    """A table version. ``entries`` lists its directory as (name, partition subdirectory or "")."""

    number: int
    batch: str
    entries: set[tuple[str, str]]

    @property
    def partitions(self) -> set[str]:
        return {
            partition
            for name, partition in self.entries
            if name.startswith(IS_TOMBSTONE)
        }


class KeyedTable:
    """A merge-on-read table where each batch appends new rows and tombstones for replaced keys.

    Each batch is a single write that becomes visible only once Spark writes its success marker.
    Commits are therefore atomic and idempotent, and write cost scales with the size of the change
    rather than the table. Concurrent writers are not supported.

    Args:
        spark: The Spark session used for reads.
        path: The table's root directory.
        schema: The table's schema.
        keys: The key columns used to match rows for replacement. Matching is null-safe.
        compact_after: The maximum number of batches a read of one partition may have to merge.
            Beyond that, only that partition is compacted and its old files become
            `retired_folders`.
        by: A non-null, low-cardinality column, such as a date, that partitions both rows and
            tombstones. `upsert` and `replace` require it to be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 64,
        by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.by = by
        self._known: list[_Version] = []

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        names = [version.batch for version in self._versions()]
        return [name for name in names if not name.startswith(_SNAPSHOT_PREFIX)]

    def read(
        self, partitions: Iterable | None = None, as_of: str | None = None
    ) -> DataFrame:
        """Read all or selected partitions, at the latest version or just after batch ``as_of``.

        The result is a snapshot and is unaffected by later batches.
        """
        return self._combine(self._parts(partitions, as_of))

    def retired_folders(self) -> list[str]:
        """Return the directories superseded by compaction. They are never deleted automatically.

        They are safe to delete once no job reads them or needs their batch for `changes` or an
        ``as_of`` read.
        """
        live_versions = self._live()
        return [
            f"{self._folder(version.number, version.batch)}/{name}/{partition}".rstrip(
                "/"
            )
            for version in self._versions()
            for name, partition in sorted(version.entries)
            if name.startswith(IS_TOMBSTONE) and version not in live_versions[partition]
        ]

    def changes(self, batch: str) -> DataFrame:
        """Return a batch's inserted rows and tombstones, distinguished by `IS_TOMBSTONE`."""
        versions = [version for version in self._versions() if version.batch == batch]
        parts = [
            (version, partition)
            for version in versions
            for partition in version.partitions
        ]
        return union_by_name(
            self._scan(parts, is_tombstone).withColumn(IS_TOMBSTONE, lit(is_tombstone))
            for is_tombstone in (False, True)
        ).drop("version")

    def append(self, batch: str, df: DataFrame) -> None:
        """Append rows without replacing existing ones."""
        self._commit(batch, df.withColumn(IS_TOMBSTONE, lit(False)))

    def replace(self, batch: str, df: DataFrame, retracted: DataFrame) -> None:
        """Delete the existing rows whose keys appear in ``retracted``, and insert ``df``."""
        inserts = df.withColumn(IS_TOMBSTONE, lit(False))
        tombstones = retracted.select(*self.keys, lit(True).alias(IS_TOMBSTONE))
        self._commit(batch, union_by_name([inserts, tombstones]))

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        row = struct(*self.schema.names)
        self._exchange(batch, df.select(row.alias("_new"), row.alias("_old")))

    def merge(
        self,
        batch: str,
        candidates: DataFrame,
        rank: Column,
        least_wins: bool,
        partitions: Iterable | None = None,
        sieve: _RowFilter | None = None,
        newcomers: DataFrame | None = None,
    ) -> None:
        """Upsert the best-ranked candidate per key if it strictly outranks the existing rows.

        The result does not depend on how candidates are batched or ordered.
        If given, ``partitions`` must include every partition that contains a candidate key, and
        ``sieve``, which prefilters existing rows before any shuffle, must retain those keys.
        ``newcomers`` are inserted in the same commit; their keys must not appear in the table
        or in ``candidates``.
        """
        existing = self._combine(self._parts(partitions), sieve)
        row = struct(*self.schema.names).alias("_row")
        matched = lookup(
            existing, candidates.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        ranked = union_by_name(
            df.select(
                *self.keys, row, rank.alias("_rank"), lit(is_new).alias("_is_new")
            )
            for df, is_new in ((matched, False), (candidates, True))
        )
        is_new = col("_is_new")
        select_best, tiebreaker = (min_by, is_new) if least_wins else (max_by, ~is_new)
        row_pairs = ranked.groupBy(*self.keys).agg(
            select_best(when(is_new, col("_row")), struct("_rank", tiebreaker)).alias(
                "_new"
            ),
            F.max(when(~is_new, col("_row"))).alias("_old"),
        )
        self._exchange(batch, row_pairs.filter(col("_new").isNotNull()), newcomers)

    def restate(
        self,
        batch: str,
        df: DataFrame,
        scope: DataFrame,
        sieve: _RowFilter | None = None,
        newcomers: DataFrame | None = None,
    ) -> None:
        """Overwrite the existing rows that match ``scope`` with ``df``, writing only the diff.

        ``scope`` holds a subset of the table's columns, including ``by``. Keys must be unique.
        See `merge` for ``sieve`` and ``newcomers``.
        """
        row = struct(*self.schema.names)
        partitions = scope.agg(collect_set(self.by)).first()[0] if self.by else None
        existing = self._combine(self._parts(partitions), sieve)
        existing = lookup(existing, scope, scope.columns, "left_semi")
        old_and_new = [
            existing.select(*self.keys, row.alias("_old")),
            df.withColumn("_new", row),
        ]
        agg_exprs = [F.max(name).alias(name) for name in ("_old", "_new")]
        row_pairs = union_by_name(old_and_new).groupBy(*self.keys).agg(*agg_exprs)
        self._exchange(
            batch, row_pairs.filter(~col("_new").eqNullSafe(col("_old"))), newcomers
        )

    def _parts(
        self, partitions: Iterable | None, as_of: str | None = None
    ) -> list[tuple[_Version, str]]:
        live_versions = self._live(as_of)
        selected_partitions = (
            live_versions
            if partitions is None
            else {f"{self.by}={value}" for value in partitions}
        )
        return [
            (version, name)
            for name in selected_partitions
            for version in live_versions.get(name, [])
        ]

    def _combine(
        self, parts: list[tuple[_Version, str]], sieve: _RowFilter | None = None
    ) -> DataFrame:
        df = self._scan(parts, retractions=False)
        if sieve:
            df = sieve(df)
        if not self._paths(parts, retractions=True):
            return df.drop("version")
        tombstones = self._scan(parts, retractions=True).select(*self.keys, "version")
        unaffected_dfs = []
        if self.by and not sieve and not fits_broadcast(tombstones):
            # Split rows with a Bloom filter: a second scan is cheaper than shuffling them all.
            key_hash = xxhash64(*self.keys)
            unaffected_dfs = [
                apply_bloom_filter(
                    df, key_hash, tombstones.select(key_hash), passing=False
                )
            ]
            df = apply_bloom_filter(df, key_hash, tombstones.select(key_hash))
        tombstones = tombstones.toDF(*(f"_gone_{name}" for name in tombstones.columns))
        key_conditions = [col(key).eqNullSafe(col(f"_gone_{key}")) for key in self.keys]
        is_older = col("version") < col("_gone_version")
        live_df = df.join(tombstones, [*key_conditions, is_older], "left_anti")
        return union_by_name([*unaffected_dfs, live_df]).drop("version")

    def _exchange(
        self, batch: str, row_pairs: DataFrame, newcomers: DataFrame | None = None
    ) -> None:
        """Commit ``_new`` rows and ``newcomers`` as inserts, and full ``_old`` rows as tombstones."""
        exploded = row_pairs.select(
            posexplode(array("_new", "_old")).alias("_side", "_row")
        )
        changes = exploded.filter(col("_row").isNotNull())
        changes = changes.select("_row.*", (col("_side") == 1).alias(IS_TOMBSTONE))
        if newcomers is not None:
            changes = union_by_name(
                [changes, newcomers.withColumn(IS_TOMBSTONE, lit(False))]
            )
        self._commit(batch, changes)

    def _commit(self, batch: str, changes: DataFrame) -> None:
        if not _BATCH_NAME_PATTERN.fullmatch(batch) or batch.startswith(
            _SNAPSHOT_PREFIX
        ):
            raise ValueError(f"unusable batch name: {batch!r}")
        versions = self._versions()
        if any(version.batch == batch for version in versions):
            return
        version_number = versions[-1].number + 1 if versions else 1
        self._write(version_number, batch, changes)
        parts_to_compact = [
            (version, partition)
            for partition, live_versions in self._live().items()
            if len(live_versions) > self.compact_after
            and live_versions[-1].number == version_number
            for version in live_versions
        ]
        if parts_to_compact:
            snapshot = self._combine(parts_to_compact).withColumn(
                IS_TOMBSTONE, lit(False)
            )
            self._write(
                version_number + 1, f"{_SNAPSHOT_PREFIX}{version_number}", snapshot
            )

    def _write(self, version_number: int, batch: str, changes: DataFrame) -> None:
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        partition_cols = [IS_TOMBSTONE, self.by] if self.by else [IS_TOMBSTONE]
        writer = changes.select(*columns, IS_TOMBSTONE).write.partitionBy(
            *partition_cols
        )
        writer.option("partitionOverwriteMode", "static")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            self._folder(version_number, batch), mode="overwrite", compression="zstd"
        )

    def _folder(self, version_number: int, batch: str) -> str:
        return f"{self.path}/version={version_number}/batch_name={batch}"

    def _versions(self) -> list[_Version]:
        """Return committed versions. They are immutable and cached, so only new ones are listed."""
        versions = self._known or self._list_complete("*")
        while versions and (
            new_versions := self._list_complete(versions[-1].number + 1)
        ):
            versions = versions + new_versions
        self._known = versions
        return versions

    def _list_complete(self, version_pattern: int | str) -> list[_Version]:
        entries = defaultdict(set)
        batch_glob = f"{self.path}/version={version_pattern}/batch_name=*"
        data_glob = f"{IS_TOMBSTONE}=*/{self.by}=*" if self.by else f"{IS_TOMBSTONE}=*"
        # List success markers first, so any version seen as committed has all its directories.
        for pattern in ("_SUCCESS", data_glob):
            for path in folders.glob(self.spark, f"{batch_glob}/{pattern}"):
                version_number, batch, *entry = _ENTRY_PATTERN.fullmatch(path).groups()
                entries[int(version_number), batch].add(tuple(entry))
            if not entries:
                break
        versions = [_Version(*version, entries[version]) for version in sorted(entries)]
        return [version for version in versions if ("_SUCCESS", "") in version.entries]

    def _live(self, as_of: str | None = None) -> dict[str, list[_Version]]:
        """Return the live versions of each partition, starting from its latest snapshot."""
        live_versions: dict[str, list[_Version]] = {}
        versions = self._versions()
        if as_of is not None:
            versions = versions[
                : [version.batch for version in versions].index(as_of) + 1
            ]
        for version in versions:
            for partition in version.partitions:
                prior_versions = (
                    []
                    if version.batch.startswith(_SNAPSHOT_PREFIX)
                    else live_versions.get(partition, [])
                )
                live_versions[partition] = [*prior_versions, version]
        return live_versions

    def _paths(self, parts: list[tuple[_Version, str]], retractions: bool) -> list[str]:
        subdir = f"{IS_TOMBSTONE}={str(retractions).lower()}"
        return [
            f"{self._folder(version.number, version.batch)}/{subdir}/{partition}"
            for version, partition in parts
            if (subdir, partition) in version.entries
        ]

    def _scan(self, parts: list[tuple[_Version, str]], retractions: bool) -> DataFrame:
        """Scan data rows or tombstones. Separate scans let Spark estimate the tombstones' size."""
        paths = self._paths(parts, retractions)
        schema = build_schema(self.schema, version=INT)
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(build_schema(schema, batch_name=TEXT))
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )
