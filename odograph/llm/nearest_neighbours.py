"""Approximate nearest neighbours by inner product, with random-projection forests.

Vectors are hash-partitioned by id into bounded shards and queries into bounded blocks, so dense
clusters cannot skew a task. Each task builds one shard's forest, searches it for one query block
and reranks the leaf candidates exactly. It first measures recall against brute force on a sample of
its queries, to choose a search depth that meets the target: shallow for clustered data, deeper for
uniform data.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
)

from odograph.llm.frames import deduplicate_by_key
from odograph.llm.projection_forest import ProjectionForest
from odograph.primitives.ranking import top_per_key
from odograph.session import shuffle_partitions

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the index.

    Attributes:
        trees: Number of trees in each shard's forest.
        leaf_size: Maximum number of distinct vectors in a leaf.
        recall: Target recall of the true neighbours within a shard.
        trial_queries: Number of queries per task also answered by brute force to measure recall.
        shard_rows: Approximate number of vectors per shard.
        block_rows: Approximate number of queries per task.
    """

    trees: int = 48
    leaf_size: int = 64
    recall: float = 0.96
    trial_queries: int = 64
    shard_rows: int = 16_384
    block_rows: int = 16_384


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find each query's approximate top ``count`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties go
    to the smaller id. Vectors that are null, zero or contain a null or non-finite component are
    dropped, and shorter ones are zero-padded. Ids are handled as in `deduplicate_by_key`.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    n_partitions = shuffle_partitions(vectors.sparkSession)

    def assign_tiles(
        df: DataFrame, hash_col: str, n_buckets: int, copy_col: str, n_copies: int
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(F.hash("vec_id"), lit(n_buckets)).alias(hash_col),
            explode(sequence(lit(0), lit(n_copies - 1))).alias(copy_col),
        ).repartition(n_partitions, "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        return _Shard(shard.sort_by("vec_id"), count, settings).search(
            block.sort_by("vec_id")
        )

    by_shard = assign_tiles(vectors, "shard", n_shards, "block", n_blocks).groupBy(
        "shard", "block"
    )
    by_block = assign_tiles(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "shard", "block"
    )
    tiles = by_shard.cogroup(by_block)
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    nearest = top_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return deduplicate_by_key(df, "vec_id", "embedding").filter(
        is_finite & exists("embedding", lambda x: x != 0)
    )


def _to_matrix(embeddings: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack embeddings as rows, truncated or zero-padded to ``dim`` (default: the longest)."""
    lists = pc.list_slice(embeddings, 0, dim).combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), dim or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _augment_to_equal_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives all vectors the same norm (Bachrach et al., 2014).

    For a query with 0 in that coordinate, maximum inner product then means minimum distance.
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = (scaled**2).sum(axis=1)
    augmented = np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    """Convert queries to unit vectors in the space of `_augment_to_equal_norm`."""
    max_abs = np.abs(queries).max(axis=1, keepdims=True)
    scaled = queries / np.where(max_abs > 0, max_abs, 1)
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32)


class _Shard:
    """Forest index for one shard. Duplicate vectors share one point and are retrieved together."""

    def __init__(self, table: pa.Table, count: int, settings: ForestSettings) -> None:
        self._count, self._settings = count, settings
        self._ids = table["vec_id"].to_numpy()
        self._vectors = _to_matrix(table["embedding"])
        points, inverse = np.unique(self._vectors, axis=0, return_inverse=True)
        self._point_of = inverse.ravel()
        self._forest = ProjectionForest(
            _augment_to_equal_norm(points), settings.trees, settings.leaf_size
        )

    def search(self, block: pa.Table) -> pa.Table:
        """Return each query's approximate nearest neighbours in this shard."""
        ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["embedding"], self._vectors.shape[1])
        sample = np.random.default_rng(0).permutation(len(ids))[
            : self._settings.trial_queries
        ]
        steps, results = self._steps_for_recall(ids[sample], queries[sample]), []
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            *_, visited = islice(
                self._forest.probe(_normalize_queries(queries[batch])), steps
            )
            results += map(self._rerank, ids[batch], queries[batch], visited)
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
        )

    def _steps_for_recall(self, ids: np.ndarray, queries: np.ndarray) -> int:
        scores = np.where(ids[:, None] == self._ids, -np.inf, queries @ self._vectors.T)
        ground_truth = self._point_of[np.argsort(-scores, axis=1)[:, : self._count]]
        for steps, visited in enumerate(
            self._forest.probe(_normalize_queries(queries)), 1
        ):
            if (
                np.take_along_axis(visited, ground_truth, axis=1).mean()
                >= self._settings.recall
            ):
                break
        return steps

    def _rerank(
        self, query_id: int, query: np.ndarray, visited: np.ndarray
    ) -> list[np.ndarray]:
        not_self = self._ids != query_id
        rows = np.flatnonzero(visited[self._point_of] & not_self)
        if len(rows) < self._count:
            rows = np.flatnonzero(not_self)
        scores = np.einsum("nd,d->n", self._vectors.take(rows, axis=0), query)
        if len(rows) > self._count:
            rows = rows[~(scores < np.partition(scores, -self._count)[-self._count])]
        # Sum left to right so scores are bit-for-bit reproducible across machines.
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[: self._count]
        return [np.full(len(top_k), query_id), self._ids[rows[top_k]], scores[top_k]]
