"""Connected components and shortest paths, each in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from odograph.primitives.joins import lookup
from odograph.scratch import materialize
from odograph.session import shuffle_partitions

_EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum node (``root``).

    Implements the alternating star algorithm (Kiveris et al., 2014). In each iteration, every
    task contracts its edges into stars, then each edge is repointed from its root to that root's
    own minimum root. Edges are partitioned by leaf node, so a giant component causes no skew.
    """
    current_edges = edges.toDF("node", "root")
    while True:
        stars = materialize(
            _contract_partitions(
                _contract_partitions(current_edges).repartition("node")
            ),
            "stars",
        )
        parents = stars.groupBy("node").agg(
            F.min("root").alias("_parent"), F.max("root").alias("_rival")
        )
        root_parents = parents.select(col("node").alias("root"), "_parent")
        with_parents = lookup(stars, root_parents, ["root"])
        multi_root_nodes = parents.filter(col("_parent") != col("_rival")).select(
            "node"
        )
        stale_root_nodes = with_parents.filter(col("_parent") != col("root")).select(
            "node"
        )
        if multi_root_nodes.union(stale_root_nodes).isEmpty():
            return stars.distinct()
        current_edges = with_parents.select("node", col("_parent").alias("root"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, sorting first so retries are deterministic."""
    return edges.sortWithinPartitions("node", "root").mapInArrow(
        _contract_batches, edges.schema
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges in bounded chunks, yielding one edge per node in each chunk."""
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_CHUNK:
            yield _compute_local_components(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _compute_local_components(pa.Table.from_batches(chunk))


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    nodes = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return pa.RecordBatch.from_arrays([nodes, nodes.take(root)], ["node", "root"])


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum ``cost`` and fewest ``hops`` at that cost.

    ``edges`` must have one row per ``source`` and ``target``, with a positive ``cost``. Once paths
    of up to n hops are known, any longer shortest path of up to 2n hops starts with one of exactly
    n hops. Each iteration therefore extends only those paths and doubles the hop limit.
    """
    paths = materialize(
        edges.select("source", "target", "cost", lit(1).alias("hops")), "paths"
    )
    num_partitions = shuffle_partitions(edges.sparkSession)
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        suffixes = paths.toDF("target", "_end", "_cost", "_hops")
        # The join fans out, so use all shuffle partitions even when its input is small.
        extended = (
            lookup(
                frontier.repartition(num_partitions, "source"),
                suffixes,
                ["target"],
                "inner",
            )
            .filter(col("source") != col("_end"))
            .groupBy("source", "_end", "_hops")
            .agg(F.min(col("cost") + col("_cost")).alias("cost"))
            .select("source", "_end", "cost", col("_hops") + max_hops)
        )
        best_path = F.min(struct("cost", "hops")).alias("_best")
        updated_paths = paths.union(extended).groupBy("source", "target").agg(best_path)
        paths = materialize(
            updated_paths.select("source", "target", "_best.*"), "paths"
        )
        max_hops *= 2
    return paths
