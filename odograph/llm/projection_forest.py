"""A forest of random-projection trees over one shard of vectors."""

from collections.abc import Iterator

import numpy as np


class ProjectionForest:
    """Balanced trees that recursively split points at the median of a random projection.

    Nodes use binary heap indexing: the root is 1, and node n has children 2n and 2n + 1. Each leaf
    contains at most ``leaf_size`` points, and every tree indexes all points.
    """

    def __init__(
        self, points: np.ndarray, trees: int, leaf_size: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self._trees, self._points = trees, len(points)
        self._depth = ((len(points) - 1) // leaf_size).bit_length()
        self._first_leaf = 1 << self._depth
        shape = (trees, self._first_leaf, points.shape[1])
        self._normals = rng.standard_normal(shape, np.float32)
        self._normals /= np.linalg.norm(self._normals, axis=2, keepdims=True)
        self._medians = np.zeros(shape[:2], np.float32)
        # Pad with duplicate points so that all nodes on a level have the same size.
        padded_size = -(-len(points) // self._first_leaf) * self._first_leaf
        orders = (
            np.resize(rng.permutation(len(points)), padded_size) for _ in range(trees)
        )
        self._leaves = np.stack(
            [self._grow(*tree_args, points) for tree_args in enumerate(orders)]
        )

    def _grow(self, tree: int, order: np.ndarray, points: np.ndarray) -> np.ndarray:
        for level in range(self._depth):
            nodes = slice(1 << level, 2 << level)
            order = order.reshape(1 << level, -1)
            projections = (points[order] @ self._normals[tree, nodes, :, None])[..., 0]
            half = order.shape[1] // 2
            split_order = np.argpartition(projections, [half - 1, half], axis=1)
            middle_values = np.take_along_axis(
                projections, split_order[:, half - 1 : half + 1], axis=1
            )
            self._medians[tree, nodes] = middle_values.mean(axis=1)
            order = np.take_along_axis(order, split_order, axis=1)
        return order.reshape(self._first_leaf, -1)

    def probe(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's mask of visited points after every step, until all are visited.

        Each query has one priority queue shared by all trees. A node's cost is the sum of squared
        distances to the hyperplanes separating it from the query. Each step pops as many
        lowest-cost nodes as there are trees and descends from each to a leaf, pushing the
        branches not taken onto the queue.
        """
        visited = np.zeros((len(queries), self._points), bool)
        rows = np.arange(len(queries))[:, None]
        trees = np.tile(np.arange(self._trees, dtype=np.int32), (len(queries), 1))
        nodes = np.ones_like(trees)
        costs = np.zeros(trees.shape, np.float32)
        for _ in range(self._first_leaf):
            popped = np.argpartition(costs, self._trees - 1, axis=1)[:, : self._trees]
            tree = trees[rows, popped]
            node = nodes[rows, popped]
            cost = costs[rows, popped]
            costs[rows, popped] = np.inf
            queue = [(trees, nodes, costs)]
            while (is_internal := node < self._first_leaf).any():
                node_idx = tree[is_internal], node[is_internal]
                margins = np.full(node.shape, np.inf, np.float32)
                projections = np.einsum(
                    "nd,nd->n",
                    self._normals[node_idx],
                    queries[is_internal.nonzero()[0]],
                )
                margins[is_internal] = projections - self._medians[node_idx]
                node = np.where(is_internal, 2 * node + (margins > 0), node)
                queue.append((tree, node ^ 1, cost + margins**2))
            trees, nodes, costs = (np.hstack(column) for column in zip(*queue))
            visited[
                rows, self._leaves[tree, node - self._first_leaf].reshape(len(rows), -1)
            ] = True
            yield visited
