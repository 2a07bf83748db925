"""Tests for projection forest nearest-neighbour search against brute-force scoring."""

import math

import numpy as np
import pytest

from odograph.llm.nearest_neighbours import ForestSettings, find_nearest_neighbours
from odograph.llm.projection_forest import ProjectionForest
from tests.llm.corpora import add_extra_columns

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_on_uniform_directions_with_equal_and_unequal_norms(spark, spread):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points *= np.exp(spread * rng.standard_normal((3000, 1)))
    points = points.astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    settings = ForestSettings(shard_rows=1500, block_rows=80)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    rows = sorted(
        find_nearest_neighbours(vectors_df, queries_df, 20, settings).collect()
    )

    scores = points @ points.T - np.diag(np.full(3000, np.inf))
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert [row.rank for row in rows] == list(range(1, 21)) * 150
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.93 * len(expected_pairs)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id]) for row in rows
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    rows = [
        (n, [1.0, 0.0] if n % 2 else [math.cos(n + 1), math.sin(n + 1)])
        for n in range(600)
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    settings = ForestSettings(trees=2, leaf_size=4, shard_rows=300)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), 4, settings
    )
    assert sorted(result_df.select("rank", "vec_id").collect()) == [
        (1, 1),
        (2, 5),
        (3, 7),
        (4, 9),
    ]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_embeddings, 10)), SCHEMA
    )
    vectors_df = add_extra_columns(vectors_df, "score", "shard", "rank")
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 3),
        (0, 2, 2, -1),
        (2, 1, 0, -1),
        (2, 2, 1, -3),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 20).isEmpty()
    single_vector_df = vectors_df.filter("vec_id = 0")
    assert find_nearest_neighbours(single_vector_df, single_vector_df, 20).isEmpty()


def test_probe_visits_query_cluster_first_and_eventually_all_points():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((100, 16)).repeat(10, axis=0)
    points = (centres + 0.05 * rng.standard_normal(centres.shape)).astype(np.float32)
    visited_masks = [
        visited[0].copy()
        for visited in ProjectionForest(points, 4, 16).probe(points[:1])
    ]
    assert visited_masks[0][:10].all() and visited_masks[0].sum() <= 64
    assert visited_masks[-1].all()
