"""Tests for the primitives against brute-force results, covering skewed keys and edge cases."""

import itertools
import math
import random
import statistics
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lag, lead, lit

from odograph.primitives import ordering
from odograph.primitives.graphs import connected_components, shortest_paths
from odograph.primitives.intervals import (
    as_of_join,
    coverage_timeline,
    explode_time_blocks,
    join_candidate_periods,
)
from odograph.primitives.ordering import (
    SLICE,
    Ordering,
    running_max,
    running_min,
    running_sum,
)
from odograph.primitives.quantiles import medians, rank_descending
from odograph.primitives.ranking import all_but_first_per_key, first_per_key
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import timestamp_at, create_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

TIME_ORDERING = Ordering(("key",), ("time", "id"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (one null) whose rows mostly share one time value."""
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"cold{i % 90}"]),
            "time": rng.choice([5, 5, 5, None, rng.randrange(10)]),
            "id": f"id{i}" if i else None,
            "value": rng.choice([None, rng.randrange(-i - 1, i + 1)]),
        }
        for i in range(600)
    ]
    return create_dataframe(spark, rows, "key string, time long, id string, value long")


def make_reference_window():
    return Window.partitionBy("key").orderBy(
        asc_nulls_last("time"), asc_nulls_last("id")
    )


def test_lag_and_lead_cross_slice_boundaries(skewed):
    slices = TIME_ORDERING.slices_of(skewed)
    result_df = slices.with_next(
        slices.with_previous(skewed, before="value"), after="value"
    )
    window = make_reference_window()
    expected_df = skewed.select(
        "id", lag("value").over(window), lead("value").over(window)
    )
    assert_same_rows(result_df.select("id", "before", "after"), expected_df)


def test_running_aggregates_cross_slice_boundaries(skewed):
    amount = coalesce("value", lit(0))
    result_df = TIME_ORDERING.running(
        skewed,
        sum=running_sum(amount),
        min=running_min("value"),
        max=running_max("value"),
    )
    aggregates = [F.sum(amount), F.min("value"), F.max("value")]
    assert_same_rows(
        result_df,
        skewed.select("*", *(agg.over(make_reference_window()) for agg in aggregates)),
    )


def test_slice_size_is_bounded_despite_key_and_time_skew(skewed):
    sliced_df = TIME_ORDERING.slices_of(skewed).with_previous(skewed, before="value")
    assert (
        max(Counter(collect_sorted_rows(sliced_df, "key", SLICE)).values()) <= 600 / 24
    )


def test_oversized_sample_is_downsampled(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_SAMPLES", 100)
    id_ordering = Ordering((), ("id",))
    assert 10 <= len(id_ordering.slices_of(skewed).cuts["_cuts"][0]) <= 20
    row_number = F.row_number().over(Window.orderBy(asc_nulls_last("id")))
    assert_same_rows(
        id_ordering.numbered(skewed, "place"), skewed.withColumn("place", row_number)
    )


@pytest.mark.parametrize("keys", [("key",), ()])
def test_query_planning_stays_fast_with_many_slice_boundaries(
    spark, configure, capsys, keys
):
    configure(
        {"spark.sql.shuffle.partitions": 2000, ordering.MIN_SLICE_ROWS_SETTING: 1}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000})
    df = spark.range(16_000).selectExpr("sign(id + 1) AS key", "id % 7 AS time", "id")
    slices = Ordering(keys, ("time", "id")).slices_of(df)
    assert len(slices.cuts["_cuts"][0]) == 15_999
    start_time = time.monotonic()
    slices.with_running(df, total=running_sum("id")).explain()
    assert time.monotonic() - start_time < 30 and len(capsys.readouterr().out) < 30_000


def test_duplicate_rows_get_consecutive_row_numbers(skewed):
    numbered_df = Ordering((), ("time",)).numbered(skewed.select("time"), "place")
    times = sorted(
        (row[0] for row in collect_sorted_rows(skewed, "time")),
        key=lambda t: (t is None, t),
    )
    assert_same_rows(numbered_df, zip(times, itertools.count(1)))


def test_union_of_first_and_remaining_rows_equals_input(skewed):
    df = skewed.select("key", "time").repartition(4, "time")
    splits = [
        selector(df, ["key"], ["time"])
        for selector in (first_per_key, all_but_first_per_key)
    ]
    assert_same_rows(splits[0].union(splits[1]), df)


def test_ties_share_a_rank_and_nan_ranks_first(spark):
    expected = [
        (math.nan, 1),
        (math.inf, 2),
        (7.0, 3),
        (7.0, 3),
        (0.0, 5),
        (-0.0, 5),
        (None, None),
    ]
    expected += [(-float(i), 6 + i) for i in range(1, 30)]
    df = create_dataframe(
        spark, [{"value": value} for value, _ in expected], "value double"
    )
    assert_same_rows(rank_descending(df, "value", "rank"), expected)


def test_medians_are_exact(skewed):
    non_null_df = skewed.filter("value IS NOT NULL")
    groups = itertools.groupby(
        collect_sorted_rows(non_null_df, "key", "value"), lambda row: row[0]
    )
    expected = [
        (key, float(statistics.median(row[1] for row in rows))) for key, rows in groups
    ]
    assert_same_rows(medians(non_null_df, ["key"], "value", "median"), expected)


@pytest.fixture
def periods(spark):
    """Return intervals, lookup times and the names of the intervals covering each key and time.

    Includes nested, adjacent and empty intervals, with lengths from under a second to decades.
    """
    rng = random.Random(2)
    intervals = []
    for i in range(150):
        start = rng.randrange(200)
        length = rng.choice([0, 0.5, 1, 7, 60, 150, 10**9])
        key = rng.choice("aab")
        intervals.append(
            {
                "key": key,
                "name": i,
                "start": timestamp_at(start),
                "end": timestamp_at(start + length),
            }
        )
    times = [
        {"key": key, "time": timestamp_at(step / 2)}
        for key in "abc"
        for step in range(-2, 720, 3)
    ]
    return (
        create_dataframe(
            spark,
            intervals,
            "key string, name long, start timestamp_ntz, end timestamp_ntz",
        ),
        create_dataframe(spark, times, "key string, time timestamp_ntz"),
        {
            (row["key"], row["time"]): [
                interval["name"]
                for interval in intervals
                if interval["key"] == row["key"]
                and interval["start"] <= row["time"] < interval["end"]
            ]
            for row in times
        },
    )


def test_candidate_join_returns_each_covering_period_once(periods):
    intervals_df, times_df, coverage = periods
    candidates_df = join_candidate_periods(
        times_df, explode_time_blocks(intervals_df, "start", "end"), ["key"], "time"
    )
    result_df = candidates_df.filter("start <= time AND time < end").select(
        "key", "time", "name"
    )
    assert_same_rows(
        result_df, [(*row, name) for row, names in coverage.items() for name in names]
    )


def test_coverage_timeline_returns_count_and_min_of_covering_periods(periods):
    intervals_df, times_df, coverage = periods
    timeline_df = coverage_timeline(intervals_df, ["key"], "start", "end", col("name"))
    result_df = as_of_join(times_df, timeline_df, ["key"], "time", "since").fillna(
        {"cover_count": 0}
    )
    expected = [
        (*row, len(names), min(names, default=None)) for row, names in coverage.items()
    ]
    assert_same_rows(result_df, expected)


def test_connected_components_handle_long_chains_stars_and_self_loops(spark):
    nodes = random.Random(3).sample(range(-5000, 5000), 1401)
    chain, star, (isolated,) = nodes[:1000], nodes[1000:1400], nodes[1400:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), leaf) for leaf in star),
        (isolated, isolated),
    ]
    edges_df = create_dataframe(
        spark, [{"a": a, "b": b} for a, b in sorted(edges)], "a long, b long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, [isolated])
        for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    rng = random.Random(4)
    costs = {(node, node + 1): 1 for node in range(24)}
    costs |= {tuple(rng.sample(range(28), 2)): rng.randint(1, 25) for _ in range(25)}
    shortest = {pair: (cost, 1) for pair, cost in costs.items()}
    for via, source, target in itertools.product(range(28), repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), (math.inf, 0))
            )
    rows = [{"source": a, "target": b, "cost": cost} for (a, b), cost in costs.items()]
    result_df = shortest_paths(
        create_dataframe(spark, rows, "source long, target long, cost long")
    )
    assert_same_rows(result_df, [(*pair, *path) for pair, path in shortest.items()])
