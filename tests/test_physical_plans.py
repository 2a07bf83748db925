"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from odograph.plans import (
    behaviour,
    journeys,
    learning,
    maps,
    monitoring,
    stages,
    star_schema,
)
from odograph.primitives import ordering
from odograph.primitives.joins import lookup


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("Initial Plan")[0]

    return get_executed_plan


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(messy, plan_of):
    plan = plan_of(messy.pings)
    assert "GreaterThanOrEqual(speed_kmph,0.0)" in plan and "received_at" not in plan
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_daily_summary_deduplicates_once_and_stays_in_jvm(messy, as_if_large, plan_of):
    plan = plan_of(messy.daily_summary)
    assert plan.count("telemetry_events.parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_movement_metrics_scan_all_columns_once_when_sample_exceeds_limit(
    spark, messy, as_if_large, plan_of, monkeypatch
):
    dataframe_cls, sample_dfs = type(messy.pings), []
    original_to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(ordering, "_MAX_SAMPLES", 50)
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: sample_dfs.append(df) or original_to_arrow(df),
    )
    plans = [plan_of(messy.metrics), *map(plan_of, sample_dfs)]
    scans = re.findall(
        r"telemetry_events.parquet.*ReadSchema: struct<(.*)>", "".join(plans)
    )
    assert [scan.count(":") for scan in scans] == [12, 6]


@pytest.mark.parametrize(
    "job",
    [
        behaviour.harsh_speed_changes,
        behaviour.overspeed_episodes,
        behaviour.vehicle_state_intervals,
        journeys.vehicle_journeys,
        learning.unusual_trip_scores,
        maps.repair_gps_spikes,
        maps.smooth_tracks,
        maps.vehicle_stops,
        monitoring.signal_gaps,
        stages.global_sequence,
    ],
)
def test_track_jobs_prune_columns_when_sampling_for_hot_keys(
    spark, messy_dir, plan_of, monkeypatch, job
):
    def abort_with_plan(sample_df: DataFrame) -> None:
        raise InterruptedError(plan_of(sample_df))

    monkeypatch.setattr(type(spark.range(0)), "toArrow", abort_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, messy_dir)
    scans = re.findall(
        r"telemetry_events.parquet.*ReadSchema: struct<(.*)>", str(exc_info.value)
    )
    assert [scan.count(":") for scan in scans] == [6]


def test_anomaly_ids_are_assigned_across_multiple_partitions(
    spark, messy_dir, as_if_large
):
    events_df = star_schema.fact_anomaly_events(spark, messy_dir)
    partition_counts_df = events_df.groupBy(spark_partition_id()).agg(
        count_if(col("anomaly_id") > 0)
    )
    assert (
        max(count for _, count in partition_counts_df.collect())
        < 0.6 * events_df.count()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_when_too_large_to_broadcast(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    join_key_expr = "if(id % 3 = 0, 0, id) AS key"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        join_key_expr, "sqrt(id) AS value"
    )
    lookup_df = spark.range(500).groupBy(expr(join_key_expr)).count()
    totals_df = lookup(skewed_df, lookup_df, ["key"], how).groupBy("key").sum()
    assert "skew=true" in plan_of(totals_df)
