"""Tests that results are unchanged when shuffle output is lost mid-job and recomputed."""

import pytest
from pyspark.sql import DataFrame

from odograph.plans.catalog import all_jobs
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    [
        "fact_anomaly_events",
        "telemetry_quarantine",
        "smooth_tracks",
        "driver_vehicle_pools",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, messy_dir, as_if_large, monkeypatch, name
):
    job = all_jobs()[name]
    expected = collect_sorted_rows(job(spark, messy_dir))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_context = spark._jsc.sc()
    tracker = spark_env.mapOutputTracker()
    lost_shuffle_ids = []

    def simulate_executor_loss(df: DataFrame) -> DataFrame:
        """Run all shuffles upstream of ``df``, then unregister the executor's map outputs."""
        first_shuffle_id = spark_context.newShuffleId()
        shuffled_rdd = df._jdf.rdd()
        lost_shuffle_ids.extend(
            filter(
                tracker.getNumAvailableOutputs,
                range(first_shuffle_id, spark_context.newShuffleId()),
            )
        )
        tracker.removeOutputsOnExecutor(spark_env.executorId())
        assert not any(map(tracker.getNumAvailableOutputs, lost_shuffle_ids))
        retained_rdds.append(shuffled_rdd)
        return DataFrame(
            spark._jsparkSession.createDataFrame(shuffled_rdd, df._jdf.schema()), spark
        )

    def write_after_executor_loss(df: DataFrame):
        recomputed_shuffle_ids.extend(
            filter(tracker.getNumAvailableOutputs, lost_shuffle_ids)
        )
        return original_write(simulate_executor_loss(df))

    dataframe_cls = type(spark.range(0))
    retained_rdds = []
    recomputed_shuffle_ids = []
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(dataframe_cls, "write", property(write_after_executor_loss))
    result_df = job(spark, messy_dir)
    recomputed_shuffle_ids.extend(
        filter(tracker.getNumAvailableOutputs, lost_shuffle_ids)
    )
    assert_same_rows(simulate_executor_loss(result_df), expected)
    assert recomputed_shuffle_ids or any(
        map(tracker.getNumAvailableOutputs, lost_shuffle_ids)
    )
