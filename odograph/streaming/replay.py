"""Replay historical pings through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame

from odograph.functions.times import to_whole_secs
from odograph.incremental.batching import batch_number
from odograph.scratch import scratch_path, temporary_scratch
from odograph.sources import folders
from odograph.streaming.job import StreamingJob, read_telemetry_stream


def replay(job: StreamingJob, telemetry_df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay ``telemetry_df`` through a new job in arrival order and return the job's result.

    Each batch is moved into the job's ``inbox`` directory. The job then resumes from its
    checkpoint, processes the available data and stops, just like a scheduled run on live data.
    """
    spark, inbox = job.spark, f"{job.folder}/inbox"
    folders.make_dirs(spark, inbox)
    batch_id_col = batch_number(telemetry_df, to_whole_secs("received_at"), batches)
    with temporary_scratch(spark):
        staging_dir = scratch_path(spark, "backlog")
        batched_df = telemetry_df.withColumn("delivery", batch_id_col)
        batched_df.write.parquet(
            staging_dir, partitionBy="delivery", compression="zstd"
        )
        for batch_id in range(batches):
            if folders.exists(spark, f"{staging_dir}/delivery={batch_id}"):
                folders.move(
                    spark,
                    f"{staging_dir}/delivery={batch_id}",
                    f"{inbox}/replay-{batch_id}",
                )
                job.start(read_telemetry_stream(spark, inbox)).awaitTermination()
    return job.read()
