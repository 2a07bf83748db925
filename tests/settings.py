"""Helpers for temporarily overriding Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from odograph.primitives.ordering import MIN_SLICE_ROWS_SETTING

# Force small inputs through the large-data code paths: many slices, tasks and Arrow batches.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
    "spark.sql.shuffle.partitions": 3,
}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Apply ``settings`` to the Spark session and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
