"""Materialization of intermediate tables to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from odograph.session import is_local_mode
from odograph.sources import folders

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="odograph-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/odograph/{label}-{uuid.uuid4().hex}"
    _temporary_paths.get([]).append(path)
    return path


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Readers also get column pruning, predicate
    pushdown and accurate size statistics for choosing between broadcast and shuffle joins. The
    table is read with ``spark`` if given, otherwise with the session of ``rows``. It is deleted
    when the enclosing `temporary_scratch` block exits, or on application exit if there is none.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    if _temporary_paths.get(None) is None:
        fs, hadoop_path = folders.resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete only those on exit.

    DataFrames built in the block may read from them, so write or collect results before exiting.
    """
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = folders.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with temporary_scratch(spark):
        return outer_context.run(materialize, build_fn(), label)
