"""Helpers for reading and overwriting Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the columns of ``schema`` by name, or infer the schema from the files if omitted."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_partitioned_table(
    rows: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by ``partition_col``, and read it back.

    Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    """
    writer = rows.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return read_parquet(rows.sparkSession, path, rows.schema)
