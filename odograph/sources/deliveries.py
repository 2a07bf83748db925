"""Read and ingest Parquet files from external writers, whose column types may vary."""

import re
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, DecimalType, FloatType, StructField, StructType

from odograph.primitives.joins import union_by_name
from odograph.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    TELEMETRY,
    TEXT,
    TIME,
    build_schema,
)
from odograph.sources import folders
from odograph.sources.keyed_table import KeyedTable
from odograph.sources.tables import read_parquet, replace_table

_FOOTER_READERS = 32
_COLUMN_PATTERN = re.compile(
    r"^  (?:optional|required) (\w+)\S* (.+?)(?: \((.+)\))?(?: = \d+)?;$", re.M
)
# Spark type for each Parquet physical type, unless a logical type annotation overrides it.
_PHYSICAL_TYPES = {
    "boolean": BOOLEAN,
    "int32": BIGINT,
    "int64": BIGINT,
    "int96": TIME,
    "float": FloatType(),
    "double": DOUBLE,
}


class MissingColumnsError(ValueError):
    """An input file is missing ``columns``. Reading them as nulls would invalidate every row."""

    def __init__(self, path: str, columns: list[str]) -> None:
        super().__init__(f"{path} lacks the columns {', '.join(columns)}")
        self.columns = columns


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory, matching columns by name and casting them to ``schema``.

    Every file's footer is validated eagerly, so a missing column raises `MissingColumnsError`
    before anything is written. Any ``optional_columns`` absent from all files are omitted.
    Timestamps are truncated to microseconds, with no time zone conversion.
    """
    declared_df = read_parquet(spark, path, schema)
    files_by_schema = _group_files_by_schema(
        spark, sorted(map(unquote, declared_df.inputFiles()))
    )

    def read_file_group(parquet_schema: str, files: list[str]) -> DataFrame:
        column_types = {
            name.lower(): (physical, logical)
            for physical, name, logical in _COLUMN_PATTERN.findall(parquet_schema)
        }
        column_types = (
            dict.fromkeys(re.findall(r"/(\w+)=", files[0]), ("binary", ""))
            | column_types
        )
        if missing := [
            name
            for name in schema.names
            if name not in (*column_types, *optional_columns)
        ]:
            raise MissingColumnsError(files[0], missing)
        fields = [field for field in schema if field.name in column_types]
        read_schema = build_schema(
            **{
                field.name: _parquet_to_spark_type(*column_types[field.name])
                for field in fields
            }
        )
        reader = spark.read.format("parquet").schema(read_schema)
        df = (
            reader.load(path)
            if len(files_by_schema) == 1
            else reader.load(files, basePath=path)
        )
        if read_schema == schema:
            return df.select(*schema.names)
        return df.select(
            *(_cast_field(field, column_types[field.name][1]) for field in fields)
        )

    return (
        union_by_name(map(read_file_group, files_by_schema, files_by_schema.values()))
        if files_by_schema
        else declared_df
    )


def ingest_deliveries(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Append new deliveries in ``landing_dir`` to ``output/raw_pings`` and return all stored pings.

    A delivery is a file or directory whose name starts with its ``delivery_date`` (yyyy-mm-dd).
    Deliveries with missing columns are rejected in full and listed in
    ``output/refused_deliveries``.
    """
    schema = build_schema(TELEMETRY, delivery_date=DATE)
    rejected = []
    table = KeyedTable(
        spark, f"{output}/raw_pings", schema, ["event_id"], by="delivery_date"
    )
    ingested_batches = set(table.batches())
    for path in sorted(folders.glob(spark, f"{landing_dir}/????-??-??*")):
        name = path.rpartition("/")[2]
        if name in ingested_batches:
            continue
        try:
            pings = read_delivery(spark, path, TELEMETRY)
        except MissingColumnsError as exc:
            rejected.append((name, exc.columns))
        else:
            delivery_date = lit(date.fromisoformat(name[:10]).isoformat())
            table.append(name, pings.withColumn("delivery_date", delivery_date))
    rejected_df = spark.createDataFrame(
        rejected, "delivery string, missing_columns array<string>"
    )
    replace_table(rejected_df.coalesce(1), f"{output}/refused_deliveries")
    return table.read()


def _group_files_by_schema(
    spark: SparkSession, files: list[str]
) -> dict[str, list[str]]:
    """Group files by footer schema, read directly as Spark cannot infer nanosecond timestamps."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    metadata_converter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")

    def read_footer_schema(file: str) -> str:
        footer = reader.readFooter(
            hadoop_conf, path_cls(file), metadata_converter.SKIP_ROW_GROUPS
        )
        return footer.getFileMetaData().getSchema().toString()

    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_FOOTER_READERS) as pool:
        for file, parquet_schema in zip(files, pool.map(read_footer_schema, files)):
            files_by_schema[parquet_schema].append(file)
    return files_by_schema


def _parquet_to_spark_type(physical_type: str, logical_type: str) -> DataType:
    if logical_type.startswith("DECIMAL"):
        return DecimalType(*map(int, re.findall(r"\d+", logical_type)))
    if logical_type.startswith(("TIMESTAMP(MILLIS", "TIMESTAMP(MICROS")):
        return TIME
    return DATE if logical_type == "DATE" else _PHYSICAL_TYPES.get(physical_type, TEXT)


def _cast_field(field: StructField, logical_type: str) -> Column:
    value = lit(None) if logical_type == "UNKNOWN" else col(field.name)
    if logical_type.startswith("TIMESTAMP(NANOS"):
        micros = f"({field.name} - pmod({field.name}, 1000)) DIV 1000"
        value = expr(
            f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * ({micros})"
        )
    return value.cast(field.dataType).alias(field.name)
