"""Lossless CSV I/O that preserves quotes, backslashes, line breaks, whitespace and microseconds."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from odograph.primitives.ordering import Ordering, running_sum
from odograph.schemas import TEXT, TIME, build_schema
from odograph.scratch import materialize
from odograph.sources import folders
from odograph.sources.deliveries import MissingColumnsError
from odograph.sources.tables import empty_table

# Files larger than this are split across multiple tasks.
SPLIT_BYTES = 64 << 20

# Per RFC 4180, embedded quotes are doubled and a backslash is a literal character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files with headers, overwriting the directory ``path``."""
    rows.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header.

    Columns are matched to ``schema`` by name and extra columns are dropped. Values are read as
    strings and then cast, so a phone number keeps its leading plus or zeros. Without a schema,
    Spark infers the types and reads each file in a single task.
    """
    if schema is None:
        reader = spark.read.options(**_CSV_OPTIONS, sep=delimiter, enforceSchema=False)
        return reader.csv(path, inferSchema=True, multiLine=True)
    raw_df = read_csv_text(spark, path, schema.names, delimiter)
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_csv_text(
    spark: SparkSession, path: str, names: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Read the named columns as raw strings, treating empty fields as null."""
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        return empty_table(spark, build_schema(**dict.fromkeys(names, TEXT)))
    # Set lineSep explicitly: CRLF auto-detection would also normalize line breaks inside values.
    options = {
        **_CSV_OPTIONS,
        "sep": delimiter,
        "lineSep": "\n",
        "enforceSchema": False,
    }
    raw_df = spark.read.options(**options).csv(path, multiLine=True)
    if folders.max_file_size(spark, path) > SPLIT_BYTES:
        raw_df = _parallelize_read(raw_df, path, options)
    if header.value.endswith("\r"):
        raw_df = _strip_carriage_returns(raw_df)
    if missing := [name for name in names if name not in raw_df.columns]:
        raise MissingColumnsError(path, missing)
    return raw_df.select(*names)


def try_cast_to_schema(text: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``text`` to the types in ``schema``. Unparseable values become null."""
    return text.select(*(col(field.name).try_cast(field.dataType) for field in schema))


def date_outcomes(text: DataFrame, schema: StructType) -> DataFrame:
    """Return the parse status (OK, EMPTY or BAD_VALUE) and value of every date and timestamp."""

    def build_parse_result(field: StructField) -> Column:
        raw = col(field.name)
        parsed = raw.try_cast(field.dataType)
        outcome = when(raw.isNull(), "EMPTY").when(parsed.isNull(), "BAD_VALUE")
        return struct(
            lit(field.name).alias("column_name"),
            col(schema.names[0]).alias("record_id"),
            outcome.otherwise("OK").alias("outcome"),
            parsed.cast(TIME).alias("parsed_value"),
            when(parsed.isNull(), raw).alias("bad_text"),
        )

    date_fields = [field for field in schema if field.dataType != TEXT]
    return text.select(inline(array(*map(build_parse_result, date_fields))))


def _parallelize_read(whole: DataFrame, path: str, options: dict) -> DataFrame:
    """Read the same records as ``whole``, using multiple tasks per file instead of one.

    A line with an odd number of quotes opens or closes a multiline value. If there are no such
    lines, Spark can split the file natively; otherwise a running quote count finds the record
    boundaries. A stray quote would corrupt that count, so that case falls back to ``whole``.
    """
    spark = whole.sparkSession
    quote_parity = regexp_count("value", lit('"')) % 2
    lines = spark.read.text(path, lineSep="\n")
    if lines.filter(quote_parity == 1).isEmpty():
        return spark.read.options(**options).csv(path, multiLine=False)
    position_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = materialize(
        lines.select("value", *position_cols).toDF("value", "file", "split", "no"),
        "lines",
    )
    slices = Ordering(("file",), ("split", "no")).slices_of(lines)
    quote_counts = slices.with_running(lines, quotes=running_sum(quote_parity))
    is_record_start = (col("quotes") - quote_parity) % 2 == 0
    quoted_text = '(?:[^"]++|"")*+'
    sep = re.escape(options["sep"])
    opens_multiline = col("value").rlike(
        rf'\A(?:(?:"{quoted_text}"|[^"{sep}]*+){sep})*+"{quoted_text}\z'
    )
    if not quote_counts.filter(
        is_record_start & (quote_parity == 1) & ~opens_multiline
    ).isEmpty():
        return whole
    numbered_lines = slices.with_running(
        quote_counts, record=running_sum(is_record_start.cast("int"))
    )
    sorted_lines = sort_array(collect_list(struct("split", "no", "value")))
    parser_options = {
        name: str(value) for name, value in options.items() if name != "lineSep"
    }
    return (
        numbered_lines.groupBy("file", "record")
        .agg(array_join(sorted_lines["value"], "\n").alias("text"))
        .filter("record > 1 AND text != ''")
        .select(inline(array(from_csv("text", whole.schema.toDDL(), parser_options))))
    )


def _strip_carriage_returns(text: DataFrame) -> DataFrame:
    """Remove CRLF artifacts: blank lines and the trailing CR in the last column."""
    text = text.toDF(*(name.removesuffix("\r") for name in text.columns))
    first_col = col(f"`{text.columns[0]}`")
    last_col = col(f"`{text.columns[-1]}`")
    trimmed = nullif(regexp_replace(last_col, r"\r\z", ""), lit(""))
    return text.filter(~first_col.eqNullSafe("\r")).withColumn(
        text.columns[-1], trimmed
    )
