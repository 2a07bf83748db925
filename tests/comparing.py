"""Helpers for comparing results with expected rows and reference SQL queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "telemetry_events",
    "vehicles",
    "drivers",
    "fleet_customers",
    "trips",
    "vehicle_updates",
    "trip_files",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert the same rows in any order, including duplicates, with floating-point tolerance."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    differences = [pair for pair in zip(actual, expected) if not _rows_equal(*pair)]
    assert len(actual) == len(expected), (len(actual), len(expected), differences[:1])
    assert not differences, (len(differences), differences[:2])


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    assert_same_rows(df, expected_rows)


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so floating-point error cannot misalign the compared rows."""
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    integers = [value for value in row if isinstance(value, int)]
    doubles = [f"{value + 0.0:024.5f}" for value in row if isinstance(value, float)]
    return non_numeric, integers, doubles


def _rows_equal(left: tuple, right: tuple) -> bool:
    return (
        left == right
        or len(left) == len(right)
        and all(map(_values_equal, left, right))
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
