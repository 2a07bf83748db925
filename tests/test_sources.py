"""Tests for reading, round-tripping and profiling data sources."""

import csv
import io
import math
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import to_date

from odograph import schemas
from odograph.plans.monitoring import source_column_profile
from odograph.sources import archive
from odograph.sources.csv_files import read_csv, write_csv
from odograph.sources.inputs import SOURCES, Inputs
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import CSV_EDGE_CASE_TEXTS, NOON, create_dataframe, read_rows

MIXED_TYPES_SCHEMA = (
    "text string, time timestamp_ntz, day date, amount double, count long"
)


@pytest.fixture
def awkward(spark):
    times = [
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        None,
    ]
    rows = [
        {
            "text": text,
            "time": times[n % 3],
            "day": date(2024, 2, 29),
            "amount": n / 7,
            "count": n,
        }
        for n, text in enumerate([*CSV_EDGE_CASE_TEXTS, "+999123", "00999", None])
    ]
    return create_dataframe(spark, [*rows, rows[0], {}], MIXED_TYPES_SCHEMA)


def test_csv_round_trip_preserves_values(spark, awkward, tmp_path):
    extreme_rows = [
        {"amount": value} for value in (math.nan, math.inf, -math.inf, 1e-300)
    ]
    df = awkward.union(create_dataframe(spark, extreme_rows, MIXED_TYPES_SCHEMA))
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_csv_output_is_compatible_with_stdlib_reader(awkward, tmp_path):
    write_csv(awkward, str(tmp_path))
    actual = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual += [(record["text"] or None,) for record in csv.DictReader(csv_file)]
    assert_same_rows(actual, awkward.select("text"))


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_input_csv_columns_are_resolved_by_name(spark, tmp_path, line_end, encoding):
    # The names, phone number and licence number are synthetic.
    lines = [
        "joining_date;extra;vehicle_id;license_number;phone;driver_name;driver_id",
        '2024-01-31;x;V1;007;+999123;"Ann;\r\nB\nC";D1',
        "",
        ';y;;;;;"D;2"',
        ";z;;;;Bo;",
    ]
    (tmp_path / "drivers.csv").write_bytes(
        (line_end.join(lines) + line_end).encode(encoding)
    )
    drivers_df = Inputs(
        spark, "unused", csv_folder=str(tmp_path), delimiter=";"
    ).drivers
    assert collect_sorted_rows(drivers_df) == [
        ("D1", "Ann;\r\nB\nC", "+999123", "007", "V1", date(2024, 1, 31)),
        ("D;2", None, None, None, None, None),
        (None, "Bo", None, None, None, None),
    ]


def test_missing_columns_raise_but_empty_file_is_accepted(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id,city\nC1,Arn\n")
    (tmp_path / "trips.csv").write_text("")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(ValueError, match="customer_name, industry"):
        inputs.customers.count()
    assert (inputs.trips.schema, inputs.trips.count()) == (schemas.TRIPS, 0)


def test_register_views_replaces_existing_views(spark, messy, empty_dir):
    messy.inputs.register_views()
    Inputs(spark, empty_dir).register_views()
    assert [spark.table(source.view).count() for source in SOURCES] == [0] * 5


def test_archive_is_lossless_and_reads_only_requested_partition(spark, messy, tmp_path):
    telemetry_df = messy.inputs.telemetry
    day = date(2024, 12, 28)
    archive.write_archive(telemetry_df, str(tmp_path))
    assert_same_rows(
        archive.write_archive(telemetry_df, str(tmp_path)).drop("event_date"),
        telemetry_df,
    )
    # Corrupt another date partition to verify that its files are never opened.
    for part_file in Path(tmp_path, "event_date=2024-12-29").glob("*.parquet"):
        part_file.write_text("not Parquet")
    for partition_date in (day, None):
        expected_df = telemetry_df.filter(
            to_date("event_timestamp").eqNullSafe(partition_date)
        )
        assert_same_rows(
            archive.read_archived_day(spark, str(tmp_path), partition_date), expected_df
        )


def trip_files(spark, csv_texts: list[str]):
    rows = [
        {"file_name": str(n), "delivered_at": NOON, "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    return create_dataframe(spark, rows, schemas.TRIP_FILES)


@pytest.mark.parametrize("fleet", ["messy_dir", "empty_dir"])
def test_column_profile_counts_are_exact(request, spark, fleet):
    input_dir = request.getfixturevalue(fleet)
    expected = []
    for source in SOURCES:
        rows = read_rows(input_dir, source.table)
        for field in source.schema:
            values = [row[field.name] for row in rows if row[field.name] is not None]
            distinct_values = {value if value == value else "NaN" for value in values}
            string_stats = [None] * 3
            if field.dataType == schemas.TEXT:
                padded_count = sum(value != value.strip(" ") for value in values)
                string_stats = [
                    values.count(""),
                    padded_count,
                    max(map(len, values), default=None),
                ]
            counts = len(rows), len(rows) - len(values), len(distinct_values)
            expected.append((source.table, field.name, *counts, *string_stats))
    assert_same_rows(source_column_profile(spark, input_dir), expected)
