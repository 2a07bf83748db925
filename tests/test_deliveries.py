"""Tests for ingesting files written by other tools. All malformed data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from odograph.sources import csv_files
from odograph.sources.deliveries import MissingColumnsError
from odograph.sources.inputs import Inputs
from odograph.warehouse import full_refresh
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import CSV_EDGE_CASE_TEXTS, timestamp_at, ping, vehicle, write_fleet

VEHICLES_CSV = """vehicle_id,vehicle_number,vehicle_type,customer_id,registration_date
V1,,LCV,,N/A
V2,,LCV,,2024-02-30
V3,,LCV,,
V4,,LCV,,2024-02-29
"""


@pytest.fixture
def folder(tmp_path) -> Path:
    pings = [ping(0), ping(60)]
    return Path(
        write_fleet(tmp_path / "my in", telemetry_events=pings, vehicles=[vehicle()])
    )


def read_pings_with_overrides(
    input_dir: Path, **overrides: pa.Array | None
) -> pa.Table:
    """Read pings, apply column overrides (None drops a column) and reverse the column order."""
    pings = pq.read_table(input_dir / "telemetry_events.parquet")
    columns = dict(zip(pings.column_names, pings.columns)) | overrides
    return pa.table(
        {name: columns[name] for name in reversed(columns) if columns[name] is not None}
    )


def test_reads_parquet_files_with_different_column_types(spark, folder, tmp_path):
    pings_dir = tmp_path / "telemetry_events.parquet"
    pings_dir.mkdir()
    first_table = read_pings_with_overrides(
        folder,
        event_timestamp=pa.array([1999, -1], pa.timestamp("ns")),
        heading=pa.array([90, None], pa.int64()),
        battery_level=pa.array([7, 8], pa.int16()),
        driver_id=pa.nulls(2),
        extra=pa.array([[1], []]),
    )
    second_table = read_pings_with_overrides(
        folder,
        event_timestamp=pa.array([1, 2], pa.timestamp("ms", "UTC")),
        heading=pa.array([0.5, 1.5], pa.float32()),
        battery_level=pa.array([Decimal("9.5"), None]),
    )
    pq.write_table(first_table, pings_dir / "a.parquet")
    pq.write_table(second_table, pings_dir / "b.parquet")
    telemetry_df = Inputs(spark, str(tmp_path)).telemetry
    assert telemetry_df.schema == Inputs(spark, str(folder)).telemetry.schema
    expected = [
        (datetime(1970, 1, 1, microsecond=1), 90.0, 7.0, None),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), None, 8.0, None),
        (datetime(1970, 1, 1, microsecond=1000), 0.5, 9.5, "D1"),
        (datetime(1970, 1, 1, microsecond=2000), 1.5, None, "D1"),
    ]
    columns = "event_timestamp", "heading", "battery_level", "driver_id"
    assert_same_rows(telemetry_df.select(*columns), expected)


def test_full_refresh_fails_on_missing_column_before_writing(spark, folder, tmp_path):
    pq.write_table(
        read_pings_with_overrides(folder, speed_kmph=None),
        folder / "telemetry_events.parquet",
    )
    with pytest.raises(MissingColumnsError, match="speed_kmph"):
        full_refresh(Inputs(spark, str(folder)), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_full_refresh_accepts_nanosecond_timestamps_and_reports_invalid_dates(
    spark, folder, tmp_path
):
    times = pa.array([timestamp_at(0), timestamp_at(60)], pa.timestamp("ns"))
    pings = read_pings_with_overrides(
        folder, event_timestamp=times, speed_kmph=pa.array([40, 99]), received_at=None
    )
    pq.write_table(pings, folder / "telemetry_events.parquet")
    (folder / "vehicles.csv").write_text(VEHICLES_CSV)
    tables = full_refresh(Inputs(spark, str(folder)), str(tmp_path))
    assert collect_sorted_rows(
        tables["fact_anomaly_events"], "vehicle_id", "start_time"
    ) == [("V1", timestamp_at(60))]
    dates = [
        day
        for _, day in collect_sorted_rows(
            tables["dim_vehicle"], "vehicle_id", "registration_date"
        )
    ]
    assert dates == [None, None, None, date(2024, 2, 29)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/bad_values")
    ) == [
        ("vehicles.csv", "registration_date", "V1", "N/A"),
        ("vehicles.csv", "registration_date", "V2", "2024-02-30"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("kind", ["single lines", "line breaks", "stray quote"])
def test_large_csv_is_split_into_partitions_unless_quotes_are_unbalanced(
    spark, as_if_large, configure, monkeypatch, tmp_path, line_end, kind
):
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 500)
    configure({"spark.sql.files.maxPartitionBytes": 500})
    texts = [*CSV_EDGE_CASE_TEXTS[:-1], '\n\n""\n,"\n']
    texts = [text for text in texts if kind != "single lines" or "\n" not in text] * 4
    rows = [(text, str(index), text) for index, text in enumerate(texts)]
    csv_records = [
        '"{0}",{1},"{0}"'.format(text.replace('"', '""'), n) for text, n, _ in rows
    ]
    if kind == "stray quote":
        csv_records.insert(3, '5" pipe,x,y')
        rows.append(('5" pipe', "x", "y"))
    (tmp_path / "big.csv").write_bytes(
        line_end.join(["a b,n,z", *csv_records, "", ",end,"]).encode()
    )
    csv_df = csv_files.read_csv_text(spark, f"{tmp_path}/big.csv", ["a b", "n", "z"])
    actual_rows = collect_sorted_rows(csv_df.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:3] for row in actual_rows], [*rows, (None, "end", None)])
    assert (len({row[3] for row in actual_rows}) > 1) == (kind != "stray quote")
