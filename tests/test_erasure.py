"""Tests for erasing inactive drivers. All driver data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from odograph import schemas
from odograph.incremental.erasure import PINGS, REGISTER, erase_inactive_drivers
from odograph.sources import folders
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import timestamp_at, create_dataframe, ping, vehicle, write_fleet

CUTOFF = timestamp_at(600)
INPUT_PINGS = [
    ping(0, driver_id="GONE", speed_kmph=99.0),
    ping(599.999999, driver_id="GONE"),
    ping(60, driver_id="d1"),
    ping(120, driver_id=None),
    ping(600, driver_id="D1", trip_id="T2"),
    ping(180, driver_id="LATE", received_at=timestamp_at(900), latitude=None),
]
INPUT_DRIVERS = [
    {"driver_id": key, "driver_name": f"name of {key}"}
    for key in ("GONE", "GONE", "D1")
]
EXPECTED_ERASURE_REPORT = [(REGISTER, 3, 2, 1, 1, 1), (PINGS, 6, 3, 6, 2, 2)]


@pytest.fixture
def tables(spark):
    return {
        PINGS: create_dataframe(spark, INPUT_PINGS, schemas.TELEMETRY),
        REGISTER: create_dataframe(spark, INPUT_DRIVERS, schemas.DRIVERS),
    }


def test_erasure_affects_only_inactive_drivers_and_is_idempotent(
    spark, tables, tmp_path
):
    erase_inactive_drivers(tables, f"{tmp_path}/once", CUTOFF)
    erased_tables = {
        name: spark.read.parquet(f"{tmp_path}/once/{name}") for name in tables
    }
    assert_same_rows(
        erased_tables[PINGS], tables[PINGS].replace(["GONE", "d1"], None, "driver_id")
    )
    assert_same_rows(
        erased_tables[REGISTER], tables[REGISTER].filter("driver_id = 'D1'")
    )
    rerun_report_df = erase_inactive_drivers(erased_tables, f"{tmp_path}/twice", CUTOFF)
    assert collect_sorted_rows(rerun_report_df, "erased_rows") == [(0,), (0,)]


def test_retry_completes_erasure_after_partial_failure(tables, tmp_path, monkeypatch):
    original_move = folders.move

    def move_or_fail(spark, source: str, target: str) -> None:
        if target.endswith(REGISTER):
            raise RuntimeError("stopped on purpose")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(folders, "move", move_or_fail)
        erase_inactive_drivers(tables, str(tmp_path), CUTOFF)
    assert (tmp_path / PINGS).exists() and not (tmp_path / REGISTER).exists()
    assert_same_rows(
        erase_inactive_drivers(tables, str(tmp_path), CUTOFF), EXPECTED_ERASURE_REPORT
    )


def test_rejects_output_directory_containing_inactive_drivers(spark, tables, tmp_path):
    tables[REGISTER].write.parquet(f"{tmp_path}/{REGISTER}")
    with pytest.raises(FileExistsError, match="names lapsed drivers"):
        erase_inactive_drivers(tables, str(tmp_path), CUTOFF)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{REGISTER}"), tables[REGISTER])
