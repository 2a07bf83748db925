"""Tests for publishing the full warehouse through the Python API and the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from odograph import cli
from odograph.scratch import materialize, get_checkpoint_dir, temporary_scratch
from odograph.sources.csv_files import read_csv
from odograph.sources.inputs import Inputs
from odograph.warehouse import (
    DIMENSIONS,
    FACTS,
    full_refresh,
)
from tests import fleets
from tests.comparing import collect_sorted_rows

DEFINITIONS = {name: name for name in DIMENSIONS + FACTS}


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    retained_dir = get_data_dir(materialize(spark.range(3), "kept"))
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        temp_dir = get_data_dir(materialize(spark.range(3), "passing"))
        raise ZeroDivisionError
    assert retained_dir.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert retained_dir.exists() and not temp_dir.exists()


@pytest.fixture
def tiny_dir(spark, tmp_path) -> str:
    pings = [fleets.ping(0), fleets.ping(60, speed_kmph=70.0)]
    return fleets.write_fleet(
        tmp_path / "in", telemetry_events=pings, vehicles=[fleets.vehicle()]
    )


@pytest.fixture
def strict_rules(tmp_path) -> str:
    (tmp_path / "rules.json").write_text(json.dumps({"speed_limits": {"LCV": 50}}))
    return str(tmp_path / "rules.json")


def test_refresh_command_applies_rules_to_all_sinks(
    spark, tiny_dir, strict_rules, tmp_path
):
    url = "jdbc:derby:memory:command;create=true"
    cli.main(
        ["refresh", tiny_dir, str(tmp_path), "--rules", strict_rules, "--jdbc-url", url]
    )
    csv_df = read_csv(spark, f"{tmp_path}/csv/fact_anomaly_events")
    for events_df in (csv_df, spark.read.jdbc(url, "fact_anomaly_events")):
        assert collect_sorted_rows(events_df, "anomaly_type", "severity") == [
            ("OVERSPEEDING", "HIGH")
        ]


def test_refresh_fails_before_writing_when_source_is_missing(spark, tiny_dir, tmp_path):
    Path(tiny_dir, "trips.parquet").unlink()
    with pytest.raises(AnalysisException, match="trips.parquet"):
        full_refresh(Inputs(spark, tiny_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_run_command_writes_job_result(spark, tiny_dir, tmp_path):
    cli.main(["run", tiny_dir, str(tmp_path), "dim_date", "--format", "csv"])
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/results/dim_date"), "date_id"
    ) == [(20250120,)]


def test_list_command_and_readme_describe_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    readme = Path(__file__).parent.with_name("README.md").read_text(encoding="utf-8")
    assert lines and all(
        "- `{}`: {}".format(*line.split(": ", 1)) in readme for line in lines
    )
