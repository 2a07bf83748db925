"""Streaming tests across micro-batches, failures and restarts. Definition tests cover final results."""

import itertools

import pytest

from odograph import cli
from odograph.schemas import TELEMETRY
from odograph.streaming.alerts import GpsJumpAlerts, IdlingAlerts, OverspeedAlerts
from odograph.streaming.dashboards import FleetActivity, LatestPositions, QualityMonitor
from odograph.streaming.job import read_telemetry_stream
from odograph.streaming.tables import CleanTelemetryStream
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import timestamp_at, make_idle_pings, ping, write_rows

SECOND_BATCH_ID = "stream-0000000001"


@pytest.fixture
def feed(spark, warehouse_of, tmp_path):
    """Return a helper that writes pings, then runs a new job instance to completion in the same directory."""
    master_data = warehouse_of([]).inputs
    input_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    input_dir.mkdir()

    def run_job(job_class: type, *pings: dict):
        if pings:
            write_rows(
                input_dir / f"{next(file_counter)}.parquet", list(pings), TELEMETRY
            )
        job = job_class(str(tmp_path / "job"), master_data)
        job.start(read_telemetry_stream(spark, str(input_dir))).awaitTermination()
        return job

    return run_job


def test_late_ping_merges_two_idle_episodes(feed, stop_before):
    job = feed(IdlingAlerts, *make_idle_pings(0, 600), *make_idle_pings(1200, 1000))
    assert collect_sorted_rows(job.read(), "start_time", "duration_secs") == [
        (timestamp_at(1200), 1000)
    ]
    late_ping = ping(900, speed_kmph=0.0, received_at=timestamp_at(4500))
    too_late_ping = ping(-200, speed_kmph=0.0, received_at=timestamp_at(4500))
    with stop_before("tails", SECOND_BATCH_ID):
        feed(IdlingAlerts, late_ping, too_late_ping)
    feed(IdlingAlerts)
    job = feed(IdlingAlerts, ping(2400, speed_kmph=0.0, received_at=timestamp_at(6000)))
    assert collect_sorted_rows(job.read()) == [
        ("V1", timestamp_at(0), timestamp_at(2400), 2400, "MEDIUM")
    ]
    assert [
        count
        for _, count in collect_sorted_rows(job.intake.read(), "batch", "untimely_rows")
    ] == [0, 1, 0]


def test_late_ping_updates_gps_jump_and_finalized_alerts_are_preserved(
    feed, stop_before
):
    job = feed(GpsJumpAlerts, ping(0), ping(120, latitude=13.0))
    assert collect_sorted_rows(job.read(), "event_timestamp") == [(timestamp_at(120),)]
    with stop_before("tails", SECOND_BATCH_ID):
        feed(
            GpsJumpAlerts,
            ping(60, latitude=13.0, received_at=timestamp_at(900)),
            ping(180, latitude=14.0),
        )
    feed(GpsJumpAlerts, ping(0, received_at=timestamp_at(50_000)))
    job = feed(GpsJumpAlerts, ping(90_000, latitude=80.0))
    expected = [
        (timestamp_at(0), timestamp_at(60)),
        (timestamp_at(120), timestamp_at(180)),
        (timestamp_at(180), timestamp_at(90_000)),
    ]
    assert_same_rows(job.read().select("prev_ts", "event_timestamp"), expected)
    assert job.tails.read().count() == 2


def test_out_of_order_batch_is_stored_and_counted_separately(feed):
    feed(IdlingAlerts, *make_idle_pings(0, 1000), ping(50_000))
    job = feed(IdlingAlerts, *make_idle_pings(500, 1000))
    assert collect_sorted_rows(job.read(), "start_time", "end_time") == [
        (timestamp_at(0), timestamp_at(1000))
    ]
    assert collect_sorted_rows(
        job.intake.read(), "untimely_rows", "out_of_turn_rows"
    ) == [(0, 0), (0, 5)]
    expected_timestamps = [
        (row["event_timestamp"],) for row in make_idle_pings(500, 1000)
    ]
    assert_same_rows(
        job.out_of_turn.read().select("event_timestamp"), expected_timestamps
    )


def test_quality_monitor_counts_file_arriving_three_days_late(feed):
    three_days_secs = 3 * 86400
    feed(QualityMonitor, ping(0), ping(three_days_secs))
    feed(QualityMonitor, ping(three_days_secs + 1))
    job = feed(QualityMonitor, ping(1), ping(2), ping(3600))
    expected = [
        (timestamp_at(0), 3),
        (timestamp_at(3600), 1),
        (timestamp_at(three_days_secs), 2),
    ]
    assert_same_rows(job.read().select("received_hour", "total_records"), expected)


def test_overspeed_alerts_are_deduplicated_regardless_of_resend_delay(feed):
    overspeed_ping = ping(0, event_id=None, speed_kmph=90.0)
    feed(OverspeedAlerts, overspeed_ping, overspeed_ping)
    resent_ping = {**overspeed_ping, "received_at": timestamp_at(10**7)}
    shifted_ping = {**overspeed_ping, "event_timestamp": timestamp_at(1)}
    job = feed(OverspeedAlerts, resent_ping, shifted_ping)
    assert_same_rows(
        job.read().select("event_timestamp"), [(timestamp_at(0),), (timestamp_at(1),)]
    )


def test_older_ping_does_not_overwrite_newer_position(feed, stop_before):
    feed(LatestPositions, ping(60))
    with stop_before("positions", SECOND_BATCH_ID):
        feed(LatestPositions, ping(90, driver_id=None))
    job = feed(LatestPositions, ping(70, received_at=timestamp_at(500)))
    assert collect_sorted_rows(job.read(), "event_timestamp", "driver_id") == [
        (timestamp_at(90), None)
    ]


def test_vehicle_is_counted_once_per_window_across_batches(feed, stop_before):
    feed(FleetActivity, ping(0, speed_kmph=0.0))
    with stop_before("periods", SECOND_BATCH_ID):
        feed(FleetActivity, ping(300))
    activity_df = feed(FleetActivity).read().drop("customer_id")
    expected = [
        (timestamp_at(-600), 1, 0, 0.0),
        *((timestamp_at(secs), 1, 1, 40.0) for secs in (-300, 0, 300)),
    ]
    assert_same_rows(activity_df, expected)


def test_rows_are_not_double_counted_after_restart(feed, stop_before):
    feed(QualityMonitor, ping(0), ping(-3600, received_at=timestamp_at(0)))
    with stop_before("hours"):
        feed(
            QualityMonitor,
            ping(
                -3600,
                received_at=timestamp_at(0.5),
                speed_kmph=None,
                vehicle_id="GHOST",
            ),
        )
    assert collect_sorted_rows(feed(QualityMonitor).read()) == [
        (timestamp_at(0), 3, 0, 1, 0, 1, 1)
    ]


def test_stream_command_processes_backlog_and_counts_rejected_rows(
    warehouse_of, tmp_path
):
    master_data = warehouse_of([]).inputs
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    write_rows(input_dir / "a.parquet", [ping(0), ping(1, latitude=None)], TELEMETRY)
    cli.main(["stream", master_data.folder, job_dir, "clean_telemetry", str(input_dir)])
    report_df = CleanTelemetryStream(job_dir, master_data).store.report()
    assert collect_sorted_rows(
        report_df, "received_rows", "invalid_rows", "table_rows"
    ) == [(2, 1, 1)]
