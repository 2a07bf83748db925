"""Tests that incremental jobs match a full rebuild, including after failures and replays."""

import random
from datetime import date, datetime

import pytest

from odograph import cli
from odograph.incremental.anomalies import AnomalyFeed
from odograph.incremental.pings import PingStore
from odograph.incremental.summaries import DailySummaryStore, TripSummaryStore
from odograph.operators.anomaly_reports import anomaly_changes
from odograph.rules import Rules
from odograph.schemas import TELEMETRY, TRIPS, VEHICLE_UPDATES, VEHICLES
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import (
    timestamp_at,
    create_dataframe,
    make_idle_pings,
    ping,
    read_rows,
    vehicle,
)

SECS_PER_DAY = 86400
MIDNIGHT = SECS_PER_DAY // 2
LAST_LOAD_TIME = datetime(2024, 12, 31, 12)


@pytest.fixture
def earlier(messy_dir, warehouse_of):
    """Return the messy fleet's warehouse as of the last load."""
    pings = [
        r
        for r in read_rows(messy_dir, "telemetry_events")
        if r["received_at"] < LAST_LOAD_TIME
    ]
    return warehouse_of(pings, vehicles=read_rows(messy_dir, "vehicles"))


@pytest.fixture
def far_reaching(warehouse_of):
    """Return stored pings, late pings that affect dates other than their own, and a rebuild of both."""
    cases = {
        "NEXT_DAY_AFTER_A_GAP": (
            [ping(day * SECS_PER_DAY, latitude=day / 10) for day in (0, 1, 9, 10, 11)],
            [ping(SECS_PER_DAY + 9000, latitude=0.5)],
        ),
        "EPISODE_GROWS_PAST_MIDNIGHT": (
            [ping(-SECS_PER_DAY), *make_idle_pings(MIDNIGHT - 800, 750)],
            [ping(MIDNIGHT + 200, speed_kmph=0.0)],
        ),
        "EPISODE_START_MOVES_BACK": (
            [ping(0), *make_idle_pings(MIDNIGHT + 100, 1000), ping(3 * SECS_PER_DAY)],
            [ping(MIDNIGHT - 100, speed_kmph=0.0)],
        ),
        "DAYS_VANISH": (
            [
                ping(day * SECS_PER_DAY, event_id=f"day{day}", latitude=day**2 / 90)
                for day in range(8)
            ],
            [],
        ),
        "TAKES_THEM": (
            [],
            [ping(-9 * SECS_PER_DAY + day, event_id=f"day{day}") for day in (2, 3, 4)],
        ),
    }
    stored_pings, late_pings = (
        [
            {**row, "vehicle_id": name, "trip_id": f"{name}{row['event_timestamp']:%d}"}
            for name, batches in cases.items()
            for row in batches[batch_index]
        ]
        for batch_index in (0, 1)
    )
    return (
        stored_pings,
        late_pings,
        warehouse_of(stored_pings + late_pings, vehicles=list(map(vehicle, cases))),
    )


def test_daily_loads_resume_after_failure_and_are_idempotent(
    warehouse_of, stop_before, tmp_path
):
    pings = [
        ping(10, event_id="a"),
        ping(20, event_id="b"),
        ping(30, speed_kmph=None),
        ping(5, event_id="a", received_at=timestamp_at(SECS_PER_DAY)),
        ping(20, event_id="b", received_at=timestamp_at(SECS_PER_DAY)),
        ping(2 * SECS_PER_DAY, event_id=None),
    ]
    warehouse = warehouse_of(pings)
    store = PingStore(str(tmp_path), warehouse.inputs.vehicles)
    with stop_before("load_ledger", "2025-01-21"):
        store.load_by_arrival_date(warehouse.inputs.telemetry)
    for _ in range(2):
        store.load_by_arrival_date(warehouse.inputs.telemetry)
    assert_same_rows(store.pings(), warehouse.pings)
    assert collect_sorted_rows(store.report()) == [
        ("2025-01-20", 3, 1, 2, 0, 0, 2),
        ("2025-01-21", 2, 0, 0, 1, 1, 2),
        ("2025-01-22", 1, 0, 1, 0, 0, 3),
    ]


def test_late_pings_update_all_affected_daily_summaries(
    spark, far_reaching, stop_before, tmp_path
):
    stored_pings, late_pings, rebuilt = far_reaching
    store = DailySummaryStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.load("stored", create_dataframe(spark, stored_pings, TELEMETRY))
    with stop_before("daily_summary", "late"):
        store.load("late", create_dataframe(spark, late_pings, TELEMETRY))
    for _ in range(2):
        store.load("late", create_dataframe(spark, late_pings, TELEMETRY))
    assert_same_rows(store.read(), rebuilt.daily_summary)


def test_late_pings_update_and_delete_trip_summaries(
    spark, far_reaching, stop_before, tmp_path
):
    stored_pings, late_pings, rebuilt = far_reaching
    store = TripSummaryStore(
        str(tmp_path), rebuilt.inputs.vehicles, rebuilt.inputs.trips
    )
    store.load("stored", create_dataframe(spark, stored_pings, TELEMETRY))
    with stop_before("trip_summary", "late"):
        store.load("late", create_dataframe(spark, late_pings, TELEMETRY))
    store.load("late", create_dataframe(spark, late_pings, TELEMETRY))
    assert_same_rows(store.read(), rebuilt.trip_summary)


def test_backfill_uses_full_duration_of_multi_day_episodes(warehouse_of, tmp_path):
    inputs = warehouse_of(make_idle_pings(0, 4 * SECS_PER_DAY)).inputs
    pings_path = f"{inputs.folder}/telemetry_events.parquet"
    cli.main(["load", inputs.folder, str(tmp_path), pings_path, "everything"])
    store = DailySummaryStore(str(tmp_path), inputs.vehicles)
    store.backfill(
        date(2025, 1, 20), date(2025, 1, 21), Rules(idle_alert_secs=3 * SECS_PER_DAY)
    )
    assert collect_sorted_rows(store.read().filter("anomaly_count > 0"), "date_id") == [
        (20250120,)
    ]


def corrupt_date_partitions(store_dir, date_ids: range) -> None:
    """Corrupt the stored ping files for the given dates so that any attempt to read them fails."""
    part_files = [
        path
        for date_id in date_ids
        for path in store_dir.glob(f"clean_pings/**/date_id={date_id}/part-*")
    ]
    assert len(part_files) >= len(date_ids)
    for path in part_files:
        path.write_text("not Parquet")


def test_anomaly_feed_merges_long_episodes_without_reading_old_partitions(
    spark, far_reaching, warehouse_of, stop_before, tmp_path
):
    stored_pings, late_pings, rebuilt = far_reaching
    stored_pings = (
        stored_pings
        + make_idle_pings(20 * SECS_PER_DAY, 5 * SECS_PER_DAY)
        + make_idle_pings(25 * SECS_PER_DAY + 600, 1000)
    )
    late_pings = [
        *late_pings,
        ping(25 * SECS_PER_DAY + 300, speed_kmph=0.0),
        ping(26 * SECS_PER_DAY, speed_kmph=99.0),
    ]
    vehicles = [*read_rows(rebuilt.inputs.folder, "vehicles"), vehicle(), vehicle()]
    old_warehouse, new_warehouse = (
        warehouse_of(pings, vehicles=vehicles)
        for pings in (stored_pings, stored_pings + late_pings)
    )
    feed = AnomalyFeed(str(tmp_path), new_warehouse.inputs.vehicles)
    feed.load("stored", create_dataframe(spark, stored_pings, TELEMETRY))
    corrupt_date_partitions(tmp_path, range(20250209, 20250213))
    with stop_before("anomaly_changes", "late"):
        feed.load("late", create_dataframe(spark, late_pings, TELEMETRY))
    feed.load("late", create_dataframe(spark, late_pings, TELEMETRY))
    assert_same_rows(
        feed.changes("late"),
        anomaly_changes(old_warehouse.anomalies, new_warehouse.anomalies),
    )
    assert (5 * SECS_PER_DAY + 1600, 1) in collect_sorted_rows(
        feed.changes("late"), "duration_secs", "new_count"
    )


def test_merge_does_not_shuffle_history_with_auto_broadcast_disabled(
    spark, warehouse_of, configure, tmp_path
):
    history = [ping(n * 40) for n in range(20_000)] + [
        ping(-SECS_PER_DAY, event_id="again")
    ]
    inputs = warehouse_of(history).inputs
    store = PingStore(str(tmp_path), inputs.vehicles)
    store.merge("history", inputs.telemetry)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def get_shuffle_write_bytes() -> int:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    store.merge(
        "new",
        create_dataframe(
            spark,
            [ping(5 * SECS_PER_DAY), ping(-SECS_PER_DAY - 1, event_id="again")],
            TELEMETRY,
        ),
    )
    assert 0 < get_shuffle_write_bytes() - bytes_before < len(history)
    assert store.pings().count() == len(history) + 1
