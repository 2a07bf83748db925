"""Performance regression tests: jobs limit shuffles, scans and computation while staying correct."""

import random

import pytest
from pyspark.sql.functions import col, raise_error, when

from odograph.incremental import id_index
from odograph.incremental.anomalies import AnomalyFeed
from odograph.incremental.id_index import BUCKETS_SETTING
from odograph.incremental.pings import PingStore
from odograph.incremental.summaries import DailySummaryStore, TripSummaryStore
from odograph.models import road_network
from odograph.operators import cleaning, geofences, similarity
from odograph.schemas import PING, TELEMETRY
from odograph.streaming import job
from odograph.streaming.replay import replay
from odograph.streaming.tables import CleanTelemetryStream
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fleets import KM_PER_DEGREE, create_dataframe, ping, vehicle


def test_pings_outside_bounding_box_skip_point_in_polygon_check(spark, monkeypatch):
    original_is_inside = geofences._is_inside
    raise_if_outside = when(col("latitude") > 3, raise_error("compared with the edges"))
    monkeypatch.setattr(
        geofences,
        "_is_inside",
        lambda: raise_if_outside.otherwise(original_is_inside()),
    )
    zones_df = spark.createDataFrame(
        [("yard", [(1.0, 1.0), (1.0, 2.5), (2.5, 1.0)])],
        "name string, corners array<struct<latitude: double, longitude: double>>",
    )
    latitudes = [1.5, 3.5, 1 - 0.9e-9, 1.2, 1 - 1.1e-9, 2.4]
    pings = [
        ping(n, latitude=latitude, longitude=1.5)
        for n, latitude in enumerate(latitudes)
    ]
    visits_df = geofences.geofence_visits(
        create_dataframe(spark, pings, PING), zones_df
    )
    assert collect_sorted_rows(visits_df, "visit_no", "ping_count") == [(1, 1), (2, 2)]


def test_road_statistics_use_one_lookup_per_ping_and_no_sort_aggregate(
    warehouse_of, capsys
):
    pings = [
        ping(
            60 * n,
            vehicle_id=vehicle_id,
            latitude=0.0025,
            longitude=(n + 0.5) / 200,
            heading=90.0,
        )
        for vehicle_id in "AB"
        for n in range(4)
    ]
    metrics_df = warehouse_of(pings, vehicles=list(map(vehicle, "AB"))).metrics
    segments_df = road_network.road_statistics(*road_network.learn_roads(metrics_df))
    segments_df.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and plan.count("aggregate(concat(") == 1
    actual_rows = collect_sorted_rows(
        segments_df, "segment_id", "traversals", "vehicle_count", "matched_pings"
    )
    # No stretch ends in cell 0, so the road starts in cell 1, too far from the first pings to match.
    assert [row[:3] for row in actual_rows] == [("0:1>0:2", 2, 2), ("0:2>0:3", 2, 2)]
    assert sum(row[3] for row in actual_rows) == 6


def test_map_matching_joins_one_index_row_and_selects_nearest_segment(spark):
    lane_latitudes = {f"lane {n}": 0.002 + n * 1e-5 for n in range(50)} | {
        "twin of 20": 0.002 + 20 * 1e-5
    }
    roads_df = spark.createDataFrame(
        [
            (segment_id, lat, 0.001, lat, 0.004)
            for segment_id, lat in lane_latitudes.items()
        ]
        + [
            ("against", 0.002203, 0.004, 0.002203, 0.001),
            ("dot", 0.0022, 0.002, 0.0022, 0.002),
        ],
        "segment_id string, from_lat double, from_lon double, to_lat double, to_lon double",
    )
    assert (
        road_network._build_road_index(roads_df, 200, 0.0025)
        .filter("cell_y | cell_x = 0")
        .count()
        == 1
    )
    pings_df = create_dataframe(
        spark, [ping(0, latitude=0.002203, longitude=0.002, heading=90.0)], PING
    )
    pings_df = pings_df.selectExpr(
        "*", "0D AS prev_lat", "0D AS prev_lon", "false AS is_stretch"
    )
    matches_df = road_network.match_pings(pings_df, roads_df, 200).select(
        "segment_id", "offset_m"
    )
    assert_same_rows(matches_df, [("lane 20", 3e-6 * KM_PER_DEGREE * 1000)])


@pytest.fixture
def shuffled_by(spark, configure):
    """Return a function that measures an action's shuffle write bytes with auto-broadcast disabled."""
    configure({BUCKETS_SETTING: 3})

    def get_shuffle_write_bytes() -> int:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure(action, *args) -> int:
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        bytes_before = get_shuffle_write_bytes()
        action(*args)
        return get_shuffle_write_bytes() - bytes_before

    return measure


@pytest.fixture
def resent(warehouse_of):
    """Return three days of pings, a batch with duplicate IDs from each day, and a rebuild of both."""
    history = [ping(n * 10) for n in range(20_000)]
    duplicate_offsets = ((5, -1), (9_000, 1), (9_001, -86_400), (19_000, 0))
    batch = [
        ping(n * 10 + offset_secs, event_id=history[n]["event_id"])
        for n, offset_secs in duplicate_offsets
    ]
    batch += [ping(7), ping(8, event_id=None), ping(90_000, event_id=None)]
    return history, batch, warehouse_of(history + batch)


def test_merge_does_not_shuffle_index_or_partitions_with_duplicate_ids(
    spark, resent, shuffled_by, tmp_path
):
    history, batch, rebuilt = resent
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.merge("history", create_dataframe(spark, history, TELEMETRY))
    assert shuffled_by(
        store.merge, "new", create_dataframe(spark, batch, TELEMETRY)
    ) < 3 * len(history)
    assert_same_rows(store.pings(), rebuilt.pings)


@pytest.fixture
def straggler(spark, warehouse_of):
    """Return a day of pings skewed towards V1, a late ping for V2, and a rebuild of both."""
    day_pings = [ping(n, latitude=12 + n / 1e6) for n in range(20_000)] + [
        ping(0, vehicle_id="V2")
    ]
    late_pings = [ping(60, vehicle_id="V2", trip_id="late", speed_kmph=120.0)]
    rebuilt = warehouse_of(
        day_pings + late_pings, vehicles=[vehicle("V1"), vehicle("V2")]
    )
    return (
        create_dataframe(spark, day_pings, TELEMETRY),
        create_dataframe(spark, late_pings, TELEMETRY),
        rebuilt,
    )


def test_trip_summary_update_does_not_shuffle_unaffected_vehicles(
    straggler, shuffled_by, tmp_path
):
    day_df, late_df, rebuilt = straggler
    store = TripSummaryStore(
        str(tmp_path), rebuilt.inputs.vehicles, rebuilt.inputs.trips
    )
    store.load("day", day_df)
    assert shuffled_by(store.load, "late", late_df) < 3 * day_df.count()
    assert_same_rows(store.read(), rebuilt.trip_summary)


def test_daily_summary_update_does_not_shuffle_unaffected_vehicles(
    straggler, shuffled_by, tmp_path
):
    day_df, late_df, rebuilt = straggler
    store = DailySummaryStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.load("day", day_df)
    assert shuffled_by(store.load, "late", late_df) < 3 * day_df.count()
    assert_same_rows(store.read(), rebuilt.daily_summary)


def test_cleaning_stream_does_not_materialize_batches(
    warehouse_of, monkeypatch, tmp_path
):
    calls, original_materialize = [], job.materialize
    monkeypatch.setattr(
        job,
        "materialize",
        lambda *args: calls.append(args) or original_materialize(*args),
    )
    warehouse = warehouse_of([ping(0, event_id="a"), ping(1), ping(2, event_id="a")])
    stream = CleanTelemetryStream(str(tmp_path), warehouse.inputs)
    assert_same_rows(
        replay(stream, warehouse.inputs.telemetry, batches=1), warehouse.pings
    )
    assert not calls


def test_trips_spanning_partitions_shuffle_cells_instead_of_signatures(
    spark, shuffled_by
):
    visits_df = spark.range(0, 4000, 1, 8).selectExpr(
        "string(id % 500) AS trip_id",
        "'V1' AS vehicle_id",
        "int(id) AS cell_y",
        "0 AS cell_x",
    )
    signatures_df = similarity._compute_trip_signatures(visits_df, 5)
    assert shuffled_by(signatures_df.collect) < 100 * visits_df.count()
    assert collect_sorted_rows(signatures_df, "trip.cell_count") == [(8,)] * 500


def test_anomaly_feed_does_not_shuffle_unaffected_vehicles(
    straggler, shuffled_by, tmp_path
):
    day_df, late_df, rebuilt = straggler
    feed = AnomalyFeed(str(tmp_path), rebuilt.inputs.vehicles)
    feed.load("day", day_df)
    assert shuffled_by(feed.load, "late", late_df) < 3 * day_df.count()
    changes = collect_sorted_rows(
        feed.changes("late"), "vehicle_id", "anomaly_type", "new_count"
    )
    assert changes == [("V2", "OVERSPEEDING", 1)]


def test_only_duplicate_ids_are_ranked_against_stored_pings(
    spark, resent, monkeypatch, tmp_path
):
    history, batch, rebuilt = resent
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.merge("few", create_dataframe(spark, batch, TELEMETRY))
    candidate_counts = []
    original_merge = store.table.merge

    def spy_merge(batch_name, candidates_df, *args, **kwargs) -> None:
        candidate_counts.append(candidates_df.count())
        original_merge(batch_name, candidates_df, *args, **kwargs)

    monkeypatch.setattr(store.table, "merge", spy_merge)
    store.merge("many", create_dataframe(spark, history, TELEMETRY))
    assert candidate_counts == [4]
    assert_same_rows(store.pings(), rebuilt.pings)


@pytest.fixture
def always_sifting(configure):
    configure({"spark.odograph.minSiftRows": 0})


def test_cleaning_with_prefilter_matches_standard_cleaning(messy, always_sifting):
    cleaned_df = cleaning.clean_with_prefilter(
        messy.inputs.telemetry, messy.inputs.vehicles
    )
    assert cleaned_df.dtypes == messy.pings.dtypes
    assert_same_rows(cleaned_df, messy.pings)


def test_road_index_does_not_shuffle_segments_once_per_cell(spark, shuffled_by):
    roads_df = spark.range(-2000, 2000, 1, 1).selectExpr(
        "string(id) AS segment_id",
        *(f"(id + 0.25D) / 200 AS from_{axis}" for axis in ("lat", "lon")),
        *(f"(id + 1.25D) / 200 AS to_{axis}" for axis in ("lat", "lon")),
    )
    index_df = road_network._build_road_index(roads_df, 200, 0.0025)
    assert shuffled_by(index_df.collect) < 2 * shuffled_by(
        roads_df.repartition("segment_id").collect
    )
    entries_df = index_df.selectExpr(
        "cell_y", "cell_x", "explode(flatten(by_sector).segment_id)"
    )
    cell_offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    expected = [
        (n + dy, n + dx, str(n)) for n in range(-2000, 2000) for dy, dx in cell_offsets
    ]
    assert sorted(map(tuple, entries_df.collect())) == sorted(expected)


def test_ping_store_load_and_read_shuffle_less_than_full_repartition(
    spark, warehouse_of, always_sifting, shuffled_by, tmp_path
):
    sensor_columns = (
        "latitude",
        "longitude",
        "speed_kmph",
        "heading",
        "gps_accuracy",
        "battery_level",
    )
    next_random = random.Random(0).random
    history = [
        ping(n * 10, **{column: next_random() for column in sensor_columns})
        for n in range(10_000)
    ]
    batch = [ping(1, event_id=history[5]["event_id"]), ping(2, vehicle_id="unlisted")]
    rebuilt = warehouse_of(history + batch)
    history_df = create_dataframe(spark, history, TELEMETRY)
    full_shuffle_bytes = shuffled_by(history_df.repartition("event_id").toArrow)
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    assert shuffled_by(store.load, "history", history_df) < full_shuffle_bytes / 2
    store.load("new", create_dataframe(spark, batch, TELEMETRY))
    assert shuffled_by(store.pings().toArrow) < full_shuffle_bytes / 20
    assert_same_rows(store.pings(), rebuilt.pings)
    counts = collect_sorted_rows(
        store.report(), "batch", "invalid_rows", "inserted_rows", "replaced_rows"
    )
    assert counts == [("history", 0, 10_000, 0), ("new", 1, 0, 1)]


def test_id_index_limits_rows_per_task(spark, configure, monkeypatch, tmp_path):
    configure({BUCKETS_SETTING: 2})
    monkeypatch.setattr(id_index, "_IDS_PER_TASK", 500, raising=False)
    pings_df = spark.range(4500).selectExpr(
        "string(id) AS event_id", "20250101 AS date_id"
    )
    index = id_index.IdIndex(spark, str(tmp_path))
    index.add(pings_df)
    written_df = spark.read.parquet(f"{tmp_path}/buckets-2")
    for entries_df in (written_df, index.entries_of(pings_df)):
        rows_per_file = [
            count
            for _, count in entries_df.groupBy("_metadata.file_name").count().collect()
        ]
        assert sum(rows_per_file) == 4500 and max(rows_per_file) < 600
    assert index.entries_of(pings_df.filter("length(event_id) < 3")).count() == 100


@pytest.fixture
def rows_read_by(spark):
    """Return a function that counts the rows an action reads from files, including scratch tables."""

    def get_input_records_by_stage() -> dict[int, int]:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        gateway = spark.sparkContext._gateway
        store = context.statusStore()
        empty_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = store.stageList(
            None, False, False, empty_quantiles, gateway.jvm.java.util.ArrayList()
        )
        stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    def measure(action, *args) -> int:
        stages_before = get_input_records_by_stage()
        action(*args)
        return sum(
            count
            for stage_id, count in get_input_records_by_stage().items()
            if stage_id not in stages_before
        )

    return measure


def test_load_counts_batch_once(warehouse_of, always_sifting, rows_read_by, tmp_path):
    rebuilt = warehouse_of([ping(n) for n in range(5000)])
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    assert rows_read_by(store.load, "first", rebuilt.inputs.telemetry) < 7.5 * 5000
    assert rows_read_by(store.load, "first", rebuilt.inputs.telemetry) == 0
    assert_same_rows(store.pings(), rebuilt.pings)


def test_load_ledger_counts_empty_invalid_and_duplicate_batches(
    spark, warehouse_of, always_sifting, tmp_path
):
    batches = {
        "empty": [],
        "invalid": [
            ping(0, vehicle_id=None),
            ping(1, vehicle_id="X"),
            ping(2, speed_kmph=None),
        ],
        "repeats": [ping(3), ping(4, event_id=None)] * 2,
        "rivals": [ping(-1, event_id=None, vehicle_id="X"), ping(0, event_id=None)],
    }
    rebuilt = warehouse_of(sum(batches.values(), []), vehicles=[vehicle(), vehicle()])
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    for batch_name, pings in batches.items():
        store.load(batch_name, create_dataframe(spark, pings, TELEMETRY))
    assert_same_rows(store.pings(), rebuilt.pings)
    assert collect_sorted_rows(store.report()) == [
        ("empty", 0, 0, 0, 0, 0, 0),
        ("invalid", 3, 3, 0, 0, 0, 0),
        ("repeats", 4, 0, 2, 0, 2, 2),
        ("rivals", 2, 1, 0, 1, 0, 2),
    ]


@pytest.mark.parametrize("broadcast_limit, scans", [("10m", 1), (-1, 2)])
def test_stored_pings_are_scanned_once_when_retractions_can_be_broadcast(
    spark, resent, configure, rows_read_by, tmp_path, broadcast_limit, scans
):
    history, batch, rebuilt = resent
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.merge("history", create_dataframe(spark, history, TELEMETRY))
    store.merge("new", create_dataframe(spark, batch, TELEMETRY))
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    assert rows_read_by(store.pings().toArrow) // len(history) == scans
    assert_same_rows(store.pings(), rebuilt.pings)


def test_initial_trip_load_skips_stale_day_lookup(warehouse_of, monkeypatch, tmp_path):
    pings = [ping(0, trip_id="T"), ping(60, trip_id="T"), ping(90, trip_id=None)] * 2
    rebuilt = warehouse_of(
        [*pings, ping(30, event_id=None, trip_id="U"), ping(1, vehicle_id=None)]
    )
    store = TripSummaryStore(
        str(tmp_path), rebuilt.inputs.vehicles, rebuilt.inputs.trips
    )
    monkeypatch.setattr(
        store.pings, "touched_days", lambda batch: pytest.fail("searched")
    )
    store.load("first", rebuilt.inputs.telemetry)
    assert_same_rows(store.read(), rebuilt.trip_summary)


def test_backlog_is_counted_in_one_pass(
    warehouse_of, always_sifting, monkeypatch, tmp_path
):
    calls = []
    original_flag_faults = cleaning.flag_faults
    monkeypatch.setattr(
        cleaning,
        "flag_faults",
        lambda *args: calls.append(args) or original_flag_faults(*args),
    )
    first_day_pings = [ping(0, vehicle_id=None), *[ping(1, event_id=None)] * 2]
    second_day_pings = [
        ping(86_400, vehicle_id="unlisted"),
        ping(86_401),
        ping(86_402, event_id=None),
    ]
    rebuilt = warehouse_of(first_day_pings + second_day_pings)
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.load_by_arrival_date(rebuilt.inputs.telemetry)
    assert len(calls) == 1
    assert_same_rows(store.pings(), rebuilt.pings)
    expected = [("2025-01-20", 3, 1, 1, 0, 1, 1), ("2025-01-21", 3, 1, 1, 0, 1, 2)]
    assert collect_sorted_rows(store.report()) == expected


def test_load_ledger_counts_pings_with_null_received_at(warehouse_of, tmp_path):
    rebuilt = warehouse_of(
        [ping(0, received_at=None), ping(1, received_at=None, latitude=None)]
    )
    store = PingStore(str(tmp_path), rebuilt.inputs.vehicles)
    store.load_by_arrival_date(rebuilt.inputs.telemetry)
    assert collect_sorted_rows(
        store.report(), "received_rows", "invalid_rows", "table_rows"
    ) == [(2, 1, 1)]
