"""Streaming alerts for overspeed, GPS jumps and excessive idling."""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit
from pyspark.sql.types import StructType

from odograph.functions.states import is_idle
from odograph.functions.times import date_key, timestamp_literal, secs_between
from odograph.incremental.batching import collect_date_ids
from odograph.operators.anomalies import (
    filter_overspeed_pings,
    filter_excessive_idle_episodes,
)
from odograph.operators.cleaning import (
    REQUIRED_PING_FIELDS,
    flag_faults,
    filter_valid_pings,
)
from odograph.operators.dimensions import deduplicate_vehicles
from odograph.operators.movement import is_jump, add_segment_metrics, add_previous_ping
from odograph.primitives.joins import lookup, union_by_name
from odograph.primitives.ordering import Ordering
from odograph.primitives.ranking import first_per_key
from odograph.primitives.sessions import aggregate_bursts, number_sessions, session_span
from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import BIGINT, DOUBLE, INT, TELEMETRY, TEXT, TIME, build_schema
from odograph.scratch import materialize
from odograph.sources.inputs import Inputs
from odograph.sources.keyed_table import KeyedTable
from odograph.streaming.job import StreamingJob
from odograph.streaming.timeliness import is_timely, event_time_watermark

_READING_SCHEMA = build_schema(
    event_id=TEXT, vehicle_id=TEXT, event_timestamp=TIME, speed_kmph=DOUBLE
)
_INGEST_STATS_SCHEMA = build_schema(
    batch=TEXT,
    received_rows=BIGINT,
    invalid_rows=BIGINT,
    untimely_rows=BIGINT,
    out_of_turn_rows=BIGINT,
    settled_before=TIME,
)
_TRACKED_COLUMNS = (
    "event_id",
    *REQUIRED_PING_FIELDS,
    "speed_kmph",
    "ignition_status",
    "received_at",
)


class OverspeedAlerts(StreamingJob):
    """Emit one alert per distinct overspeed reading, even if it arrives late or more than once.

    Readings are deduplicated against stored alerts for the same dates, so no in-memory state
    accumulates.
    """

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        schema = build_schema(
            _READING_SCHEMA, limit_kmph=INT, severity=TEXT, date_id=INT
        )
        self.alerts = KeyedTable(
            self.spark, f"{folder}/alerts", schema, _READING_SCHEMA.names
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            col("speed_kmph") > min(self.rules.speed_limits.values())
        )

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        pings = batch_df.withColumn("date_id", date_key("event_timestamp"))
        vehicles = deduplicate_vehicles(self.vehicles)
        overspeed_pings = filter_overspeed_pings(
            filter_valid_pings(pings, vehicles), vehicles, self.rules
        )
        readings = overspeed_pings.select(*self.alerts.schema.names).distinct()
        existing_alerts = self.alerts.read().filter(
            col("date_id").isin(collect_date_ids(pings))
        )
        self.alerts.append(
            batch, lookup(readings, existing_alerts, _READING_SCHEMA.names, "left_anti")
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("date_id")


class _ReorderingAlerts(StreamingJob):
    """Base class for alerts that depend on the event-time order of each vehicle's on-time pings.

    When batches are processed in arrival order, on-time pings are at most two hours out of order,
    so only each vehicle's unfinalized state (``tails``) is carried to the next batch. Alerts are
    written immediately, and unfinalized ones are revised if a delayed ping changes them.

    State is kept in a table because per-vehicle streaming state would send all pings for a hot
    key to one task. The ``intake`` table counts the pings excluded from each batch. An on-time
    ping whose file is processed after the watermark has passed it can no longer be compared with
    adjacent pings. It is saved to the ``out_of_turn`` table; the stores in the `incremental`
    package evaluate it fully.
    """

    tail_schema: StructType
    alert_schema: StructType
    alert_time: str

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        alert_keys = ["vehicle_id", self.alert_time]
        self.alerts = KeyedTable(
            self.spark, f"{folder}/alerts", self.alert_schema, alert_keys
        )
        self.tails = KeyedTable(
            self.spark, f"{folder}/tails", self.tail_schema, ["vehicle_id"]
        )
        self.intake = KeyedTable(
            self.spark, f"{folder}/intake", _INGEST_STATS_SCHEMA, ["batch"]
        )
        tracked_schema = StructType([TELEMETRY[name] for name in _TRACKED_COLUMNS])
        self.out_of_turn = KeyedTable(
            self.spark, f"{folder}/out_of_turn", tracked_schema, []
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_TRACKED_COLUMNS)

    @abstractmethod
    def _advance(
        self, state_df: DataFrame, pings: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the detected alerts, the keys of re-evaluated alerts, and the updated state."""

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        # An out-of-order batch must not modify results finalized by the previous watermark.
        prev_watermark = self._settled_before(col("batch") < batch)
        is_eligible = is_timely() & (col("event_timestamp") >= prev_watermark)
        flagged_pings = flag_faults(batch_df, self.vehicles)
        is_valid = col("is_valid")
        is_behind_watermark = is_valid & is_timely() & ~is_eligible
        if not (
            out_of_order_pings := flagged_pings.filter(is_behind_watermark)
        ).isEmpty():
            self.out_of_turn.append(batch, out_of_order_pings)
        ingest_stats = flagged_pings.agg(
            lit(batch).alias("batch"),
            count("*").alias("received_rows"),
            count_if(~is_valid).alias("invalid_rows"),
            count_if(is_valid & ~is_timely()).alias("untimely_rows"),
            count_if(is_behind_watermark).alias("out_of_turn_rows"),
            event_time_watermark().alias("settled_before"),
        )
        self.intake.append(batch, ingest_stats)
        watermark = self._settled_before(col("batch") <= batch)
        batch_vehicle_ids = batch_df.select("vehicle_id").distinct()
        state_df = lookup(
            self.tails.read(), batch_vehicle_ids, ["vehicle_id"], "left_semi"
        )
        alerts, revised_keys, state_df = self._advance(
            state_df, flagged_pings.filter(is_valid & is_eligible), watermark
        )
        # Commit state last: until it is written, retrying the batch produces the same alerts.
        self.alerts.replace(batch, alerts, revised_keys)
        self.tails.replace(batch, state_df, batch_vehicle_ids)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _settled_before(self, batch_filter: Column) -> Column:
        watermark = (
            self.intake.read()
            .filter(batch_filter)
            .agg(F.max("settled_before"))
            .first()[0]
        )
        return timestamp_literal(watermark or datetime.min)


class GpsJumpAlerts(_ReorderingAlerts):
    """Detect GPS jumps. State holds the last position before the watermark and all later ones."""

    tail_schema = build_schema(
        vehicle_id=TEXT, event_timestamp=TIME, latitude=DOUBLE, longitude=DOUBLE
    )
    alert_schema = build_schema(
        vehicle_id=TEXT,
        event_timestamp=TIME,
        prev_ts=TIME,
        latitude=DOUBLE,
        longitude=DOUBLE,
        raw_dist_km=DOUBLE,
        calc_speed_kmph=DOUBLE,
    )
    alert_time = "event_timestamp"

    def _advance(
        self, state_df: DataFrame, pings: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        raw_positions = state_df.unionByName(pings.select(*state_df.columns))
        positions = first_per_key(
            raw_positions, self.alerts.keys, ["latitude", "longitude"]
        )
        positions = materialize(positions, "positions")
        ordering = Ordering(("vehicle_id",), ("event_timestamp",))
        segments = add_segment_metrics(
            add_previous_ping(positions, ordering), self.rules
        )
        # Each vehicle's first position has no predecessor here, so keep any existing alert for it.
        first_position_keys = positions.groupBy("vehicle_id").agg(
            F.min(self.alert_time).alias(self.alert_time)
        )
        revised_keys = state_df.join(first_position_keys, self.alerts.keys, "left_anti")
        is_finalized = col("event_timestamp") < watermark
        last_finalized = first_per_key(
            positions.filter(is_finalized), ["vehicle_id"], [desc("event_timestamp")]
        )
        next_state_df = last_finalized.union(positions.filter(~is_finalized))
        return segments.filter(is_jump(self.rules)), revised_keys, next_state_df


class IdlingAlerts(_ReorderingAlerts):
    """Detect excessive idling. State holds episodes a delayed ping could still extend or merge."""

    tail_schema = build_schema(vehicle_id=TEXT, start_time=TIME, end_time=TIME)
    alert_schema = build_schema(tail_schema, duration_secs=BIGINT, severity=TEXT)
    alert_time = "start_time"

    def _advance(
        self, state_df: DataFrame, pings: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        gap_secs = self.rules.idle_gap_secs
        new_bursts = aggregate_bursts(
            pings.filter(is_idle()), ["vehicle_id"], "event_timestamp", gap_secs
        )
        spans = number_sessions(
            union_by_name([state_df, new_bursts]), ["vehicle_id"], gap_secs, "_episode"
        )
        episodes = spans.groupBy("vehicle_id", "_episode").agg(*session_span())
        episodes = materialize(episodes, "episodes")
        is_open = secs_between("end_time", watermark) <= gap_secs
        return (
            filter_excessive_idle_episodes(episodes, self.rules),
            state_df,
            episodes.filter(is_open),
        )
