"""Change feed of the anomalies that each batch of pings adds and withdraws.

Findings are stored per vehicle-day, so a batch recomputes only its stale days. An idle episode can
last for days, so idling near midnight is stored as an open span regardless of duration. Complete
episodes are sessionized from those few spans, without reading the pings of the days they cover.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from odograph.functions.states import is_idle
from odograph.functions.times import date_key
from odograph.incremental.days import days_around, is_near_midnight
from odograph.incremental.pings import PingStore
from odograph.operators import anomalies
from odograph.operators.anomaly_reports import anomaly_changes
from odograph.operators.facts import VEHICLE_DAY_KEYS
from odograph.operators.movement import movement_metrics
from odograph.primitives.joins import distinct_keys, lookup, union_by_name
from odograph.primitives.sessions import aggregate_bursts, number_sessions, session_span
from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import BIGINT, INT, TEXT, TIME, build_schema
from odograph.scratch import temporary_scratch
from odograph.sources.keyed_table import IS_TOMBSTONE, KeyedTable

_OPEN_SPAN = "OPEN_IDLE_SPAN"
_ANOMALY_KEY_SCHEMA = build_schema(
    vehicle_id=TEXT,
    anomaly_type=TEXT,
    severity=TEXT,
    start_time=TIME,
    end_time=TIME,
    duration_secs=BIGINT,
)
_ANOMALY_SCHEMA = build_schema(_ANOMALY_KEY_SCHEMA, date_id=INT)
_CHANGE_SCHEMA = build_schema(
    _ANOMALY_KEY_SCHEMA, old_count=BIGINT, new_count=BIGINT, change_type=TEXT
)


class AnomalyFeed:
    """Anomaly change feed stored in ``folder``, alongside the clean pings it is derived from."""

    def __init__(
        self, folder: str, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = vehicles.sparkSession
        self.vehicles = vehicles
        self.rules = rules
        self.pings = PingStore(folder, vehicles)
        findings_schema = build_schema(_ANOMALY_SCHEMA, count=BIGINT)
        changes_schema = build_schema(_CHANGE_SCHEMA, batch=TEXT)
        self.findings = KeyedTable(
            self.spark,
            f"{folder}/daily_findings",
            findings_schema,
            _ANOMALY_SCHEMA.names,
            by="date_id",
        )
        self.table = KeyedTable(
            self.spark, f"{folder}/anomaly_changes", changes_schema, [], by="batch"
        )

    def load(self, batch: str, raw_pings: DataFrame) -> None:
        """Merge a batch of raw pings and store the resulting anomaly changes."""
        self.pings.load(batch, raw_pings)
        for pending_batch in self.pings.batches_missing_from(self.table):
            self._restate_days(pending_batch)
            changes_df = self._differences(pending_batch)
            self.table.append(
                pending_batch, changes_df.withColumn("batch", lit(pending_batch))
            )

    def changes(self, batch: str) -> DataFrame:
        """Return the anomalies ADDED or WITHDRAWN by ``batch``, with before and after counts."""
        return self.table.read([batch]).drop("batch")

    def _restate_days(self, batch: str) -> None:
        if not self.findings.batches():
            self.findings.append(batch, self._findings_in(self.pings.pings()))
            return
        with temporary_scratch(self.spark):
            touched_days = self.pings.touched_days(batch)
            stored_findings = self.findings.read()
            days = days_around(
                touched_days,
                stored_findings.filter("anomaly_type IS NULL"),
                1,
                1,
                ahead=False,
            )
            stale_days = days.filter("is_stale").select(*VEHICLE_DAY_KEYS)
            new_findings = self._findings_in(self.pings.pings_covering(days))
            self.findings.restate(
                batch,
                lookup(new_findings, stale_days, VEHICLE_DAY_KEYS, "inner"),
                stale_days,
            )

    def _findings_in(self, pings: DataFrame) -> DataFrame:
        """Return each vehicle-day's anomalies and open spans, plus a day marker with null type."""
        gap_secs = self.rules.idle_gap_secs
        dated_pings = pings.withColumn("date_id", date_key("event_timestamp"))
        idle_bursts = aggregate_bursts(
            dated_pings.filter(is_idle()), VEHICLE_DAY_KEYS, "event_timestamp", gap_secs
        )
        spans = self._episodes(idle_bursts, VEHICLE_DAY_KEYS)
        is_open = is_near_midnight(gap_secs)
        findings = [
            anomalies.detect_overspeeding(pings, self.vehicles, self.rules),
            anomalies.detect_gps_jumps(movement_metrics(pings, self.rules), self.rules),
            self._excessive(spans.filter(~is_open)),
            spans.filter(is_open).withColumn("anomaly_type", lit(_OPEN_SPAN)),
        ]
        findings = union_by_name(findings).withColumn("date_id", date_key("start_time"))
        return (
            union_by_name([findings, dated_pings.select(*VEHICLE_DAY_KEYS).distinct()])
            .groupBy(_ANOMALY_SCHEMA.names)
            .count()
        )

    def _differences(self, batch: str) -> DataFrame:
        """Diff the findings ``batch`` replaced against those it wrote. It must be the latest."""
        changed_findings = self.findings.changes(batch)
        is_open = anomalies.is_anomaly_type(_OPEN_SPAN)
        removed_findings, added_findings = (
            changed_findings.filter(col(IS_TOMBSTONE) == is_tombstone)
            for is_tombstone in (True, False)
        )
        affected_vehicles = distinct_keys(
            changed_findings.filter(is_open), "vehicle_id"
        )
        current_findings = lookup(
            self.findings.read(), affected_vehicles, ["vehicle_id"], "left_semi"
        )
        current_spans, removed_spans, added_spans = (
            df.filter(is_open).select("vehicle_id", "start_time", "end_time")
            for df in (current_findings, removed_findings, added_findings)
        )

        def rebuild_anomalies(findings: DataFrame, open_spans: DataFrame) -> DataFrame:
            copy_index = explode(sequence(lit(1), "count"))
            idle_anomalies = self._excessive(self._episodes(open_spans, ["vehicle_id"]))
            return union_by_name(
                [
                    findings.filter(~is_open).withColumn("_copy", copy_index),
                    idle_anomalies,
                ]
            )

        previous_anomalies = rebuild_anomalies(
            removed_findings, current_spans.subtract(added_spans).union(removed_spans)
        )
        return anomaly_changes(
            previous_anomalies, rebuild_anomalies(added_findings, current_spans)
        )

    def _episodes(self, spans: DataFrame, keys: list[str]) -> DataFrame:
        sessionized_df = number_sessions(
            spans, keys, self.rules.idle_gap_secs, "_episode"
        )
        return sessionized_df.groupBy(*keys, "_episode").agg(*session_span())

    def _excessive(self, episodes: DataFrame) -> DataFrame:
        excessive_episodes = anomalies.filter_excessive_idle_episodes(
            episodes, self.rules
        )
        return excessive_episodes.withColumn(
            "anomaly_type", lit(anomalies.EXCESSIVE_IDLING)
        )
