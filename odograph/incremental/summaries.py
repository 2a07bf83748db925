"""Incrementally update the daily and trip summaries by recomputing only stale vehicle-days.

A day's metrics depend on its own pings and on those of the vehicle's nearest days with pings:
its first segment starts on the previous day, and idle episodes cross midnight. Changed pings
therefore invalidate their own day and its neighbours. Stale days are recomputed with the regular
batch operators, reading an extra margin of neighbouring days for context.
"""

import json
import math
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, date_add, lit, when

from odograph.functions.times import SECS_PER_DAY, date_key
from odograph.incremental.batching import collect_date_ids, generate_batch_name
from odograph.incremental.days import days_around
from odograph.incremental.pings import PingStore
from odograph.operators import facts
from odograph.operators.anomalies import detect_anomalies
from odograph.operators.facts import VEHICLE_DAY_KEYS
from odograph.operators.movement import movement_metrics
from odograph.primitives.joins import distinct_keys, lookup, union_by_name
from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import DAILY_SUMMARY, INT, PING, TEXT, TRIP_SUMMARY, build_schema
from odograph.scratch import temporary_scratch
from odograph.sources.keyed_table import IS_TOMBSTONE, KeyedTable
from odograph.sources.tables import empty_table


class DailySummaryStore:
    """Stores the daily vehicle summary and its cleaned source pings in ``base_dir``."""

    def __init__(
        self, base_dir: str, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = vehicles.sparkSession
        self.vehicles = vehicles
        self.rules = rules
        self.pings = PingStore(base_dir, vehicles)
        self.table = KeyedTable(
            self.spark, f"{base_dir}/daily_summary", DAILY_SUMMARY, VEHICLE_DAY_KEYS
        )
        backfill_schema = build_schema(date_id=INT, rules=TEXT)
        self.backfills = KeyedTable(
            self.spark, f"{base_dir}/backfills", backfill_schema, ["date_id"]
        )

    def load(self, batch: str, raw_pings: DataFrame) -> None:
        """Merge a batch of raw pings, then insert, update and delete the affected summary rows."""
        self.pings.load(batch, raw_pings)
        for pending_batch in self.pings.batches_missing_from(self.table):
            if self.table.batches():
                self._restate(
                    pending_batch, self.pings.touched_days(pending_batch), spreads=True
                )
            else:
                self.table.append(
                    pending_batch, self._summarise(self.pings.pings(), self.rules)
                )

    def backfill(self, start_date: date, end_date: date, rules: Rules) -> None:
        """Recompute only the dates from ``start_date`` to ``end_date``, inclusive, using ``rules``.

        The rules are persisted per date, so later loads also use them to recompute these dates.
        """
        rules_by_date = self.spark.range((end_date - start_date).days + 1).select(
            date_key(date_add(lit(start_date), col("id").cast("int"))).alias("date_id"),
            lit(json.dumps(asdict(rules))).alias("rules"),
        )
        self.backfills.upsert(generate_batch_name("rules"), rules_by_date)
        in_range = col("date_id").between(
            date_key(lit(start_date)), date_key(lit(end_date))
        )
        days = self.table.read().filter(in_range).select(*VEHICLE_DAY_KEYS)
        self._restate(generate_batch_name("backfill"), days, spreads=False)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.table.read()

    def with_change_type(self, batch: str) -> DataFrame:
        """Return the current summary with rows marked INSERTED, UPDATED or UNCHANGED by ``batch``."""
        change_type = when(bool_or(IS_TOMBSTONE), "UPDATED").otherwise("INSERTED")
        changes = (
            self.table.changes(batch)
            .groupBy(*VEHICLE_DAY_KEYS)
            .agg(change_type.alias("change_type"))
        )
        return (
            self.read()
            .join(changes, VEHICLE_DAY_KEYS, "left")
            .fillna({"change_type": "UNCHANGED"})
        )

    def _restate(self, batch: str, changed_days: DataFrame, spreads: bool) -> None:
        backfills = (
            self.backfills.read().groupBy("rules").agg(collect_set("date_id")).collect()
        )
        backfills = [
            (Rules(**json.loads(rules)), set(dates)) for rules, dates in backfills
        ]
        margin_days = max(
            map(_idle_margin_days, [self.rules, *(rules for rules, _ in backfills)])
        )
        with temporary_scratch(self.spark):
            days = days_around(
                changed_days,
                self.table.read(),
                margin_days if spreads else 0,
                margin_days,
            )
            stale_days = days.filter("is_stale").select(*VEHICLE_DAY_KEYS)
            pings = self.pings.pings_covering(days)
            pending_dates, updates = set(collect_date_ids(stale_days)), [
                empty_table(self.spark, DAILY_SUMMARY)
            ]
            for rules, dates in [*backfills, (self.rules, pending_dates)]:
                if matching_dates := dates & pending_dates:
                    updates.append(
                        self._summarise(pings, rules).filter(
                            col("date_id").isin(matching_dates)
                        )
                    )
                    pending_dates = pending_dates - matching_dates
            self.table.restate(
                batch,
                union_by_name(updates).join(stale_days, VEHICLE_DAY_KEYS),
                stale_days,
            )

    def _summarise(self, pings: DataFrame, rules: Rules) -> DataFrame:
        metrics = movement_metrics(pings, rules)
        anomalies = detect_anomalies(pings, metrics, self.vehicles, rules)
        return facts.fact_daily_vehicle_summary(metrics, anomalies, rules)


class TripSummaryStore:
    """Stores the trip summary and its cleaned source pings in ``base_dir``.

    Partial aggregates are stored per trip, vehicle and day, so updating a long trip only
    reprocesses its stale days.
    """

    def __init__(
        self,
        base_dir: str,
        vehicles: DataFrame,
        trips: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.spark = vehicles.sparkSession
        self.trips = trips
        self.rules = rules
        self.pings = PingStore(base_dir, vehicles)
        schema = self._totals(empty_table(self.spark, PING)).schema.toNullable()
        self.parts = KeyedTable(
            self.spark, f"{base_dir}/trip_days", schema, ["trip_id", *VEHICLE_DAY_KEYS]
        )
        self.table = KeyedTable(
            self.spark, f"{base_dir}/trip_summary", TRIP_SUMMARY, ["trip_id"]
        )

    def load(self, batch: str, raw_pings: DataFrame) -> None:
        """Merge a batch of raw pings, then upsert or delete the affected trips."""
        self.pings.load(batch, raw_pings)
        for pending_batch in self.pings.batches_missing_from(self.parts):
            if self.parts.batches():
                self._restate_days(pending_batch)
            else:
                self.parts.append(pending_batch, self._totals(self.pings.pings()))
        for pending_batch in self.pings.batches_missing_from(self.table):
            self._revise_trips(pending_batch)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.table.read()

    def _restate_days(self, batch: str) -> None:
        with temporary_scratch(self.spark):
            changed_days = self.pings.touched_days(batch)
            days = days_around(
                changed_days, self.parts.read(), spread=1, context=1, ahead=False
            )
            stale_days = days.filter("is_stale").select(*VEHICLE_DAY_KEYS)
            updates = self._totals(self.pings.pings_covering(days))
            self.parts.restate(
                batch,
                lookup(updates, stale_days, VEHICLE_DAY_KEYS, "inner"),
                stale_days,
            )

    def _revise_trips(self, batch: str) -> None:
        changed_trip_ids = distinct_keys(self.parts.changes(batch), "trip_id")
        daily_totals = lookup(
            self.parts.read(), changed_trip_ids, ["trip_id"], "left_semi"
        )
        actuals = facts.trip_actuals(facts.combine_trip_totals(daily_totals))
        self.table.replace(
            batch, facts.attach_trip_plan(actuals, self.trips), changed_trip_ids
        )

    def _totals(self, pings: DataFrame) -> DataFrame:
        """Aggregate by trip and vehicle-day, keeping pings outside trips so every day has a row."""
        metrics = movement_metrics(pings, self.rules)
        dated_metrics = metrics.withColumn("date_id", date_key("event_timestamp"))
        return facts.trip_totals(dated_metrics, *VEHICLE_DAY_KEYS)


def _idle_margin_days(rules: Rules) -> int:
    """Return how many days away a ping can affect whether an excessive idle episode starts."""
    return math.ceil((rules.idle_alert_secs + rules.idle_gap_secs + 1) / SECS_PER_DAY)
