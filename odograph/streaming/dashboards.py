"""Streaming jobs for live dashboards: latest positions, fleet activity and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    min_by,
    sequence,
    struct,
)

from odograph.functions.columns import sort_key
from odograph.functions.states import is_moving
from odograph.functions.times import (
    SECS_PER_HOUR,
    descending_time_key,
    period_number,
    period_start,
)
from odograph.operators.cleaning import (
    REQUIRED_PING_FIELDS,
    flag_faults,
    filter_valid_pings,
)
from odograph.operators.dimensions import deduplicate_vehicles, attach_vehicle_details
from odograph.primitives.joins import lookup
from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import BIGINT, DOUBLE, PING, TEXT, TIME, build_schema
from odograph.sources.inputs import Inputs
from odograph.sources.keyed_table import KeyedTable
from odograph.streaming.job import StreamingJob
from odograph.streaming.timeliness import is_late, is_timely

_OBSERVATION_SCHEMA = build_schema(
    step_no=BIGINT,
    vehicle_id=TEXT,
    customer_id=TEXT,
    speed_kmph=DOUBLE,
    folder_no=BIGINT,
)
_STEPS_PER_PARTITION = 288
_WINDOW_SCHEMA = build_schema(
    window_start=TIME,
    customer_id=TEXT,
    reporting_vehicles=BIGINT,
    moving_vehicles=BIGINT,
    max_speed=DOUBLE,
)
_HOURLY_QUALITY_SCHEMA = build_schema(
    received_hour=TIME,
    total_records=BIGINT,
    null_fields=BIGINT,
    null_speed=BIGINT,
    negative_speed=BIGINT,
    orphan_vehicles=BIGINT,
    late_records=BIGINT,
)


class LatestPositions(StreamingJob):
    """Track the latest valid ping for each vehicle, keeping one state row per vehicle."""

    output_mode = "update"

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        self.positions = KeyedTable(
            self.spark, f"{folder}/positions", PING, ["vehicle_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tiebreakers = [
            name for name in PING.names if name not in ("vehicle_id", "event_timestamp")
        ]
        latest_ping = min_by(
            struct(*PING.names),
            sort_key(descending_time_key("event_timestamp"), *tiebreakers),
        )
        by_vehicle = filter_valid_pings(stream_df, self.vehicles).groupBy("vehicle_id")
        return by_vehicle.agg(latest_ping.alias("ping")).select("ping.*")

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        self.positions.upsert(batch, batch_df)

    def read(self) -> DataFrame:
        return self.positions.read()


class FleetActivity(StreamingJob):
    """Compute exact counts of reporting and moving vehicles per customer over sliding windows.

    Each window lasts ``steps * step_secs`` seconds and slides by one step. Streaming aggregations
    do not support distinct counts, so each batch stores one observation per vehicle and step,
    and only the affected windows are recomputed from the stored observations.
    """

    step_secs = 300
    steps = 3

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        self.sightings = KeyedTable(
            self.spark,
            f"{folder}/sightings",
            _OBSERVATION_SCHEMA,
            ["step_no", "vehicle_id"],
            by="folder_no",
        )
        self.periods = KeyedTable(
            self.spark,
            f"{folder}/periods",
            _WINDOW_SCHEMA,
            ["window_start", "customer_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_timely()).select(*REQUIRED_PING_FIELDS, "speed_kmph")

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        observations_df = (
            filter_valid_pings(batch_df, self.vehicles)
            .groupBy(
                period_number("event_timestamp", self.step_secs).alias("step_no"),
                "vehicle_id",
            )
            .agg(F.max("speed_kmph").alias("speed_kmph"))
            .withColumn("folder_no", floor(col("step_no") / _STEPS_PER_PARTITION))
        )
        vehicles_df = deduplicate_vehicles(self.vehicles)
        self.sightings.append(
            batch, attach_vehicle_details(observations_df, vehicles_df, "customer_id")
        )
        first_step, last_step = (
            self.sightings.changes(batch)
            .agg(F.min("step_no"), F.max("step_no"))
            .first()
        )
        if first_step is not None:
            self.periods.upsert(
                batch, self._count_periods(first_step - self.steps + 1, last_step)
            )

    def read(self) -> DataFrame:
        return self.periods.read()

    def _count_periods(self, first_step: int, last_step: int) -> DataFrame:
        """Aggregate the windows that start at ``first_step`` through ``last_step``, inclusive."""
        step = col("step_no")
        end_step = last_step + self.steps - 1
        return (
            self.sightings.read(
                range(
                    first_step // _STEPS_PER_PARTITION,
                    end_step // _STEPS_PER_PARTITION + 1,
                )
            )
            .filter(step.between(first_step, end_step))
            .withColumn("_start", explode(sequence(step - self.steps + 1, step)))
            .filter(col("_start").between(first_step, last_step))
            .groupBy("_start", "customer_id", "vehicle_id")
            .agg(F.max("speed_kmph").alias("speed_kmph"))
            .groupBy(
                period_start("_start", self.step_secs).alias("window_start"),
                "customer_id",
            )
            .agg(
                count("*").alias("reporting_vehicles"),
                count_if(is_moving()).alias("moving_vehicles"),
                F.max("speed_kmph").alias("max_speed"),
            )
        )


class QualityMonitor(StreamingJob):
    """Count data quality failures per arrival hour, applying each check to all raw rows.

    Each batch's counts are added to the stored hourly totals, so a file is counted no matter how
    late it is ingested.
    """

    def __init__(
        self, folder: str, master_data: Inputs, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder, master_data, rules)
        self.hours = KeyedTable(
            self.spark, f"{folder}/hours", _HOURLY_QUALITY_SCHEMA, ["received_hour"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*REQUIRED_PING_FIELDS, "speed_kmph", "received_at")

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        hour = period_start(period_number("received_at", SECS_PER_HOUR), SECS_PER_HOUR)
        counts_df = (
            flag_faults(batch_df, self.vehicles)
            .groupBy(hour.alias("received_hour"))
            .agg(
                count("*").alias("total_records"),
                count_if("null_fields").alias("null_fields"),
                count_if("null_speed").alias("null_speed"),
                count_if("negative_speed").alias("negative_speed"),
                count_if("orphan_vehicle").alias("orphan_vehicles"),
                count_if(is_late()).alias("late_records"),
            )
        )
        existing_df = lookup(self.hours.read(), counts_df, self.hours.keys, "left_semi")
        sums = [F.sum(name).alias(name) for name in counts_df.columns[1:]]
        self.hours.upsert(
            batch, counts_df.union(existing_df).groupBy("received_hour").agg(*sums)
        )

    def read(self) -> DataFrame:
        return self.hours.read()
