"""Sessionization of events by inactivity gap.

Events in the same time bucket of ``gap_secs + 1`` seconds always belong to the same session, so
rows are pre-aggregated into one burst per key and bucket before any shuffle. The window that
merges bursts into sessions then sees a few hundred rows per key and day, whatever the event rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit

from odograph.functions.times import period_number, secs_between


def burst_no(time_col: str, gap_secs: int) -> Column:
    """Return the index of the time bucket containing ``time_col``, aliased as ``burst_no``."""
    return period_number(time_col, gap_secs + 1).alias("burst_no")


def aggregate_bursts(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_secs: int, *measures: Column
) -> DataFrame:
    """Aggregate ``start_time``, ``end_time`` and ``measures`` per key and ``burst_no``."""
    return df.groupBy(*keys, burst_no(time_col, gap_secs)).agg(
        F.min(time_col).alias("start_time"),
        F.max(time_col).alias("end_time"),
        *measures
    )


def flag_session_starts(
    spans: DataFrame, keys: Sequence[str], gap_secs: int
) -> DataFrame:
    """Add ``starts_session``, true for a key's first span and after any gap over ``gap_secs``."""
    preceding_window = _time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inactive_secs = secs_between(F.max("end_time").over(preceding_window), "start_time")
    return spans.withColumn(
        "starts_session", coalesce(inactive_secs > gap_secs, lit(True))
    )


def number_sessions(
    spans: DataFrame, keys: Sequence[str], gap_secs: int, output_col: str
) -> DataFrame:
    """Add a one-based session number per key as ``output_col``. Spans may overlap."""
    flagged = flag_session_starts(spans, keys, gap_secs)
    session_no = count_if("starts_session").over(_time_ordered_window(keys))
    return flagged.withColumn(output_col, session_no).drop("starts_session")


def session_span() -> list[Column]:
    """Return aggregates for a session's ``start_time``, ``end_time`` and ``duration_secs``."""
    start = F.min("start_time")
    end = F.max("end_time")
    return [
        start.alias("start_time"),
        end.alias("end_time"),
        secs_between(start, end).alias("duration_secs"),
    ]


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("start_time")
