"""Lateness predicates and the event-time watermark for streaming pings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from odograph.functions.times import SECS_PER_HOUR, interval_seconds

MAX_DELAY_SECS = SECS_PER_HOUR


def _arrival_delay() -> Column:
    return col("received_at") - col("event_timestamp")


def is_timely() -> Column:
    """Return whether event time is within the allowed delay before or after arrival time."""
    return F.abs(_arrival_delay()) <= interval_seconds(MAX_DELAY_SECS)


def is_late() -> Column:
    """Return whether a ping arrived more than the allowed delay after its event time."""
    return _arrival_delay() > interval_seconds(MAX_DELAY_SECS)


def event_time_watermark() -> Column:
    """Return an aggregate expression for the earliest event time a future timely ping can have."""
    return F.max("received_at") - interval_seconds(MAX_DELAY_SECS)
