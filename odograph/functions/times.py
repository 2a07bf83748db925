"""Duration and calendar key expressions for TIMESTAMP_NTZ columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    make_date,
    month,
    year,
)

from odograph.functions.columns import ColumnOrName, to_column

SECS_PER_MINUTE = 60
SECS_PER_HOUR = 3600
SECS_PER_DAY = 86400

# A midnight before any real timestamp, so truncating fractional seconds always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_seconds(secs: Column | int) -> Column:
    """Return an interval of ``secs`` seconds."""
    return expr("INTERVAL 1 SECOND") * secs


def to_whole_secs(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since `_ORIGIN`, truncating fractional seconds."""
    return (to_column(timestamp) - expr(_ORIGIN)).cast("long")


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a value that sorts later timestamps first, for keys with mixed sort directions."""
    return expr(_ORIGIN) - to_column(timestamp)


def period_number(timestamp: ColumnOrName, period_secs: int) -> Column:
    """Return the index of the period containing ``timestamp``, counted from a midnight origin."""
    return floor(to_whole_secs(timestamp) / period_secs)


def period_start(period_index: ColumnOrName, period_secs: int) -> Column:
    """Return the start timestamp of a period indexed by `period_number`."""
    return expr(_ORIGIN) + interval_seconds(to_column(period_index) * period_secs)


def secs_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries from ``start`` to ``end``: 00.9 to 01.1 is one second."""
    return to_whole_secs(end) - to_whole_secs(start)


def exact_secs_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(20, 6)").cast("double")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(timestamp).cast("date")


def date_key(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to an integer yyyyMMdd date key."""
    day = date_of(timestamp)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an integer yyyyMMdd date key to a date."""
    key = to_column(key)
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def weekday_key(timestamp: ColumnOrName) -> Column:
    """Return the warehouse weekday key: -1 for Sunday, 0 for Monday up to 5 for Saturday."""
    return (dayofweek(date_of(timestamp)) - 2).cast("long")


def hour_key(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return hour(timestamp).cast("long")
