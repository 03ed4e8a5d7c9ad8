"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86_400


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds."""
    return seconds_between(_epoch(), timestamp)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return _epoch() + as_column(seconds).cast("interval second")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def floor_to(number: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    number = as_column(number)
    return number - F.pmod(number, F.lit(step))


def ceil_to(number: ColumnOrName, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    number = as_column(number)
    return number + F.pmod(-number, F.lit(step))


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period, such as the hour."""
    return from_epoch(floor_to(to_epoch(timestamp), period_seconds))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
