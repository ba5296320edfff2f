"""Date and time arithmetic on UTC ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and give incorrect
results around DST transitions. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, column

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(column(timestamp).cast("date"), "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index, computed as ``year * 12 + month``."""
    return (F.year(date_col) * 12 + F.month(date_col)).cast("long")


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return F.add_months(
        F.expr("DATE '0000-01-01'"), (column(month_index) - 1).cast("int")
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return column(timestamp).cast("date").cast("timestamp_ntz") + seconds_interval(
        3600
    ) * F.hour(timestamp)


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", column(end) - column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return microseconds_between(start, end) / MICROSECONDS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated to an integer."""
    return (column(end) - column(start)).cast("long")


def epoch() -> Column:
    """Return the Unix epoch as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: Column | int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(seconds_between(epoch(), timestamp) / bucket_seconds)
