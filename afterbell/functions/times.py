"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

Spark's `date_trunc`, `unix_micros` and `timestampdiff` convert these timestamps through the session time zone,
which shifts them around daylight-saving transitions. Interval arithmetic does not, so this module uses it throughout.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

SESSION_OPEN = timedelta(hours=9, minutes=30)
SESSION_CLOSE = timedelta(hours=16)
MICROSECOND = timedelta(microseconds=1)

_BUCKET_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Convert `duration` to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return (seconds_between(start, end) * 1_000_000).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds from 1970-01-01 00:00:00 to `timestamp`, without time zone conversion."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`. Buckets span whole seconds and start at midnight."""
    seconds = (timestamp - expr(_BUCKET_ORIGIN)).cast("long")
    return floor(seconds / int(width.total_seconds()))


def slot_start(timestamp: Column, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its time bucket of the given `width`."""
    return expr(_BUCKET_ORIGIN) + interval(width) * time_bucket_index(timestamp, width)


def calendar_date(timestamp_col: str = "event_tm") -> Column:
    """Return the calendar date of a timestamp column, which may differ from the event's trade date."""
    return col(timestamp_col).cast("date")


def on_trade_date(time_of_day: timedelta) -> Column:
    """Return the timestamp at `time_of_day` on the row's `trade_dt`."""
    return col("trade_dt").cast("timestamp_ntz") + interval(time_of_day)
