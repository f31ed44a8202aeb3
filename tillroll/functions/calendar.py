"""Calendar arithmetic on ``timestamp_ntz`` and ``date`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(ts: Column) -> Column:
    """The calendar date of a zone-less timestamp (no time-zone shift)."""
    return ts.cast("date")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (rounded down).

    From Jan 9 18:00 to Jan 11 12:00 this is 1, where ``datediff`` on the
    dates would say 2.  Computed on the zone-less values themselves (date
    difference, less one when the end's time of day is earlier), so no
    session time zone or daylight-saving shift can change it.
    """
    start_day, end_day = start.cast("date"), end.cast("date")
    start_clock = start - start_day.cast("timestamp_ntz")
    end_clock = end - end_day.cast("timestamp_ntz")
    return (F.datediff(end_day, start_day)
            - F.when(end_clock < start_clock, 1).otherwise(0)).cast("long")


def day_after(ts: Column) -> Column:
    """``ts`` plus exactly 24 hours, keeping the time of day."""
    return ts + F.expr("INTERVAL 1 DAY")


def invoice_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp: the partition key of month-partitioned tables
    (from the calendar date, so no time zone is involved)."""
    day = ts.cast("date")
    year, month = F.year(day), F.month(day)
    # formatting is slow (half as long as cleaning the line), so it is left to odd years
    padded = F.concat(F.substring((year + 10_000).cast("string"), 2, 4), F.lit("-"),
                      F.substring((month + 100).cast("string"), 2, 2))
    return F.when(year.between(0, 9999), padded).otherwise(F.format_string("%04d-%02d", year, month))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.  Built from its ISO text: a Python
    ``datetime`` literal would pass through the local time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
