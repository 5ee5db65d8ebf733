"""Clock and calendar expressions.

A service day runs from the cutoff hour (04:00) to just before the cutoff the next morning. Times after
midnight keep counting on a 28-hour clock, so a service day's seconds run 14400-100799. Timetable clocks
are text ``HH:MM:SS`` whose hours may pass 23; Spark's timestamp parser rejects those, so they are split
and summed instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_seconds(c) -> Column:
    """Seconds past midnight of an ``HH:MM:SS`` text; hours may exceed 23. NULL when malformed."""
    parts = F.split(F.trim(_col(c)), ":")
    h = parts.getItem(0).try_cast("int")
    m = parts.getItem(1).try_cast("int")
    s = parts.getItem(2).try_cast("int")
    return F.when(F.size(parts) == 3, h * 3600 + m * 60 + s)


def wall_clock_sec(ts) -> Column:
    """Second of the calendar day of a timestamp, with no 28-hour shift."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def service_date(ts, cutoff_hour: int = 4) -> Column:
    """Service day of a timestamp: its calendar date, or the day before when the hour is below the cutoff."""
    t = _col(ts)
    return F.date_sub(F.to_date(t), F.when(F.hour(t) < cutoff_hour, 1).otherwise(0))


def service_sec(ts, cutoff_hour: int = 4) -> Column:
    """Second on the 28-hour clock of the service day."""
    t = _col(ts)
    return wall_clock_sec(t) + F.when(F.hour(t) < cutoff_hour, 86400).otherwise(0)


def yyyymmdd_date(c) -> Column:
    """Date from a ``yyyyMMdd`` text, NULL when it does not parse."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit("yyyyMMdd")).cast("date")


def date_text(c) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.date_format(_col(c), "yyyyMMdd")


# Time-of-day bands on the 28-hour clock: (label, first second, last second); later seconds are 'SO'.
PERIOD_BANDS = (("MA", 14400, 21599), ("AM", 21600, 32399), ("HP", 32400, 55799), ("PM", 55800, 66599))
LATE_PERIOD = ("SO", 66600)


def time_period(sec) -> Column:
    """Band label of a 28-hour second; '' when below the first band or NULL."""
    s = _col(sec)
    expr = F.when(s >= LATE_PERIOD[1], F.lit(LATE_PERIOD[0]))
    for label, lo, hi in PERIOD_BANDS:
        expr = expr.when(s.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit(""))
