"""Dates, ages and times of day.

Times of day are 100-nanosecond ticks since midnight, which keeps the seven
fraction digits of a ``time(7)`` value exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_SECOND = 10_000_000
TICKS_PER_HOUR = 3600 * TICKS_PER_SECOND
TICKS_PER_DAY = 24 * TICKS_PER_HOUR

# HH:mm, HH:mm:ss or HH:mm:ss.f with one to seven fraction digits.
TIME_PATTERN = r"^([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,7}))?)?$"

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(as_of) -> dt.datetime:
    """Normalise an ``as_of`` argument to a zone-free datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def parse_time_of_day(c) -> Column:
    """Text time of day as ticks since midnight; NULL when not a valid time."""
    t = _col(c)
    ok = t.rlike(TIME_PATTERN)
    hh = F.regexp_extract(t, TIME_PATTERN, 1).cast("long")
    mm = F.regexp_extract(t, TIME_PATTERN, 2).cast("long")
    ss = F.coalesce(F.regexp_extract(t, TIME_PATTERN, 4).try_cast("long"), F.lit(0))
    frac = F.rpad(F.regexp_extract(t, TIME_PATTERN, 6), 7, "0").cast("long")
    ticks = ((hh * 60 + mm) * 60 + ss) * TICKS_PER_SECOND + frac
    valid = ok & (hh <= 23) & (mm <= 59) & (ss <= 59)
    return F.when(valid, ticks)


def format_ticks(c) -> Column:
    """Ticks since midnight as HH:mm:ss.fffffff; hours may exceed 23."""
    t = _col(c)
    hh = F.floor(t / TICKS_PER_HOUR)
    rest = t - hh * TICKS_PER_HOUR
    mm = F.floor(rest / (60 * TICKS_PER_SECOND))
    rest = rest - mm * 60 * TICKS_PER_SECOND
    ss = F.floor(rest / TICKS_PER_SECOND)
    frac = rest - ss * TICKS_PER_SECOND
    return F.format_string("%02d:%02d:%02d.%07d", hh, mm, ss, frac)


def valid_ticks(c) -> Column:
    """True for a time of day within one day."""
    t = _col(c)
    return (t >= 0) & (t < TICKS_PER_DAY)


def age_in_years(birth, on) -> Column:
    """Whole years from ``birth`` to ``on``; a 29 February birthday turns on 28 February."""
    b, d = _col(birth), _col(on)
    years = F.year(d) - F.year(b)
    # add_months clamps to the month's last day, so 29 Feb + n years is 28 Feb.
    return F.when(F.add_months(b, years * 12) > d, years - 1).otherwise(years)
