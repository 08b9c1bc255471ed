"""Date and time parts as built-in Column expressions.

Instants are read in UTC regardless of the session time zone: hours and hour
differences are computed from epoch microseconds, not from local wall time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: Column | str | dt.date, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    end_c = F.lit(end) if isinstance(end, dt.date) else _col(end)
    return F.datediff(end_c, _col(start)).cast("long")


def years_between(end: Column | str | dt.date, start: Column | str) -> Column:
    """Calendar-year boundaries crossed: 31 December to 1 January is one year."""
    end_c = F.lit(end) if isinstance(end, dt.date) else _col(end)
    return (F.year(end_c) - F.year(_col(start))).cast("long")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("long")


def hours_between(later: Column | str | dt.datetime, earlier: Column | str) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down (negative if later is earlier)."""
    later_c = F.lit(later) if isinstance(later, dt.datetime) else _col(later)
    delta = F.unix_micros(later_c) - F.unix_micros(_col(earlier))
    return F.floor(delta / F.lit(_MICROS_PER_HOUR)).cast("long")


def day_of_week(d: Column | str) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(d)).cast("long")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday; false, not NULL, for a NULL date."""
    return F.coalesce(F.dayofweek(_col(d)).isin(1, 7), F.lit(False))


def sunday_week(d: Column | str) -> Column:
    """Week of year 0-53; week 1 starts on the year's first Sunday (like ``%U``)."""
    c = _col(d)
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("long")


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the date."""
    c = _col(d)
    return F.date_sub(c, F.dayofweek(c) - F.lit(1))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def date_labels(d: Column | str) -> dict[str, Column]:
    """Compact ``yyyyMMdd`` key, full month name and full day name."""
    c = _col(d)
    return {
        "date_key": F.date_format(c, "yyyyMMdd"),
        "month_name": F.date_format(c, "MMMM"),
        "day_name": F.date_format(c, "EEEE"),
    }
