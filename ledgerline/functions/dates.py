"""Date and time expressions.

Anything that reads the clock takes an ``as_of`` value instead, so a report
can be rerun for a past day and gives the same answer every time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_bounds(as_of: dt.datetime | dt.date) -> tuple[dt.date, dt.date]:
    """First day of ``as_of``'s year and first day of the next year."""
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)


def in_year_of(c: str | Column, as_of: dt.datetime | dt.date) -> Column:
    """``YEAR(c) = YEAR(as_of)`` written as a half-open range on the bare column,
    so the Parquet scan can skip row groups and partitions outside it."""
    lo, hi = year_bounds(as_of)
    col = _col(c)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it when it is compared with TIMESTAMP_NTZ columns.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clock(as_of: dt.datetime) -> dict[str, Column]:
    """``NOW()``, ``CURDATE()`` and ``CURTIME()`` for a run time given as ``as_of``."""
    return {"now": ntz(as_of), "current_date": F.lit(as_of.date()),
            "current_time": F.lit(as_of.strftime("%H:%M:%S"))}


def month_name(c: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_col(c), "MMMM")


def day_name(c: str | Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(_col(c), "EEEE")


def minus_years(c: str | Column, years: int) -> Column:
    """Date or timestamp minus whole years; 29 February becomes 28 February."""
    return _col(c) - F.make_ym_interval(F.lit(years))


def utc_wall_time(c: str | Column) -> Column:
    """A TIMESTAMP (an instant) as its UTC wall-clock TIMESTAMP_NTZ.

    Computed from microseconds since the epoch, so the session time zone
    plays no part.
    """
    micros = F.unix_micros(_col(c)).cast("decimal(20,0)")
    seconds = (micros / F.lit(1000000)).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
