"""UTC calendar parts of a timestamp, computed from epoch microseconds.

These do not depend on the session time zone, so a day or hour means the
same UTC span on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_floor(col: str | Column, unit_micros: int) -> Column:
    """The start of the epoch-aligned span of ``unit_micros`` holding the time."""
    m = F.unix_micros(_c(col))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_hour(col: str | Column) -> Column:
    return utc_floor(col, MICROS_PER_HOUR)


def utc_date(col: str | Column) -> Column:
    m = F.unix_micros(_c(col))
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(col: str | Column) -> Column:
    m = F.unix_micros(_c(col))
    return (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds with microsecond fractions."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))
