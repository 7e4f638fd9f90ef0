"""Calendar helpers on UTC timestamps and dates (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def date_parts(c) -> dict[str, Column]:
    """Year, month and weekday (Sunday 1 to Saturday 7) as 64-bit integers."""
    d = _col(c)
    return {
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "day_of_week": F.dayofweek(d).cast("bigint"),
    }


def age_years(birth, as_of) -> Column:
    """Year boundaries crossed from birth to as_of (not birthdays passed)."""
    return (F.year(_col(as_of)) - F.year(_col(birth))).cast("bigint")


def days_since(start, as_of) -> Column:
    """Calendar days from the UTC date of start to as_of."""
    return F.datediff(_col(as_of), F.to_date(_col(start))).cast("bigint")
