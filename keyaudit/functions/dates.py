"""Calendar days and months of a timestamp in UTC, whatever time zone the session uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def utc_date(column: str) -> Column:
    """The UTC calendar day of a timestamp column; null for null."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / _DAY).cast("int"))


def utc_month(column: str) -> Column:
    """The first day of a timestamp's UTC calendar month; null for null."""
    return F.trunc(utc_date(column), "month")
