"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def explode_date_range(start_date: date, end_date: date, step: int = 1) -> Column:
    """Generate one row every ``step`` days from ``start_date`` to ``end_date``, inclusive."""
    offsets = F.sequence(F.lit(0), F.lit((end_date - start_date).days), F.lit(step))
    return F.explode(
        F.transform(offsets, lambda offset: F.date_add(F.lit(start_date), offset))
    )


def epoch_hour(timestamp_col: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp_col) / 3600)


def utc_hour(timestamp_col: Column | str) -> Column:
    return F.timestamp_seconds(epoch_hour(timestamp_col) * 3600)


def utc_day(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(epoch_hour(timestamp_col) / 24).cast("int"))
