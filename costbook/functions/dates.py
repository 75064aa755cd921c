"""Helpers for accounting periods. A period is a month, represented by its first day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(period: date, months: int) -> date:
    """Shift a period by a number of months, which may be negative."""
    year, month = divmod(period.year * 12 + period.month - 1 + months, 12)
    return date(year, month + 1, 1)


def period_range(start: date, end: date) -> list[date]:
    """Return all periods from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the last period {end} lies before the first, {start}")
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [add_months(start, offset) for offset in range(num_months)]


def booked_to(period: date) -> Column:
    """Check whether a row's `ap_date` equals the period."""
    return F.col("ap_date") == period


def timestamp_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a time-zone-independent timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def in_periods(periods: Collection[date | None], column: str = "ap_date") -> Column:
    """Check whether `column` is in `periods`, where None matches null. Never evaluates to null."""
    matches = F.col(column).isNotNull() & F.col(column).isin(
        [period for period in periods if period]
    )
    return matches | F.col(column).isNull() if None in periods else matches


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp column to the first day of its calendar month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")
