"""Parsing for the two feed date formats, and calendar-month arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class DateFormat(Enum):
    """Supported date formats. Each value is the regex that a date string must match."""

    ISO = r"^(?!0000)\d{4}-\d\d-\d\d\z"
    DAY_FIRST = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"

    def spellings(self, day: date) -> set[str]:
        """Return all string representations of ``day`` in this format."""
        if self is DateFormat.ISO:
            return {day.isoformat()}
        return {
            f"{day.day:0{day_digits}}/{day.month:0{month_digits}}/{day.year:04}"
            for day_digits in (1, 2)
            for month_digits in (1, 2)
        }


def matches_any_date(
    column: str, date_format: DateFormat, dates: Iterable[date]
) -> Column:
    """Return whether a date string matches any of ``dates``.

    Comparing against string literals instead of parsing enables predicate pushdown,
    so the Parquet scan can skip row groups from other months.
    """
    literals = sorted(
        f"'{date_str}'" for day in dates for date_str in date_format.spellings(day)
    )
    return (
        F.expr(f"`{column}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )


def convert_date(column: str, date_format: DateFormat) -> Column:
    """Cast a string to a date, assuming it already matches ``date_format``."""
    date_expr = f"`{column}`"
    if date_format is DateFormat.DAY_FIRST:
        day = f"substring_index({date_expr}, '/', 1)"
        month = f"substring_index(substring_index({date_expr}, '/', 2), '/', -1)"
        year = f"substring_index({date_expr}, '/', -1)"
        date_expr = f"concat_ws('-', {year}, {month}, {day})"
    return F.expr(f"try_cast({date_expr} AS DATE)")


def parse_date(column: str, date_format: DateFormat = DateFormat.ISO) -> Column:
    """Parse a date string, returning null unless it is a valid date that exactly matches ``date_format``."""
    return F.when(
        F.rlike(column, F.lit(date_format.value)), convert_date(column, date_format)
    )


def month_index(column: str) -> Column:
    """Return a sequential month index for a date, where consecutive months differ by one."""
    return F.expr(f"year(`{column}`) * 12 + month(`{column}`)")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def month_sequence(start: str, end: str) -> Column:
    """Return the month-start dates from the month of ``start`` through ``end``, or null if there are none."""
    first_month = F.trunc(start, "month")
    return F.when(
        first_month <= F.col(end),
        F.sequence(first_month, end, F.expr("INTERVAL 1 MONTH")),
    )
