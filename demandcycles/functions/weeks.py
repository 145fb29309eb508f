"""Calendar arithmetic. A week is identified by its Monday, and a cycle is a fixed number of weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52

# An annual date range, given as inclusive start and end (month, day) pairs. It may span the year boundary.
DayRange = tuple[tuple[int, int], tuple[int, int]]
DECEMBER: DayRange = ((12, 1), (12, 31))
HOLIDAYS: DayRange = ((12, 1), (1, 21))

_WEEK_DATE_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: 00:00:00)?\z"


def monday_of(day: date, week_offset: int = 0) -> date:
    """Return the Monday on or before ``day``, shifted by ``week_offset`` weeks."""
    return day + timedelta(days=-day.weekday(), weeks=week_offset)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_monday(date_col: Column | str) -> Column:
    """Return whether a date is a Monday, or null if the date is null."""
    return F.weekday(date_col) == 0


def invalid_week_reason(date_col: Column | str) -> Column:
    """Return the reason a date is not a valid week start (``null_week`` or ``not_monday``), or null if valid."""
    return F.when(F.isnull(date_col), "null_week").when(
        ~is_monday(date_col), "not_monday"
    )


def add_weeks(date_col: Column | str, weeks: Column | int) -> Column:
    """Add a whole number of weeks to a date."""
    return F.date_add(date_col, (F.lit(weeks) * 7).cast("int"))


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks between two Mondays; negative if ``end`` is before ``start``."""
    return (F.datediff(end, start) / 7).cast("int")


def week_sequence(start: Column | date, end: Column | date) -> Column:
    """Return an array of the Mondays from ``start`` to ``end`` inclusive; empty if there are none."""
    start = week_start(F.date_add(F.lit(start), 6))
    end = F.lit(end)
    return F.when(
        start <= end, F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array())


def parse_week(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with an optional ``00:00:00`` suffix. Return null for any other input."""
    return F.regexp_extract(text, _WEEK_DATE_PATTERN, 1).try_cast("date")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return a date's week start, plus the year, month and day of the date itself rather than of its ISO week."""
    return {
        "week_monday": week_start(date_col),
        "week_year": F.year(date_col),
        "week_month": F.month(date_col),
        "week_day": F.dayofmonth(date_col),
    }


def in_day_range(date_col: Column | str, day_range: DayRange) -> Column:
    """Return whether a date falls within an annual date range, inclusive of both ends."""
    start, end = (100 * month + day_of_month for month, day_of_month in day_range)
    month_day = 100 * F.month(date_col) + F.dayofmonth(date_col)
    if start <= end:
        return month_day.between(start, end)
    return (month_day >= start) | (month_day <= end)
