"""Calendar arithmetic on dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    explode,
    expr,
    lit,
    month,
    sequence,
    trunc,
    weekday,
    year,
)

from wardstar.functions.rows import explode_structs, make_struct


def as_date(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("date")


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal, allowing predicate pushdown on timestamp columns."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def add_days(col: Column, days: int) -> Column:
    """Add whole 24-hour days to a date or timestamp, preserving its type."""
    return col + expr(f"INTERVAL {days:d} DAYS")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is on an earlier day."""
    return datediff(as_date(end), as_date(start))


def month_start(col: Column | str) -> Column:
    return trunc(as_date(col), "month")


def week_start(col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(as_date(col), "week")


def iso_weekday(col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(as_date(col)) + 1


def period_number(col_name: str, days: int) -> Column:
    """Return the index of the `days`-day bucket containing the date, counted from the Unix epoch."""
    return expr(f"int(floor(unix_date(date(`{col_name}`)) / {days:d}))")


def date_key(col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    day = as_date(col)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key to a date without joining the date dimension; null for the Unknown key."""
    return expr(
        f"if({key_col} > 0, make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100), NULL)"
    )


def month_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key to the first day of its month; null for the Unknown key."""
    return expr(
        f"if({key_col} > 0, make_date({key_col} div 10000, {key_col} div 100 % 100, 1), NULL)"
    )


def explode_days(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end` inclusive, or no rows if either is null."""
    return explode(sequence(as_date(start), as_date(end)))


def explode_months(start: Column | str, end: Column | str) -> Column:
    """Generate one row per month start from `start` to `end` inclusive, or no rows if either is null."""
    return explode(
        sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
    )


def explode_periods(col: Column | str, *levels: str) -> Column:
    """Generate a (`period_level`, `period_start`) row per level, e.g. 'month', plus an 'all' row with a null start."""
    period_starts = {
        **{level: trunc(as_date(col), level) for level in levels},
        "all": lit(None).cast("date"),
    }
    return explode_structs(
        make_struct(period_level=level, period_start=start)
        for level, start in period_starts.items()
    )
