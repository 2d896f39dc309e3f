"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    month,
    monthname,
    quarter,
    weekofyear,
    year,
)

from wardstar.functions.dates import date_key, explode_days, iso_weekday
from wardstar.operators.relational import union_all
from wardstar.operators.temporal import date_span
from wardstar.sources.store import Draft
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.dimensions import build_unknown_member
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import DIM_DATE

WEEKEND_DAYS = (6, 7)


def table_spans(source: TableSource, tables: Iterable[Table]) -> list[DataFrame]:
    """Return the date span of each table that has date or timestamp columns."""
    date_columns_by_table = {
        table: [f.name for f in table.fields if f.type in ("date", "timestamp_ntz")]
        for table in tables
    }
    return [
        date_span(source.read(table), *columns)
        for table, columns in date_columns_by_table.items()
        if columns
    ]


def overall_span(spans: Iterable[DataFrame]) -> DataFrame:
    return date_span(union_all(spans), "first_day", "last_day")


def build_calendar(spans: Iterable[DataFrame]) -> DataFrame:
    """Build one row per day from the start of the earliest span to the end of the latest.

    The week is the ISO week while the year is the calendar year, so 2024-12-30 is in week 1 of 2024.
    """
    day = col("calendar_date")
    days = overall_span(spans).select(
        explode_days("first_day", "last_day").alias("calendar_date")
    )
    attributes = {
        "date_key": date_key(day),
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": monthname(day),
        "day_of_month": dayofmonth(day),
        "day_of_week": iso_weekday(day),
        "week_of_year": weekofyear(day),
        "is_weekend": iso_weekday(day).isin(*WEEKEND_DAYS),
    }
    return DIM_DATE.conform(days.withColumns(attributes))


def extend_calendar(draft: Draft, spans: Iterable[DataFrame]) -> None:
    """Extend the stored calendar to cover `spans` in addition to its existing dates."""
    existing_span = date_span(draft.create(DIM_DATE).read(DIM_DATE), "calendar_date")
    days = build_calendar([existing_span, *spans])
    if LoadOptions.of(draft).keep_unknown:
        days = days.unionByName(build_unknown_member(draft.spark, DIM_DATE))
    draft.replace(DIM_DATE, days)
