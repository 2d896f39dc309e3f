"""Multi-week forecast of daily encounter volume per department."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    element_at,
    explode,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardstar.functions.dates import date_literal, as_date, explode_days, iso_weekday
from wardstar.operators.relational import join_totals, all_not_null
from wardstar.sources.files import materialize
from wardstar.sources.hospital import DEPARTMENTS, ENCOUNTERS
from wardstar.sources.readers import Source, open_source

# Use whole weeks so that every weekday is weighted equally.
LEVEL_DAYS = 28
YEAR_DAYS = 364

# Prior strengths, in encounters, for shrinking toward the hospital-wide weekday profile and a seasonal factor of 1.
WEEKDAY_PRIOR = 100
SEASON_PRIOR = 500


def encounter_volume_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily encounter counts per department, starting at `first_day`.

    The forecast is the hospital's expected weekly volume, times the department's share of all
    encounters, times that weekday's share of the department's week. It uses only data before `first_day`.
    """
    tables = open_source(spark, source)
    departments = tables.read(DEPARTMENTS).select("department_id")
    daily_counts = (
        tables.read(ENCOUNTERS)
        .where(all_not_null("encounter_date"))
        .groupBy("department_id", as_date("encounter_date").alias("day"))
        .agg(count("*").alias("encounters"))
        .join(departments, "department_id", "left_semi")
    )
    daily_counts = materialize(daily_counts, "daily-volume")
    history = daily_counts.where(col("day") < date_literal(first_day))

    horizon = explode_days(
        date_literal(first_day), date_literal(first_day + timedelta(days - 1))
    )
    date_spine = departments.withColumn("day", horizon).withColumn(
        "weekday", iso_weekday("day")
    )
    date_spine = join_totals(date_spine, daily_counts, ["department_id", "day"])
    return join_totals(
        date_spine, _weekday_shares(history), ["department_id", "weekday"]
    ).select(
        "department_id",
        col("day").alias("forecast_date"),
        col("encounters").alias("actual_encounters"),
        (
            col("share") * zeroifnull(_forecast_weekly_volume(history, first_day, days))
        ).alias("forecast_encounters"),
    )


def _sum_encounters_if(condition: Column) -> Column:
    return F.sum(when(condition, col("encounters")).otherwise(0))


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Compute the `share` of the hospital's weekly volume for each department and weekday.

    Low-volume departments are smoothed toward the hospital-wide weekday profile.
    """
    weekdays = list(range(1, 8))
    weekday_counts = array(
        *(_sum_encounters_if(iso_weekday("day") == weekday) for weekday in weekdays)
    )
    profile = struct(
        weekday_counts.alias("by_weekday"), F.sum("encounters").alias("total")
    )
    department_weekdays = (
        history.groupBy("department_id")
        .agg(profile.alias("own"))
        .withColumn("hospital", history.agg(profile).scalar())
        .withColumn("weekday", explode(lit(weekdays)))
    )
    department_count, hospital_count = (
        element_at(f"{name}.by_weekday", col("weekday")) for name in ("own", "hospital")
    )
    department_total = col("own.total")
    hospital_total = col("hospital.total")
    weekday_share = (
        department_count + WEEKDAY_PRIOR * hospital_count / hospital_total
    ) / (department_total + WEEKDAY_PRIOR)
    return department_weekdays.select(
        "department_id",
        "weekday",
        (weekday_share * department_total / hospital_total).alias("share"),
    )


def _forecast_weekly_volume(history: DataFrame, first_day: date, days: int) -> Column:
    """Return the hospital's recent weekly volume, scaled by last year's change over the same weeks if available."""
    days_ago = datediff(date_literal(first_day), "day")
    level = (
        7
        * _sum_encounters_if(days_ago <= LEVEL_DAYS)
        / least(F.max(days_ago), lit(LEVEL_DAYS))
    )
    last_year_baseline = _sum_encounters_if(
        days_ago.between(YEAR_DAYS + 1, YEAR_DAYS + LEVEL_DAYS)
    )
    last_year_horizon = (
        _sum_encounters_if(days_ago.between(YEAR_DAYS - days + 1, YEAR_DAYS))
        * LEVEL_DAYS
        / days
    )
    seasonal_factor = when(
        F.max(days_ago) >= YEAR_DAYS + LEVEL_DAYS,
        (last_year_horizon + SEASON_PRIOR) / (last_year_baseline + SEASON_PRIOR),
    )
    return history.agg(level * seasonal_factor.otherwise(1.0)).scalar()
