"""Reports on length of stay, bed occupancy and episodes of care."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    year,
)

from wardstar.functions.clinical import is_inpatient
from wardstar.functions.dates import date_from_key, as_date, explode_days
from wardstar.functions.numbers import MONEY_TOTAL_TYPE
from wardstar.functions.rows import explode_structs, make_struct
from wardstar.operators.relational import join_totals, all_not_null
from wardstar.operators.temporal import date_span, sessionize, with_date_span
from wardstar.sources.hospital import BILLING, DEPARTMENTS, ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.warehouse.dimensions import with_label
from wardstar.warehouse.encounters import with_measures
from wardstar.warehouse.options import ENCOUNTERS_ONLY
from wardstar.warehouse.schema import FACT_ENCOUNTERS, SPECIALTY
from wardstar.warehouse.star import open_star


def length_of_stay_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize inpatient length of stay by specialty and year, with the exact median and 90th percentile.

    Lengths are whole days, so percentiles are computed from a histogram to avoid sorting each group's stays.
    """
    star = open_star(spark, source, ENCOUNTERS_ONLY)
    keys = ["specialty_name", "year"]
    stay_days = col("length_of_stay_days")
    histogram = (
        with_label(
            star.read(FACT_ENCOUNTERS).where("is_inpatient_flag"), star, SPECIALTY
        )
        .withColumn("year", year(date_from_key("encounter_date_key")).cast("smallint"))
        .groupBy(*keys, stay_days)
        .agg(
            count(stay_days).alias("discharged"),
            count_if(stay_days.isNull()).alias("open"),
        )
    )
    group_window = Window.partitionBy(*keys)
    discharged_count = F.sum("discharged")

    def percentile(pct: int) -> Column:
        return F.min(when(100 * col("so_far") >= pct * col("in_group"), stay_days))

    return (
        histogram.withColumns(
            {
                "so_far": discharged_count.over(group_window.orderBy(stay_days)),
                "in_group": discharged_count.over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(
            discharged_count.alias("discharged_stays"),
            F.sum("open").alias("open_stays"),
            try_divide(F.sum(stay_days * col("discharged")), discharged_count).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(stay_days).alias("max_days"),
        )
    )


def department_daily_census(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each department's nightly inpatient census and occupancy as a percentage of capacity.

    The census is a running sum of +1 on each admission date and -1 on each discharge date, so the
    cost does not grow with length of stay.
    """
    tables = open_source(spark, source)
    keys = ["department_id", "census_date"]
    encounters = tables.read(ENCOUNTERS)
    end_date = when(
        all_not_null("discharge_date"),
        as_date(greatest("encounter_date", "discharge_date")),
    )
    admission_event = make_struct(
        census_date=as_date("encounter_date"),
        admissions=1,
        beds=1,
        open=end_date.isNull().cast("int"),
    )
    discharge_event = make_struct(census_date=end_date, admissions=0, beds=-1, open=0)
    daily_deltas = (
        encounters.where(is_inpatient() & all_not_null("encounter_date"))
        .select("department_id", explode_structs([admission_event, discharge_event]))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("admissions", "beds", "open")))
    )
    departments = with_date_span(
        tables.read(DEPARTMENTS), date_span(encounters, "encounter_date")
    )
    date_spine = departments.withColumn(
        "census_date", explode_days("first_day", "last_day")
    )

    cumulative_window = Window.partitionBy("department_id").orderBy("census_date")
    occupied_beds = F.sum("beds").over(cumulative_window)
    return join_totals(date_spine, daily_deltas, keys).select(
        *keys,
        "admissions",
        occupied_beds.alias("occupied_beds"),
        F.sum("open").over(cumulative_window).alias("open_stays"),
        when(col("capacity") > 0, 100 * occupied_beds / col("capacity")).alias(
            "occupancy_pct"
        ),
    )


def care_episodes(spark: SparkSession, source: Source, gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's encounters into episodes of care, splitting on gaps longer than `gap_days`."""
    tables = open_source(spark, source)
    encounters = tables.read(ENCOUNTERS).where(
        all_not_null("patient_id", "encounter_date")
    )
    intervals = with_measures(encounters, tables, [BILLING]).withColumns(
        {
            "episode_start": col("encounter_date"),
            "episode_end": greatest("encounter_date", "discharge_date"),
        }
    )
    measures = {
        "encounter_count": lit(1),
        "inpatient_count": when(is_inpatient(), 1).otherwise(0),
        "total_allowed_amount": col("total_allowed_amount"),
    }
    return (
        sessionize(
            intervals,
            ["patient_id"],
            "episode_start",
            "episode_end",
            gap_days,
            measures,
        )
        .withColumnRenamed("session_no", "episode_no")
        .withColumn(
            "total_allowed_amount", col("total_allowed_amount").cast(MONEY_TOTAL_TYPE)
        )
    )
