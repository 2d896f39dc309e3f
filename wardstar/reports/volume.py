"""Encounter and procedure volume reports by period, specialty, department and age group."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    weekofyear,
    zeroifnull,
)

from wardstar.functions.clinical import EMERGENCY
from wardstar.functions.dates import (
    date_from_key,
    iso_weekday,
    month_from_key,
    month_start,
    week_start,
)
from wardstar.functions.numbers import total
from wardstar.operators.relational import (
    join_totals,
    all_not_null,
    sort_in_single_partition,
)
from wardstar.reports.joins import with_specialty
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import TableSource
from wardstar.warehouse import schema
from wardstar.warehouse.calendar import WEEKEND_DAYS
from wardstar.warehouse.dimensions import with_label, with_natural_keys
from wardstar.warehouse.encounters import COUNT_MEASURES, TOTAL_MEASURES
from wardstar.warehouse.options import (
    ALL_MEASURES,
    DEFAULT_LOAD_DATE,
    ENCOUNTERS_ONLY,
    REVENUE_ONLY,
)
from wardstar.warehouse.star import (
    read_bridge_for_join,
    open_mart,
    open_star,
    read_date_range,
)

MONTHLY_GROUP_COLUMNS = ("month_start", "specialty_name", "encounter_type")


def monthly_encounters_source(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters and unique patients by month, specialty and type from the normalized tables."""
    tables = open_source(spark, source)
    return _count_by_month(
        with_monthly_group(tables.read(ENCOUNTERS), tables), "patient_id"
    )


def monthly_encounters_star(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count encounters and unique patients by month, specialty and type from the stored fact table.

    `first_day` and `last_day` restrict the report to encounters in that date range.
    """
    required_tables = (
        schema.FACT_ENCOUNTERS,
        schema.DIM_SPECIALTY,
        schema.DIM_ENCOUNTER_TYPE,
    )
    counts = count_facts_by_month(
        open_mart(spark, source, ENCOUNTERS_ONLY, *required_tables), first_day, last_day
    )
    return counts.selectExpr(
        "smallint(year(month_start)) AS year",
        "smallint(month(month_start)) AS month",
        "*",
    )


def with_monthly_group(encounters: DataFrame, source: TableSource) -> DataFrame:
    return with_specialty(encounters, source).withColumn(
        "month_start", month_start("encounter_date")
    )


def count_facts_by_month(
    star: TableSource, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    facts = with_label(
        read_date_range(star, schema.FACT_ENCOUNTERS, first_day, last_day),
        star,
        schema.SPECIALTY,
    )
    facts = with_natural_keys(facts, star, schema.ENCOUNTER_TYPE)
    return _count_by_month(
        facts.withColumn("month_start", month_from_key("encounter_date_key")),
        "patient_key",
    )


def _count_by_month(encounters: DataFrame, patient_column: str) -> DataFrame:
    count_exprs = count("*").alias("total_encounters"), count_distinct(
        patient_column
    ).alias("unique_patients")
    return sort_in_single_partition(
        encounters.groupBy(*MONTHLY_GROUP_COLUMNS).agg(*count_exprs),
        *map(asc_nulls_last, MONTHLY_GROUP_COLUMNS),
    )


def encounters_per_month(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Count encounters in the earliest `months` months, as a quick check of a new load's date distribution."""
    return (
        open_source(spark, source)
        .read(ENCOUNTERS)
        .groupBy(month_start("encounter_date").alias("month_start"))
        .agg(count("*").alias("encounter_count"))
        .orderBy(asc_nulls_last("month_start"))
        .limit(months)
    )


def department_slice(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate every measure in the stored fact table by the encounter's department and year."""
    star = open_mart(
        spark, source, ALL_MEASURES, schema.FACT_ENCOUNTERS, schema.DIM_DEPARTMENT
    )
    year = F.year(date_from_key("encounter_date_key")).cast("smallint")
    return (
        star.read(schema.FACT_ENCOUNTERS)
        .join(star.read(schema.DIM_DEPARTMENT), "department_key")
        .groupBy("department_id", year.alias("year"), "department_name")
        .agg(
            count("*").alias("total_encounters"),
            count_if("is_inpatient_flag").alias("inpatient_encounters"),
            count_distinct("patient_key").alias("unique_patients"),
            zeroifnull(F.sum("length_of_stay_days")).alias("stay_days"),
            *(F.sum(name).alias(name) for name in COUNT_MEASURES.values()),
            *(total(name).alias(name) for name in TOTAL_MEASURES),
        )
    )


def weekly_procedure_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count procedures, weekend procedures and unique patients by CPT code and ISO week, using the procedure bridge."""
    star = open_star(
        spark, source, replace(ENCOUNTERS_ONLY, bridges=(schema.PROCEDURES,))
    )
    dated_procedures = read_bridge_for_join(star, schema.PROCEDURES).where(
        all_not_null("procedure_date_key")
    )
    procedure_date = date_from_key("procedure_date_key")
    return (
        with_label(dated_procedures, star, schema.PROCEDURE)
        .join(star.read(schema.FACT_ENCOUNTERS), "encounter_key")
        .groupBy(week_start(procedure_date).alias("week_start"), "cpt_code")
        .agg(
            weekofyear(week_start(procedure_date))
            .cast("smallint")
            .alias("week_of_year"),
            count("*").alias("procedure_count"),
            count_if(iso_weekday(procedure_date).isin(*WEEKEND_DAYS)).alias(
                "weekend_count"
            ),
            count_distinct("patient_key").alias("unique_patients"),
        )
    )


def utilization_by_age_group(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Compute utilization and revenue by age group and gender, including patients with no encounters.

    Ages are as of `load_date`, unless `source` is a loaded warehouse, in which case its stored ages are used.
    """
    star = open_star(spark, source, replace(REVENUE_ONLY, load_date=load_date))
    count_exprs = {
        "total_encounters": count("*"),
        "inpatient_encounters": count_if("is_inpatient_flag"),
        "er_encounters": count_if(col("encounter_type") == EMERGENCY),
    }
    revenue = total("total_allowed_amount").alias("total_allowed_amount")
    patient_totals = (
        with_natural_keys(
            star.read(schema.FACT_ENCOUNTERS), star, schema.ENCOUNTER_TYPE
        )
        .groupBy("patient_key")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()), revenue)
    )
    return (
        join_totals(star.read(schema.DIM_PATIENT), patient_totals, ["patient_key"])
        .groupBy("age_group", "gender")
        .agg(
            count("*").alias("patient_count"),
            count_if(col("total_encounters") > 0).alias("active_patients"),
            *(F.sum(name).alias(name) for name in count_exprs),
            revenue,
        )
        .withColumn(
            "encounters_per_1000", 1000 * col("total_encounters") / col("patient_count")
        )
    )
