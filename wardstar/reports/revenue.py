"""Revenue reports. Revenue is the allowed amount of claims in any status, including denials and reversals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    explode,
    lag,
    lit,
    months_between,
    row_number,
    try_divide,
    when,
    year,
    zeroifnull,
)

from wardstar.functions.dates import (
    explode_months,
    explode_periods,
    month_from_key,
    month_start,
)
from wardstar.functions.numbers import MONEY_TOTAL_TYPE, int_div, percent, total
from wardstar.operators.relational import (
    join_null_safe,
    all_not_null,
    sort_in_single_partition,
)
from wardstar.operators.sizing import estimate_task_count
from wardstar.operators.temporal import date_span, with_date_span
from wardstar.reports.joins import (
    claims_by_specialty,
    corrected_claims,
    sum_claims_by_month_and_specialty,
    sum_per_encounter,
)
from wardstar.sources.files import materialize
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.warehouse import schema
from wardstar.warehouse.claims import load_claim_fact
from wardstar.warehouse.dimensions import with_label, with_natural_keys
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import REVENUE_ONLY, LoadOptions
from wardstar.warehouse.star import (
    StarView,
    read_bridge_for_join,
    open_mart,
    open_star,
    get_sizing_rows,
    read_date_range,
)


def monthly_revenue_source(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and claim counts by specialty and claim month from the normalized tables."""
    tables = open_source(spark, source)
    measures = {"total_allowed_amount": col("allowed_amount"), "total_claims": lit(1)}
    monthly_totals = sum_claims_by_month_and_specialty(
        tables.read(BILLING), tables, measures
    )
    revenue = col("total_allowed_amount").cast(MONEY_TOTAL_TYPE)
    return _sort_by_month_and_revenue(
        monthly_totals.withColumn("total_allowed_amount", revenue)
    )


def monthly_revenue_star(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate revenue and claim counts by specialty and encounter month from the fact table's stored totals.

    `first_day` and `last_day` restrict the report to encounters in that date range.
    """
    star = open_mart(
        spark, source, REVENUE_ONLY, schema.FACT_ENCOUNTERS, schema.DIM_SPECIALTY
    )
    monthly_totals = (
        read_date_range(star, schema.FACT_ENCOUNTERS, first_day, last_day)
        .groupBy(
            month_from_key("encounter_date_key").alias("month_start"), "specialty_key"
        )
        .agg(
            F.sum("total_allowed_amount").alias("allowed"),
            F.sum("claim_count").alias("claims"),
        )
    )
    return _sort_by_month_and_revenue(
        with_label(monthly_totals, star, schema.SPECIALTY)
        .coalesce(1)
        .groupBy("month_start", "specialty_name")
        .agg(
            total("allowed").alias("total_allowed_amount"),
            F.sum("claims").alias("total_claims"),
        )
    )


def monthly_revenue_by_claim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and claim counts by specialty, status and claim month from the claim fact table.

    Grouping by claim month aligns the star schema with the normalized report. If `source` is not a
    warehouse, the claim fact table is loaded first.
    """
    star = open_star(spark, source, REVENUE_ONLY)
    if isinstance(star, StarView):
        star = load_claim_fact(
            stage_load(spark, source, REVENUE_ONLY), star.source
        ).publish()
    claims = with_label(star.read(schema.FACT_CLAIMS), star, schema.SPECIALTY)
    return _sort_by_month_and_revenue(
        with_natural_keys(claims, star, schema.CLAIM_STATUS)
        .groupBy(
            month_from_key("claim_date_key").alias("month_start"),
            "specialty_name",
            "claim_status",
        )
        .agg(
            total("allowed_amount").alias("total_allowed_amount"),
            count("*").alias("total_claims"),
        )
    )


def _sort_by_month_and_revenue(revenue: DataFrame) -> DataFrame:
    return sort_in_single_partition(
        revenue, asc_nulls_last("month_start"), desc_nulls_first("total_allowed_amount")
    )


def revenue_calendar_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the fact table by month, quarter, year and all time, per specialty and overall (null specialty name)."""
    star = open_star(spark, source, REVENUE_ONLY)
    patient_totals = (
        with_label(star.read(schema.FACT_ENCOUNTERS), star, schema.SPECIALTY)
        .groupBy(
            "patient_key",
            "specialty_name",
            month_from_key("encounter_date_key").alias("month_start"),
        )
        .agg(
            count("*").alias("encounters"),
            F.sum("claim_count").alias("claims"),
            F.sum("total_allowed_amount").alias("allowed"),
        )
        # Co-locate each patient's few rows so the 8x fan-out below is partially aggregated before any shuffle.
        .repartition(
            estimate_task_count(
                get_sizing_rows(star, schema.FACT_ENCOUNTERS), fan_out=8
            ),
            "patient_key",
        )
    )
    return (
        patient_totals.select(
            "*", explode_periods("month_start", "month", "quarter", "year")
        )
        .withColumn("specialty_name", explode(array("specialty_name", lit(None))))
        .groupBy("period_level", "period_start", "specialty_name")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            count_distinct("patient_key").alias("unique_patients"),
            F.sum("claims").alias("total_claims"),
            total("allowed").alias("total_allowed_amount"),
        )
    )


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by specialty for every claim month, with prior-month, prior-year and year-to-date amounts."""
    tables = open_source(spark, source)
    keys = ["specialty_name", "month_start"]
    claims = tables.read(BILLING).where(all_not_null("claim_date"))
    amount = col("allowed_amount")
    monthly_totals = sum_claims_by_month_and_specialty(
        claims, tables, {"allowed_amount": amount}
    )
    monthly_totals = materialize(
        monthly_totals.withColumn("allowed_amount", amount.cast(MONEY_TOTAL_TYPE)),
        "monthly-revenue",
    )

    specialties = with_date_span(
        monthly_totals.select("specialty_name").distinct(),
        date_span(monthly_totals, "month_start"),
    )
    month_spine = specialties.select(
        "specialty_name", explode_months("first_day", "last_day").alias("month_start")
    )
    zero_filled = join_null_safe(month_spine, monthly_totals, keys, "left").withColumn(
        "allowed_amount", zeroifnull("allowed_amount")
    )

    specialty_window = Window.partitionBy("specialty_name").orderBy("month_start")
    ytd_window = Window.partitionBy("specialty_name", year("month_start")).orderBy(
        "month_start"
    )
    previous_amount = lag(amount, 1).over(specialty_window)
    return zero_filled.select(
        *keys,
        amount,
        previous_amount.alias("previous_month_amount"),
        lag(amount, 12).over(specialty_window).alias("previous_year_amount"),
        F.sum(amount)
        .over(ytd_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("year_to_date_amount"),
        try_divide(
            100 * (amount - previous_amount).cast("double"), F.abs(previous_amount)
        ).alias("change_pct"),
    )


def claim_status_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize current claims by specialty and status: count, amounts and share of the specialty's claims."""
    tables = open_source(spark, source)
    measures = {
        "claims": lit(1),
        "charged": col("claim_amount"),
        "allowed": col("allowed_amount"),
    }
    status_totals = (
        claims_by_specialty(
            sum_per_encounter(corrected_claims(tables), "claim_status", measures),
            tables,
        )
        .groupBy("specialty_name", "claim_status")
        .agg(
            F.sum("claims").alias("claim_count"),
            total("charged").alias("total_claim_amount"),
            total("allowed").alias("total_allowed_amount"),
        )
    )
    specialty_claim_count = F.sum("claim_count").over(
        Window.partitionBy("specialty_name")
    )
    return status_totals.withColumn(
        "claim_share_pct", percent(col("claim_count"), specialty_claim_count)
    )


def claim_lag_triangle(spark: SparkSession, source: Source) -> DataFrame:
    """Build a lag triangle of current claims: cumulative revenue by encounter month and claim lag in months."""
    tables = open_source(spark, source)
    encounter_month = month_start("encounter_date")
    lag_months = months_between("claim_month", encounter_month).cast("int")
    measures = {"claims": lit(1), "allowed": col("allowed_amount")}
    lag_totals = (
        sum_per_encounter(
            corrected_claims(tables),
            month_start("claim_date").alias("claim_month"),
            measures,
        )
        .join(tables.read(ENCOUNTERS), "encounter_id")
        .where(all_not_null("claim_month", "encounter_date"))
        .groupBy(
            encounter_month.alias("encounter_month"), lag_months.alias("lag_months")
        )
        .agg(
            F.sum("claims").alias("claim_count"),
            total("allowed").alias("allowed_amount"),
        )
    )
    month_window = Window.partitionBy("encounter_month")
    cumulative_amount = F.sum("allowed_amount").over(month_window.orderBy("lag_months"))
    return lag_totals.withColumns(
        {
            "cumulative_amount": cumulative_amount.cast(MONEY_TOTAL_TYPE),
            "completion_ratio": try_divide(
                cumulative_amount.cast("double"),
                F.sum("allowed_amount").over(month_window),
            ),
        }
    )


def revenue_by_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each encounter's revenue evenly across its diagnoses, reconciling exactly to the fact table.

    Remainder cents go to the primary diagnosis. Encounters without diagnoses are grouped under a null code.
    """
    star = open_star(
        spark, source, LoadOptions(measures=(BILLING,), bridges=(schema.DIAGNOSES,))
    )
    num_partitions = estimate_task_count(
        *(
            get_sizing_rows(star, table)
            for table in (schema.FACT_ENCOUNTERS, schema.BRIDGE_DIAGNOSES)
        )
    )
    # The bridge has one row per encounter and diagnosis, so the number of codes bounds each window partition.
    encounter_window = Window.partitionBy("encounter_key")
    sequence_window = encounter_window.orderBy(
        asc_nulls_last("diagnosis_sequence"), "diagnosis_id"
    )
    encounter_diagnoses = (
        read_bridge_for_join(star, schema.DIAGNOSES)
        .join(star.read(schema.DIM_DIAGNOSIS), "diagnosis_key")
        .repartition(num_partitions, "encounter_key")
        .withColumns(
            {
                "links": count("*").over(encounter_window),
                "position": row_number().over(sequence_window),
            }
        )
    )
    total_cents = (col("total_allowed_amount") * 100).cast("long")
    num_shares = coalesce("links", lit(1))
    allocated_cents = int_div(total_cents, num_shares) + when(
        col("position") == 1, total_cents % num_shares
    ).otherwise(0)
    return (
        star.read(schema.FACT_ENCOUNTERS)
        .repartition(num_partitions, "encounter_key")
        .join(encounter_diagnoses, "encounter_key", "left")
        .groupBy("icd10_code")
        .agg(
            count_distinct("encounter_key").alias("encounter_count"),
            (F.sum(allocated_cents).cast("decimal(20,0)") / 100)
            .cast(MONEY_TOTAL_TYPE)
            .alias("allocated_amount"),
        )
    )
