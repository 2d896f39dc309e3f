"""Approximate aggregations using mergeable sketches, where exact results would require a full shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    percentile_approx,
    unix_date,
    when,
)

from wardstar.functions.dates import as_date, explode_days, explode_periods, month_start
from wardstar.functions.numbers import MONEY_TYPE
from wardstar.operators.relational import all_not_null
from wardstar.operators.skew import join_salted
from wardstar.operators.temporal import date_span, with_date_span
from wardstar.reports.joins import with_specialty
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.sources.table import Field, Table

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%, a sixth of the documented 5% tolerance.
PATIENT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

PATIENT_SKETCHES = Table(
    "monthly_patient_sketches",
    "Per specialty and month: the number of encounters, and a HyperLogLog sketch of their patients.",
    (
        Field("specialty_name", "string"),
        Field("month_start", "date"),
        Field("encounters", "bigint"),
        Field("patients", "binary"),
    ),
    key_width=2,
)


def _patient_sketch_aggregates() -> list[Column]:
    return [
        count("*").alias("encounters"),
        hll_sketch_agg("patient_id", PATIENT_SKETCH_BITS).alias("patients"),
    ]


def store_patient_sketches(
    spark: SparkSession, source: Source, location: str | None = None
) -> Snapshot:
    tables = open_source(spark, source)
    sketches = (
        with_specialty(
            tables.read(ENCOUNTERS).where(all_not_null("encounter_date")), tables
        )
        .groupBy("specialty_name", month_start("encounter_date").alias("month_start"))
        .agg(*_patient_sketch_aggregates())
    )
    return (
        open_store(spark, location).edit().replace(PATIENT_SKETCHES, sketches).publish()
    )


def approx_unique_patients(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Estimate distinct patients (within 5%) per specialty by month, year and all time from stored monthly sketches."""
    return (
        store_patient_sketches(spark, source, location)
        .read(PATIENT_SKETCHES)
        .select("*", explode_periods("month_start", "month", "year"))
        .groupBy("specialty_name", "period_level", "period_start")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def approx_active_patients(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Return rolling `days`-day counts of encounters and distinct patients (within 5%) per department and day.

    Encounters are pre-aggregated to one sketch per department and day, so the sliding window only merges sketches.
    """
    encounters = open_source(spark, source).read(ENCOUNTERS)
    encounters = encounters.where(
        all_not_null("patient_id", "department_id", "encounter_date")
    )
    daily = encounters.groupBy(
        "department_id", as_date("encounter_date").alias("day")
    ).agg(*_patient_sketch_aggregates())

    # Fill date gaps: expand each active day over the following inactive days whose window still includes it.
    next_active_day = lead("day").over(
        Window.partitionBy("department_id").orderBy("day")
    )
    calendar = (
        with_date_span(daily, date_span(encounters, "encounter_date"))
        .withColumn(
            "reach",
            least(date_sub(next_active_day, 1), date_add("day", days - 1), "last_day"),
        )
        .withColumn("activity_date", explode_days("day", "reach"))
    )
    rolling_window = (
        Window.partitionBy("department_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - days, 0)
    )
    is_active_day = col("activity_date") == col("day")
    merged_sketch = hll_union_agg(when(is_active_day, col("patients"))).over(
        rolling_window
    )
    return calendar.select(
        "department_id",
        "activity_date",
        F.sum(when(is_active_day, col("encounters")))
        .over(rolling_window)
        .alias("encounters_30d"),
        hll_sketch_estimate(merged_sketch).alias("approx_patients_30d"),
    )


def approx_claim_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of claim amounts by specialty and encounter type."""
    tables = open_source(spark, source)
    # The sketch stores doubles, which represent integer cents exactly, so every estimate is an actual claim amount.
    cents = (col("claim_amount") * 100).cast("long")
    claims = tables.read(BILLING).where(all_not_null("claim_amount"))
    claim_stats = (
        with_specialty(
            join_salted(claims, tables.read(ENCOUNTERS), "encounter_id", "billing_id"),
            tables,
        )
        .groupBy("specialty_name", "encounter_type")
        .agg(
            count("*").alias("claim_count"),
            F.min("claim_amount").alias("min_amount"),
            F.max("claim_amount").alias("max_amount"),
            percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
    )
    quantile_cols = {
        name: (col("cents")[i].cast("decimal(14,0)") / 100).cast(MONEY_TYPE)
        for i, name in enumerate(QUANTILES)
    }
    return claim_stats.withColumns(quantile_cols).drop("cents")
