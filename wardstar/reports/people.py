"""Provider and patient summaries, and point-in-time provider attributes for each encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
    zeroifnull,
)

from wardstar.functions.clinical import (
    READMISSION_DAYS,
    is_inpatient,
    length_of_stay_days,
)
from wardstar.functions.numbers import total
from wardstar.functions.rows import first_match
from wardstar.operators.ordered import rank_descending
from wardstar.operators.relational import join_totals, all_not_null
from wardstar.operators.temporal import TimedFrame, join_latest_event
from wardstar.reports.joins import encounter_codes
from wardstar.reports.readmissions import (
    flag_source_readmissions,
    encounter_start_events,
)
from wardstar.sources.files import materialize
from wardstar.sources.hospital import (
    BILLING,
    ENCOUNTERS,
    PATIENTS,
    PROVIDER_CHANGES,
    PROVIDERS,
)
from wardstar.sources.readers import Source, open_source
from wardstar.warehouse.encounters import with_measures
from wardstar.warehouse.schema import DIAGNOSES


def provider_scorecard(
    spark: SparkSession, source: Source, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return each provider's encounter volume, readmissions, revenue and revenue rank within their specialty."""
    tables = open_source(spark, source)
    encounters = tables.read(ENCOUNTERS)
    encounter_totals = (
        with_measures(encounters, tables, [BILLING])
        .groupBy("provider_id")
        .agg(
            count("*").alias("total_encounters"),
            count_distinct("patient_id").alias("unique_patients"),
            total("total_allowed_amount").alias("total_allowed_amount"),
        )
    )
    readmission_counts = (
        flag_source_readmissions(encounters, days)
        .groupBy("provider_id")
        .agg(
            count("*").alias("inpatient_discharges"),
            count_if("readmitted").alias("readmissions_30d"),
        )
    )
    scorecard = join_totals(
        join_totals(tables.read(PROVIDERS), encounter_totals, ["provider_id"]),
        readmission_counts,
        ["provider_id"],
    )
    count_columns = [
        "total_encounters",
        "unique_patients",
        "inpatient_discharges",
        "readmissions_30d",
    ]
    scorecard = materialize(
        scorecard.select(
            "provider_id", "specialty_id", *count_columns, "total_allowed_amount"
        ),
        "scorecard",
    )
    ranked = rank_descending(
        scorecard, ["specialty_id"], "total_allowed_amount", "revenue_rank"
    )
    return ranked.withColumn("revenue_rank", col("revenue_rank").cast("int"))


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize encounters, diagnoses and revenue in one row per patient, for cohort selection and follow-up."""
    tables = open_source(spark, source)
    encounters = tables.read(ENCOUNTERS)
    recency_key = when(
        all_not_null("encounter_date"), struct("encounter_date", "encounter_id")
    )
    encounter_stats = (
        with_measures(encounters, tables, [BILLING])
        .groupBy("patient_id")
        .agg(
            count("*").alias("encounter_count"),
            count_distinct("provider_id").alias("provider_count"),
            F.min("encounter_date").alias("first_encounter_date"),
            F.max("encounter_date").alias("last_encounter_date"),
            max_by("encounter_type", recency_key).alias("last_encounter_type"),
            F.sum(when(is_inpatient(), length_of_stay_days())).alias("inpatient_days"),
            total("total_allowed_amount").alias("total_allowed_amount"),
        )
    )
    diagnosis_counts = (
        encounter_codes(tables, DIAGNOSES)
        .join(encounters, "encounter_id")
        .groupBy("patient_id")
        .agg(count_distinct("icd10_code").alias("distinct_diagnoses"))
    )
    zero_fill_columns = [
        "encounter_count",
        "provider_count",
        "inpatient_days",
        "distinct_diagnoses",
        "total_allowed_amount",
    ]
    return (
        tables.read(PATIENTS)
        .join(encounter_stats, "patient_id", "left")
        .join(diagnosis_counts, "patient_id", "left")
        .withColumns({name: zeroifnull(name) for name in zero_fill_columns})
        .select(
            *encounter_stats.drop("total_allowed_amount").columns,
            "distinct_diagnoses",
            "total_allowed_amount",
        )
    )


def encounter_provider_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter with its provider's specialty and home department as of the encounter start.

    Uses the provider's latest change record up to that time, falling back to their roster record.
    """
    tables = open_source(spark, source)
    provider_attributes = struct("specialty_id", "department_id")
    encounters = tables.read(ENCOUNTERS).select(
        "encounter_id", "provider_id", "encounter_date"
    )
    changes = tables.read(PROVIDER_CHANGES).select(
        "provider_id", "changed_at", "change_id", provider_attributes.alias("record")
    )
    roster = tables.read(PROVIDERS).select(
        "provider_id", provider_attributes.alias("roster")
    )
    joined = join_latest_event(
        encounter_start_events(encounters),
        TimedFrame(changes.distinct(), "changed_at", "change_id"),
        "provider_id",
        "change",
    ).join(roster, "provider_id", "left")

    source_conditions = {
        "change": all_not_null("change"),
        "roster": all_not_null("roster", "encounter_date"),
    }
    effective_record = coalesce(
        "change.record", when(source_conditions["roster"], col("roster"))
    )
    specialty_changed = all_not_null("change", "roster") & ~effective_record[
        "specialty_id"
    ].eqNullSafe(col("roster.specialty_id"))
    return joined.select(
        "encounter_id",
        "provider_id",
        first_match(source_conditions, "none").alias("record_source"),
        effective_record["specialty_id"].alias("specialty_id"),
        effective_record["department_id"].alias("provider_department_id"),
        specialty_changed.alias("specialty_moved"),
    )
