"""Readmission reports for inpatient stays.

A readmission is any encounter for the same patient, regardless of type or provider, that starts
after discharge and within the readmission window. A stay with several readmissions counts once, and
one encounter can count as the readmission for several stays.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from wardstar.functions.clinical import (
    READMISSION_DAYS,
    age_group,
    age_years,
    is_discharged_stay,
)
from wardstar.functions.dates import date_from_key, days_between
from wardstar.functions.numbers import percent
from wardstar.operators.graph import resolve_chains
from wardstar.operators.relational import all_not_null, sort_in_single_partition
from wardstar.operators.temporal import (
    TimedFrame,
    date_span,
    exists_within,
    join_next_event,
)
from wardstar.reports.joins import primary_diagnoses, with_specialty
from wardstar.sources.files import materialize
from wardstar.sources.hospital import ENCOUNTERS, PATIENTS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import TableSource
from wardstar.warehouse.dimensions import with_label
from wardstar.warehouse.options import ENCOUNTERS_ONLY
from wardstar.warehouse.schema import (
    DIM_SPECIALTY,
    FACT_ENCOUNTERS,
    SPECIALTY,
    UNKNOWN_KEY,
)
from wardstar.warehouse.star import has_unknown_members, open_mart, read_date_range


def discharge_events(stays: DataFrame) -> TimedFrame:
    return TimedFrame(stays, "discharge_date", "encounter_id")


def encounter_start_events(encounters: DataFrame) -> TimedFrame:
    return TimedFrame(encounters, "encounter_date", "encounter_id")


def flag_source_readmissions(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return discharged inpatient stays with a `readmitted` flag computed from timestamps."""
    stays = encounters.where(is_discharged_stay())
    return exists_within(
        discharge_events(stays),
        encounter_start_events(encounters),
        "patient_id",
        days,
        "readmitted",
    )


def flag_fact_readmissions(
    star: TableSource,
    days: int = READMISSION_DAYS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the fact table's discharged inpatient stays with a `readmitted` flag computed from calendar dates.

    The fact table stores no time of day, so an encounter later on the discharge date does not count,
    while one at any time on the last day of the window does. The Unknown patient member never counts
    as readmitted because it does not identify a single patient.
    """
    date_columns = {
        name: date_from_key(f"{name}_key")
        for name in ("encounter_date", "discharge_date")
    }
    facts = read_date_range(star, FACT_ENCOUNTERS, first_day, last_day).withColumns(
        date_columns
    )
    stays = facts.where("is_inpatient_flag AND discharge_date_key IS NOT NULL")
    if (first_day or last_day) and (
        discharge_span := date_span(stays, "discharge_date").first()
    ).last_day:
        window_end = min(
            discharge_span.last_day, date.max - timedelta(days)
        ) + timedelta(days)
        facts = read_date_range(
            star, FACT_ENCOUNTERS, discharge_span.first_day, window_end
        ).withColumns(date_columns)
    candidates = (
        facts.where(col("patient_key") != UNKNOWN_KEY)
        if has_unknown_members(star)
        else facts
    )
    return exists_within(
        discharge_events(stays),
        encounter_start_events(candidates),
        "patient_key",
        days,
        "readmitted",
    )


def readmission_rate_source(
    spark: SparkSession, source: Source, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the readmission rate by the index stay's specialty, using timestamps from the normalized tables."""
    tables = open_source(spark, source)
    return _rank_specialties_by_rate(
        with_specialty(flag_source_readmissions(tables.read(ENCOUNTERS), days), tables)
    )


def readmission_rate_star(
    spark: SparkSession,
    source: Source,
    days: int = READMISSION_DAYS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the readmission rate by the index stay's specialty, using calendar dates from the stored fact table.

    `first_day` and `last_day` restrict the report to stays that began in that date range. Their
    readmissions count even if they fall outside the range.
    """
    star = open_mart(spark, source, ENCOUNTERS_ONLY, FACT_ENCOUNTERS, DIM_SPECIALTY)
    return _rank_specialties_by_rate(
        with_label(
            flag_fact_readmissions(star, days, first_day, last_day), star, SPECIALTY
        )
    )


def readmission_rate_by_diagnosis(
    spark: SparkSession, source: Source, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the readmission rate by primary diagnosis. Stays without one are grouped under a null code."""
    tables = open_source(spark, source)
    encounters = tables.read(ENCOUNTERS)
    diagnoses = primary_diagnoses(tables, encounters.where(is_discharged_stay()))
    return _readmission_rates(
        flag_source_readmissions(encounters, days).join(
            diagnoses, "encounter_id", "left"
        ),
        "icd10_code",
    )


def _readmission_rates(stays: DataFrame, group_column: str) -> DataFrame:
    counts = stays.groupBy(group_column).agg(
        count("*").alias("inpatient_discharges"),
        count_if("readmitted").alias("readmissions_30d"),
    )
    rate = percent(col("readmissions_30d"), col("inpatient_discharges"))
    return counts.withColumn("readmission_rate_pct", rate)


def _rank_specialties_by_rate(stays: DataFrame) -> DataFrame:
    return sort_in_single_partition(
        _readmission_rates(stays, "specialty_name"),
        desc("readmission_rate_pct"),
        desc("inpatient_discharges"),
    )


def readmission_observed_expected(
    spark: SparkSession, source: Source, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compare each specialty's observed readmissions with those expected at hospital-wide rates per age group."""
    tables = open_source(spark, source)
    stays = with_specialty(
        flag_source_readmissions(tables.read(ENCOUNTERS), days), tables
    )
    stratum_counts = (
        stays.join(tables.read(PATIENTS), "patient_id", "left")
        .groupBy(
            "specialty_name",
            age_group(age_years("date_of_birth", "discharge_date")).alias("age_group"),
        )
        .agg(count("*").alias("stays"), count_if("readmitted").alias("readmissions"))
    )
    age_group_window = Window.partitionBy("age_group")
    return (
        stratum_counts.withColumn(
            "peer_rate",
            F.sum("readmissions").over(age_group_window)
            / F.sum("stays").over(age_group_window),
        )
        .groupBy("specialty_name")
        .agg(
            F.sum("stays").alias("inpatient_discharges"),
            F.sum("readmissions").alias("observed_readmissions"),
            F.sum(col("stays") * col("peer_rate")).alias("expected_readmissions"),
        )
        .withColumn(
            "observed_to_expected",
            try_divide("observed_readmissions", "expected_readmissions"),
        )
    )


def readmission_stay_flags(
    spark: SparkSession, source: Source, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return each discharged inpatient stay with its readmission flag and first qualifying encounter."""
    encounters = open_source(spark, source).read(ENCOUNTERS)
    stays = encounters.where(is_discharged_stay()).select(
        "encounter_id", "patient_id", "discharge_date"
    )
    candidates = encounters.select(
        "encounter_id", "patient_id", "encounter_date", "encounter_type"
    )
    return join_next_event(
        discharge_events(stays),
        encounter_start_events(candidates),
        "patient_id",
        days,
        "first",
    ).select(
        "encounter_id",
        "patient_id",
        all_not_null("first").alias("is_readmitted_30d"),
        col("first.encounter_id").alias("first_return_id"),
        col("first.encounter_type").alias("first_return_type"),
        days_between("discharge_date", "first.encounter_date").alias("days_to_return"),
    )


def readmission_chains(
    spark: SparkSession, source: Source, days: int = READMISSION_DAYS
) -> DataFrame:
    """Link each inpatient stay to its next inpatient readmission and to the last stay in its readmission chain."""
    has_valid_dates = col("discharge_date") >= col("encounter_date")
    stays = (
        open_source(spark, source)
        .read(ENCOUNTERS)
        .where(is_discharged_stay() & all_not_null("patient_id") & has_valid_dates)
    )
    linked_stays = join_next_event(
        discharge_events(stays.select("encounter_id", "patient_id", "discharge_date")),
        encounter_start_events(
            stays.select("encounter_id", "patient_id", "encounter_date")
        ),
        "patient_id",
        days,
        "next",
    )
    linked_stays = materialize(
        linked_stays.withColumn("next", col("next.encounter_id")), "stay-successors"
    )
    chains = resolve_chains(
        linked_stays.select(col("encounter_id").alias("node"), "next")
    )
    discharge_lookup = linked_stays.select("encounter_id", "discharge_date").toDF(
        "last", "last_discharge_date"
    )
    resolved_stays = linked_stays.join(
        chains.withColumnRenamed("node", "encounter_id"), "encounter_id"
    ).join(discharge_lookup, "last")
    return resolved_stays.select(
        "encounter_id",
        "patient_id",
        col("next").alias("next_encounter_id"),
        col("last").alias("last_encounter_id"),
        "last_discharge_date",
        col("steps").cast("int").alias("readmissions_ahead"),
    )
