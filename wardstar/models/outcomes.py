"""Models for readmission risk, length of stay and claim denial risk.

Each model trains on rows before `split_day` and scores all rows, using only features available at
prediction time. It is saved to `model_location`, which must not already exist. A model that has not
converged after `max_iterations` is still used, and a `ConvergenceError` warning is emitted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    when,
)

from wardstar.functions.clinical import (
    age_years,
    is_discharged_stay,
    is_inpatient,
    length_of_stay_days,
)
from wardstar.functions.dates import date_literal, as_date, days_between, iso_weekday
from wardstar.functions.numbers import int_div
from wardstar.functions.rows import first_match
from wardstar.models.training import (
    MAX_ITERATIONS,
    ModelDataset,
    TrainingConfig,
    predict_probability,
    predict_log_linear,
)
from wardstar.operators.relational import all_not_null
from wardstar.operators.skew import join_salted
from wardstar.operators.temporal import count_prior_events
from wardstar.reports.joins import primary_diagnoses
from wardstar.reports.readmissions import (
    discharge_events,
    flag_source_readmissions,
    encounter_start_events,
)
from wardstar.sources.hospital import BILLING, ENCOUNTERS, PATIENTS, PROVIDERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import TableSource

SPLIT_DAY = date(2025, 7, 1)

# Maps each adjudicated claim status to its denial label.
DENIED_BY_STATUS = {"Denied": True, "Paid": False, "Adjusted": False}


def readmission_risk_model(
    spark: SparkSession,
    source: Source,
    model_location: str | None = None,
    split_day: date = SPLIT_DAY,
    recent_day: date = date(2025, 12, 1),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the 30-day readmission risk of each inpatient stay at discharge.

    Stays discharged on or after `recent_day` may still be readmitted, so they are excluded from the test set.
    """
    tables = open_source(spark, source)
    encounters = tables.read(ENCOUNTERS)
    prior_visits = count_prior_events(
        discharge_events(
            encounters.where(is_discharged_stay()).select(
                "encounter_id", "patient_id", "discharge_date"
            )
        ),
        encounter_start_events(
            encounters.select("encounter_id", "patient_id", "encounter_date")
        ),
        "patient_id",
        "visits_so_far",
    )
    split_conditions = {
        "train": _is_before("discharge_date", split_day),
        "test": _is_before("discharge_date", recent_day),
    }
    stays = (
        _join_stay_attributes(flag_source_readmissions(encounters), tables)
        .join(prior_visits.select("encounter_id", "visits_so_far"), "encounter_id")
        .withColumn("data_split", first_match(split_conditions, "recent"))
    )
    age = age_years("date_of_birth", "discharge_date")
    dataset = ModelDataset(
        stays,
        keep=["encounter_id", "data_split", "readmitted"],
        label=col("readmitted"),
        numbers={
            "age": _scaled_age(age),
            "days": log1p(length_of_stay_days()),
            "diagnoses": log1p("diagnoses"),
            "visits": log1p("visits_so_far"),
        },
        categories={
            "decade": int_div(age, 10),
            "specialty": col("specialty_id"),
            "diagnosis": col("icd10_code"),
        },
    )
    return predict_probability(
        dataset, "risk", TrainingConfig(model_location, 10, max_iterations)
    )


def length_of_stay_model(
    spark: SparkSession,
    source: Source,
    model_location: str | None = None,
    split_day: date = SPLIT_DAY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the length in days of each inpatient stay at admission, including open stays."""
    tables = open_source(spark, source)
    split_conditions = {
        "open": ~all_not_null("discharge_date"),
        "train": _is_before("encounter_date", split_day),
    }
    stays = _join_stay_attributes(
        tables.read(ENCOUNTERS).where(is_inpatient() & all_not_null("encounter_date")),
        tables,
    )
    age = age_years("date_of_birth", "encounter_date")
    dataset = ModelDataset(
        stays.withColumns(
            {
                "data_split": first_match(split_conditions, "test"),
                "length_of_stay_days": length_of_stay_days(),
            }
        ),
        keep=["encounter_id", "data_split", "length_of_stay_days"],
        label=col("length_of_stay_days"),
        numbers={"age": _scaled_age(age), "diagnoses": log1p("diagnoses")},
        categories={
            "decade": int_div(age, 10),
            "specialty": col("specialty_id"),
            "department": col("department_id"),
            "diagnosis": col("icd10_code"),
            "weekday": iso_weekday("encounter_date"),
            "shift": int_div(hour("encounter_date"), 4),
        },
    )
    return predict_log_linear(
        dataset, "predicted_days", TrainingConfig(model_location, 3, max_iterations)
    )


def claim_denial_model(
    spark: SparkSession,
    source: Source,
    model_location: str | None = None,
    split_day: date = SPLIT_DAY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each claim's denial risk, training on adjudicated claims, so that pending revenue can be risk-weighted."""
    tables = open_source(spark, source)
    label_cases = (
        when(col("claim_status") == status, denied)
        for status, denied in DENIED_BY_STATUS.items()
    )
    split_conditions = {
        "other": ~all_not_null("denied", "claim_date"),
        "train": _is_before("claim_date", split_day),
    }
    claims = (
        join_salted(
            tables.read(BILLING),
            tables.read(ENCOUNTERS),
            "encounter_id",
            "billing_id",
            "left",
        )
        .join(
            tables.read(PROVIDERS).select("provider_id", "specialty_id"),
            "provider_id",
            "left",
        )
        .withColumn("denied", coalesce(*label_cases))
        .withColumn("data_split", first_match(split_conditions, "test"))
    )
    delay_days = days_between(
        coalesce("discharge_date", "encounter_date"), "claim_date"
    )
    log_amount = log1p(F.abs("claim_amount"))
    dataset = ModelDataset(
        claims,
        keep=["billing_id", "data_split", "denied"],
        label=col("denied"),
        numbers={
            "delay": least(greatest(delay_days, lit(0)), lit(180)) / 30,
            "size": log_amount - 7,
        },
        categories={
            "delay": int_div(delay_days, 30),
            "size": floor(log_amount),
            "specialty": col("specialty_id"),
            "type": col("encounter_type"),
        },
    )
    return predict_probability(
        dataset, "denial_risk", TrainingConfig(model_location, 5, max_iterations)
    )


def _is_before(timestamp_col: str, cutoff_date: date) -> Column:
    return as_date(timestamp_col) < date_literal(cutoff_date)


def _scaled_age(age: Column) -> Column:
    """Center age on 50 and scale it. Ages over 105 indicate a placeholder birth date and become null."""
    return when(age <= 105, (age - 50) / 20)


def _join_stay_attributes(stays: DataFrame, source: TableSource) -> DataFrame:
    """Left join the patient's birth date, the provider's specialty and the diagnoses onto each stay."""
    return (
        stays.join(
            source.read(PATIENTS).select("patient_id", "date_of_birth"),
            "patient_id",
            "left",
        )
        .join(
            source.read(PROVIDERS).select("provider_id", "specialty_id"),
            "provider_id",
            "left",
        )
        .join(
            primary_diagnoses(source, source.read(ENCOUNTERS).where(is_inpatient())),
            "encounter_id",
            "left",
        )
    )
