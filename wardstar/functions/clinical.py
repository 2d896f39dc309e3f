"""Business rules for inpatient stays, length of stay and patient age, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from wardstar.functions.dates import date_key, days_between
from wardstar.functions.numbers import int_div

# Encounter types with special handling. Matching is exact and case-sensitive: 'inpatient' is a different type.
INPATIENT = "Inpatient"
OUTPATIENT = "Outpatient"
EMERGENCY = "ER"

READMISSION_DAYS = 30

# Age groups as (label, minimum age) pairs.
AGE_GROUPS = (("0-17", 0), ("18-34", 18), ("35-49", 35), ("50-64", 50), ("65+", 65))
UNKNOWN_AGE_GROUP = "Unknown"


def is_inpatient() -> Column:
    return col("encounter_type") == INPATIENT


def is_discharged_stay() -> Column:
    """Return whether the encounter is a discharged inpatient stay, and so can be followed by a readmission."""
    return is_inpatient() & col("discharge_date").isNotNull()


def length_of_stay_days() -> Column:
    """Return the calendar days from admission to discharge, clipped at 0, or null if either date is null."""
    return _clip_at_zero(days_between("encounter_date", "discharge_date"))


def age_years(date_of_birth: Column | str, as_of: Column | str) -> Column:
    """Return the age in completed years on `as_of`: 0 before birth, and null if the birth date is null.

    Unlike `months_between`, comparing date keys treats a leap-day birthday as 1 March
    in non-leap years.
    """
    return _clip_at_zero(
        int_div(date_key(as_of) - date_key(date_of_birth), 10_000).cast("int")
    )


def age_group(age: Column) -> Column:
    group = when(age.isNull(), UNKNOWN_AGE_GROUP)
    for label, min_age in reversed(AGE_GROUPS):
        group = group.when(age >= min_age, label)
    return group


def _clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike `greatest(value, 0)`, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)
