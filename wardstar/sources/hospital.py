"""Schemas for the operational database's ten normalized tables and two change feeds."""

from __future__ import annotations

from wardstar.functions.numbers import MONEY_TYPE
from wardstar.sources.table import Field, Table, foreign_key, text

SPECIALTIES = Table(
    "specialties",
    "Medical specialties.",
    (
        Field("specialty_id", "bigint"),
        text("specialty_name", 100),
        text("specialty_code", 10),
    ),
)

DEPARTMENTS = Table(
    "departments",
    "Hospital departments, with their floor and number of beds.",
    (
        Field("department_id", "bigint"),
        text("department_name", 100),
        Field("floor", "int"),
        Field("capacity", "int"),
    ),
)

DIAGNOSIS_CODES = Table(
    "diagnosis_codes",
    "The ICD-10 code list. Several ids may share a code.",
    (
        Field("diagnosis_id", "bigint"),
        text("icd10_code", 10),
        text("icd10_description", 200),
    ),
)

PROCEDURE_CODES = Table(
    "procedure_codes",
    "The CPT code list. Several ids may share a code.",
    (
        Field("procedure_id", "bigint"),
        text("cpt_code", 10),
        text("cpt_description", 200),
    ),
)

PATIENTS = Table(
    "patients",
    "One row per patient registration.",
    (
        Field("patient_id", "bigint"),
        text("first_name", 100),
        text("last_name", 100),
        Field("date_of_birth", "date"),
        text("gender", 1),
        text("mrn", 20, unique=True),
    ),
)

PROVIDERS = Table(
    "providers",
    "The provider roster as first entered.",
    (
        Field("provider_id", "bigint"),
        text("first_name", 100),
        text("last_name", 100),
        text("credential", 20),
        foreign_key(SPECIALTIES),
        foreign_key(DEPARTMENTS),
    ),
)

ENCOUNTERS = Table(
    "encounters",
    "One row per visit or stay. An open stay has no discharge date.",
    (
        Field("encounter_id", "bigint"),
        foreign_key(PATIENTS),
        foreign_key(PROVIDERS),
        text("encounter_type", 50),
        Field("encounter_date", "timestamp_ntz"),
        Field("discharge_date", "timestamp_ntz"),
        foreign_key(DEPARTMENTS),
    ),
)

ENCOUNTER_DIAGNOSES = Table(
    "encounter_diagnoses",
    "Links from encounters to diagnoses. Sequence 1 is the primary diagnosis.",
    (
        Field("encounter_diagnosis_id", "bigint"),
        foreign_key(ENCOUNTERS),
        foreign_key(DIAGNOSIS_CODES),
        Field("diagnosis_sequence", "int"),
    ),
)

ENCOUNTER_PROCEDURES = Table(
    "encounter_procedures",
    "Links from encounters to procedures.",
    (
        Field("encounter_procedure_id", "bigint"),
        foreign_key(ENCOUNTERS),
        foreign_key(PROCEDURE_CODES),
        Field("procedure_date", "date"),
    ),
)

BILLING = Table(
    "billing",
    "One row per claim. The allowed amount is what the payer grants, and counts as revenue.",
    (
        Field("billing_id", "bigint"),
        foreign_key(ENCOUNTERS),
        Field("claim_amount", MONEY_TYPE),
        Field("allowed_amount", MONEY_TYPE),
        Field("claim_date", "date"),
        text("claim_status", 50),
    ),
)

BILLING_FEED = Table(
    "billing_feed",
    "Late claims and corrections. Each message holds a whole claim and may be delivered again.",
    (
        Field("message_id", "bigint"),
        *BILLING.fields,
        Field("posted_at", "timestamp_ntz"),
    ),
)

PROVIDER_CHANGES = Table(
    "provider_changes",
    "Edits and new hires. Each change holds the whole provider record and may be delivered again.",
    (
        Field("change_id", "bigint"),
        *PROVIDERS.fields,
        Field("changed_at", "timestamp_ntz"),
    ),
)

# Grouped in dependency order: a table's foreign keys only reference tables in earlier groups.
LOAD_ORDER = (
    (SPECIALTIES, DEPARTMENTS, DIAGNOSIS_CODES, PROCEDURE_CODES, PATIENTS),
    (PROVIDERS,),
    (ENCOUNTERS,),
    (ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES, BILLING),
)

SOURCE_TABLES = tuple(table for group in LOAD_ORDER for table in group)
