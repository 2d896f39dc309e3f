"""Star schema table definitions and their mappings from the normalized source tables."""

from __future__ import annotations

from dataclasses import dataclass

from wardstar.functions.numbers import MONEY_TYPE
from wardstar.sources import hospital
from wardstar.sources.table import Field, Partitioning, Table, foreign_key, text

UNKNOWN_KEY = -1

# Higher precision than a claim amount, so that a single outlier encounter need not fail the load.
ENCOUNTER_TOTAL_TYPE = "decimal(18,2)"

# The fact table and all its dependent tables are partitioned by encounter month, so that updating some
# encounters, or reporting on some months, touches the same few partitions in each table.
BY_ENCOUNTER_MONTH = Partitioning("encounter_month", "encounter_date_key div 100")


def _key_fields(name: str) -> tuple[Field, Field]:
    """Return the surrogate key field and the corresponding natural key (source id) field."""
    return Field(f"{name}_key", "bigint"), Field(
        f"{name}_id", "bigint", required=True, unique=True
    )


DIM_DATE = Table(
    "dim_date",
    "A calendar without gaps, keyed by YYYYMMDD and shared by every date in the warehouse.",
    (
        Field("date_key", "int"),
        Field("calendar_date", "date", required=True, unique=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True),
        Field("month", "smallint", required=True),
        text("month_name", 12, required=True),
        Field("day_of_month", "smallint", required=True),
        Field("day_of_week", "smallint", required=True),
        Field("week_of_year", "smallint", required=True),
        Field("is_weekend", "boolean", required=True),
    ),
)

DIM_PATIENT = Table(
    "dim_patient",
    "One row per patient registration, with the age and age group on the load date.",
    (
        *_key_fields("patient"),
        text("mrn", 20),
        text("first_name", 100),
        text("last_name", 100),
        text("gender", 1),
        Field("date_of_birth", "date"),
        Field("age", "int"),
        text("age_group", 20),
    ),
)

DIM_PROVIDER = Table(
    "dim_provider",
    "One row per provider. Its specialty and department ids are the source's, unchecked.",
    (
        *_key_fields("provider"),
        text("first_name", 100),
        text("last_name", 100),
        text("credential", 20),
        Field("specialty_id", "bigint"),
        Field("department_id", "bigint"),
    ),
)

DIM_SPECIALTY = Table(
    "dim_specialty",
    "One row per specialty that has a name.",
    (
        *_key_fields("specialty"),
        text("specialty_name", 100, required=True),
        text("specialty_code", 10),
    ),
)

DIM_DEPARTMENT = Table(
    "dim_department",
    "One row per department that has a name.",
    (
        *_key_fields("department"),
        text("department_name", 100, required=True),
        Field("floor", "int"),
        Field("capacity", "int"),
    ),
)

DIM_ENCOUNTER_TYPE = Table(
    "dim_encounter_type",
    "One row per spelling of an encounter type.",
    (
        Field("encounter_type_key", "smallint"),
        text("type_name", 50, required=True, unique=True),
    ),
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    "One row per diagnosis id that has an ICD-10 code.",
    (
        *_key_fields("diagnosis"),
        text("icd10_code", 10, required=True),
        text("icd10_description", 200),
    ),
)

DIM_PROCEDURE = Table(
    "dim_procedure",
    "One row per procedure id that has a CPT code.",
    (
        *_key_fields("procedure"),
        text("cpt_code", 10, required=True),
        text("cpt_description", 200),
    ),
)

DIM_CLAIM_STATUS = Table(
    "dim_claim_status",
    "One row per spelling of a claim status.",
    (
        Field("claim_status_key", "int"),
        text("claim_status", 50, required=True, unique=True),
    ),
)

FACT_ENCOUNTERS = Table(
    "fact_encounters",
    "One row per encounter, with its diagnoses, procedures and claims already counted and summed.",
    (
        *_key_fields("encounter"),
        foreign_key(DIM_PATIENT, required=True),
        foreign_key(DIM_PROVIDER, required=True),
        foreign_key(DIM_SPECIALTY, required=True),
        foreign_key(DIM_DEPARTMENT, required=True),
        foreign_key(DIM_ENCOUNTER_TYPE, required=True),
        foreign_key(DIM_DATE, "encounter_date_key", required=True),
        foreign_key(DIM_DATE, "discharge_date_key"),
        Field("diagnosis_count", "int", required=True, default="0"),
        Field("procedure_count", "int", required=True, default="0"),
        Field("claim_count", "int", required=True, default="0"),
        Field("total_claim_amount", ENCOUNTER_TOTAL_TYPE, required=True, default="0"),
        Field("total_allowed_amount", ENCOUNTER_TOTAL_TYPE, required=True, default="0"),
        Field("length_of_stay_days", "int"),
        Field("is_inpatient_flag", "boolean", required=True, default="false"),
    ),
    partitioning=BY_ENCOUNTER_MONTH,
    sorted_by=("encounter_id",),
)

FACT_CLAIMS = Table(
    "fact_claims",
    "One row per claim of a loaded encounter, for revenue by claim date and status.",
    (
        Field("billing_id", "bigint"),
        foreign_key(FACT_ENCOUNTERS, required=True),
        foreign_key(DIM_SPECIALTY, required=True),
        foreign_key(DIM_DATE, "encounter_date_key", required=True),
        foreign_key(DIM_DATE, "claim_date_key"),
        foreign_key(DIM_CLAIM_STATUS),
        Field("claim_amount", MONEY_TYPE),
        Field("allowed_amount", MONEY_TYPE),
    ),
    partitioning=BY_ENCOUNTER_MONTH,
    sorted_by=("claim_date_key", "billing_id"),
)


def _bridge_table(
    name: str, comment: str, code_table: Table, detail_field: Field
) -> Table:
    encounter_date_field = Field("encounter_date_key", "int", required=True)
    fields = (
        foreign_key(FACT_ENCOUNTERS),
        foreign_key(code_table),
        detail_field,
        encounter_date_field,
    )
    return Table(
        name,
        comment,
        fields,
        key_width=2,
        partitioning=BY_ENCOUNTER_MONTH,
        sorted_by=("encounter_key",),
    )


BRIDGE_DIAGNOSES = _bridge_table(
    "bridge_encounter_diagnoses",
    "Each diagnosis of each loaded encounter, once.",
    DIM_DIAGNOSIS,
    Field("diagnosis_sequence", "int"),
)

BRIDGE_PROCEDURES = _bridge_table(
    "bridge_encounter_procedures",
    "Each procedure of each loaded encounter, once.",
    DIM_PROCEDURE,
    foreign_key(DIM_DATE, "procedure_date_key"),
)


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per row of `source`, or per distinct value of its `values_of` column.

    Source rows with a null `label` column are excluded.
    """

    table: Table
    source: Table
    label: str | None = None
    values_of: str | None = None

    @property
    def key(self) -> str:
        return self.table.id

    @property
    def natural_key(self) -> str:
        return self.table.columns[1]

    @property
    def source_column(self) -> str:
        """The name of the natural key column in the normalized source tables."""
        return self.values_of or self.natural_key


PATIENT = Dimension(DIM_PATIENT, hospital.PATIENTS)
PROVIDER = Dimension(DIM_PROVIDER, hospital.PROVIDERS)
SPECIALTY = Dimension(DIM_SPECIALTY, hospital.SPECIALTIES, label="specialty_name")
DEPARTMENT = Dimension(DIM_DEPARTMENT, hospital.DEPARTMENTS, label="department_name")
ENCOUNTER_TYPE = Dimension(
    DIM_ENCOUNTER_TYPE, hospital.ENCOUNTERS, values_of="encounter_type"
)
DIAGNOSIS = Dimension(DIM_DIAGNOSIS, hospital.DIAGNOSIS_CODES, label="icd10_code")
PROCEDURE = Dimension(DIM_PROCEDURE, hospital.PROCEDURE_CODES, label="cpt_code")
CLAIM_STATUS = Dimension(DIM_CLAIM_STATUS, hospital.BILLING, values_of="claim_status")

ENCOUNTER_DIMENSIONS = (PATIENT, PROVIDER, SPECIALTY, DEPARTMENT, ENCOUNTER_TYPE)


@dataclass(frozen=True)
class Bridge:
    """A many-to-many table between the encounter fact table and a code dimension, populated from `links`."""

    table: Table
    links: Table
    dimension: Dimension

    @property
    def detail(self) -> str:
        """The name of the non-key column that holds the link's attribute."""
        return self.table.columns[2]


DIAGNOSES = Bridge(BRIDGE_DIAGNOSES, hospital.ENCOUNTER_DIAGNOSES, DIAGNOSIS)
PROCEDURES = Bridge(BRIDGE_PROCEDURES, hospital.ENCOUNTER_PROCEDURES, PROCEDURE)

BRIDGES = (DIAGNOSES, PROCEDURES)
CHILD_TABLES = (
    hospital.ENCOUNTER_DIAGNOSES,
    hospital.ENCOUNTER_PROCEDURES,
    hospital.BILLING,
)
