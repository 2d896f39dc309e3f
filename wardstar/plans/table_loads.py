"""Load individual star schema tables with their dependencies and return the result.

Each job overwrites `warehouse`, or writes to scratch space if none is given.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardstar.operators.relational import union_all
from wardstar.session import run_concurrently
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Snapshot
from wardstar.warehouse import schema
from wardstar.warehouse.calendar import extend_calendar, overall_span, table_spans
from wardstar.warehouse.claims import load_claim_fact
from wardstar.warehouse.dimensions import (
    add_members,
    quarantine_unlabelled,
    with_natural_keys,
)
from wardstar.warehouse.encounters import REQUIRED_KEYS, narrow_totals, with_measures
from wardstar.warehouse.load import stage_load, start_standalone_draft
from wardstar.warehouse.options import (
    ALL_MEASURES,
    DEFAULT_LOAD_DATE,
    ENCOUNTERS_ONLY,
    FULL_LOAD,
    REVENUE_ONLY,
    LoadOptions,
)

# Maps each lookup dimension to the descriptive column it has in addition to its label, if any.
LOOKUP_DETAIL_COLUMNS = {
    schema.SPECIALTY: "specialty_code",
    schema.DEPARTMENT: None,
    schema.DIAGNOSIS: "icd10_description",
    schema.PROCEDURE: "cpt_description",
}


def date_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension's range: the min and max of all encounter, discharge, claim and procedure dates."""
    return overall_span(
        table_spans(open_source(spark, source), FULL_LOAD.activity_tables)
    )


def dim_date(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load a contiguous date dimension covering every encounter, discharge, claim and procedure date."""
    draft = FULL_LOAD.record_in(start_standalone_draft(spark, warehouse))
    extend_calendar(
        draft, table_spans(open_source(spark, source), FULL_LOAD.activity_tables)
    )
    return draft.publish().read(schema.DIM_DATE)


def load_dimensions(
    spark: SparkSession,
    source: Source,
    dimensions: list[schema.Dimension],
    warehouse: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> Snapshot:
    """Publish only the given dimensions, assigning surrogate keys from 1 in natural key order."""
    tables = open_source(spark, source)
    draft = LoadOptions(load_date).record_in(start_standalone_draft(spark, warehouse))
    steps = [
        *(partial(add_members, draft, tables, dimension) for dimension in dimensions),
        *(
            partial(quarantine_unlabelled, draft, tables, dimension)
            for dimension in dimensions
            if dimension.label
        ),
    ]
    run_concurrently(spark, steps)
    return draft.publish()


def dim_patient(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the patient dimension, with each patient's age and age group as of the load date."""
    return load_dimensions(spark, source, [schema.PATIENT], warehouse, load_date).read(
        schema.DIM_PATIENT
    )


def dim_provider(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the provider dimension, keeping the source specialty and department ids for lineage."""
    return load_dimensions(spark, source, [schema.PROVIDER], warehouse).read(
        schema.DIM_PROVIDER
    )


def dim_encounter_type(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the encounter type dimension: one row per distinct raw value, with keys assigned in name order."""
    return load_dimensions(spark, source, [schema.ENCOUNTER_TYPE], warehouse).read(
        schema.DIM_ENCOUNTER_TYPE
    )


def dim_claim_status(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the claim status dimension: one row per distinct raw value, with keys assigned in name order."""
    return load_dimensions(spark, source, [schema.CLAIM_STATUS], warehouse).read(
        schema.DIM_CLAIM_STATUS
    )


def dim_specialty(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the specialty dimension. Specialties without a name are quarantined."""
    return load_dimensions(spark, source, [schema.SPECIALTY], warehouse).read(
        schema.DIM_SPECIALTY
    )


def dim_department(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the department dimension. Departments without a name are quarantined."""
    return load_dimensions(spark, source, [schema.DEPARTMENT], warehouse).read(
        schema.DIM_DEPARTMENT
    )


def dim_diagnosis(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the diagnosis dimension. Diagnoses without a code are quarantined."""
    return load_dimensions(spark, source, [schema.DIAGNOSIS], warehouse).read(
        schema.DIM_DIAGNOSIS
    )


def dim_procedure(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the procedure dimension. Procedures without a code are quarantined."""
    return load_dimensions(spark, source, [schema.PROCEDURE], warehouse).read(
        schema.DIM_PROCEDURE
    )


def dim_lookup_tables(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the specialty, department, diagnosis and procedure dimensions and return the union of their members."""
    star = load_dimensions(spark, source, list(LOOKUP_DETAIL_COLUMNS), warehouse)
    return union_all(
        star.read(dimension.table).select(
            lit(dimension.table.name).alias("dimension_name"),
            col(dimension.natural_key).alias("natural_id"),
            col(dimension.key).alias("surrogate_key"),
            col(dimension.label).alias("member_label"),
            *(
                [col(detail_column).alias("detail")]
                if detail_column
                else ["floor", "capacity"]
            ),
        )
        for dimension, detail_column in LOOKUP_DETAIL_COLUMNS.items()
    )


def encounter_rollups(spark: SparkSession, source: Source) -> DataFrame:
    """Return diagnosis, procedure and claim counts and totals per encounter, including those a load rejects."""
    tables = open_source(spark, source)
    return with_measures(
        tables.read(ENCOUNTERS).select("encounter_id"), tables, schema.CHILD_TABLES
    )


def fact_encounters(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the encounter fact table, partitioned by month, and return it with surrogate keys resolved to source values."""
    star = stage_load(
        spark, source, replace(ALL_MEASURES, limit_totals=True), warehouse
    ).publish()
    facts_df = with_natural_keys(
        star.read(schema.FACT_ENCOUNTERS), star, *schema.ENCOUNTER_DIMENSIONS
    )
    key_to_source_column = {
        dimension.key: dimension.source_column
        for dimension in schema.ENCOUNTER_DIMENSIONS
    }
    return narrow_totals(facts_df).select(
        *(
            key_to_source_column.get(name, name)
            for name in schema.FACT_ENCOUNTERS.columns
        )
    )


def fact_with_unknown_members(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the fact table with missing keys mapped to Unknown members, so no encounters or revenue are dropped."""
    star = stage_load(
        spark,
        source,
        replace(REVENUE_ONLY, keep_unknown=True, limit_totals=True),
        warehouse,
    ).publish()
    facts_df = with_natural_keys(
        star.read(schema.FACT_ENCOUNTERS), star, *schema.ENCOUNTER_DIMENSIONS
    )
    dates_df = (
        star.read(schema.DIM_DATE)
        .select("date_key", "calendar_date")
        .toDF("encounter_date_key", "encounter_day")
    )
    unknown_key_count = sum(
        (col(key) == schema.UNKNOWN_KEY).cast("int") for key in REQUIRED_KEYS
    )
    return narrow_totals(facts_df.join(dates_df, "encounter_date_key")).select(
        "encounter_id",
        *(dimension.source_column for dimension in schema.ENCOUNTER_DIMENSIONS),
        "encounter_day",
        unknown_key_count.alias("unknown_keys"),
        "claim_count",
        "total_allowed_amount",
    )


def fact_claims(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the claim-grain fact table, which supports revenue reporting by claim date and status."""
    draft = stage_load(spark, source, REVENUE_ONLY, warehouse)
    star = load_claim_fact(draft, open_source(spark, source)).publish()
    claims_df = with_natural_keys(
        star.read(schema.FACT_CLAIMS), star, schema.SPECIALTY, schema.CLAIM_STATUS
    )
    return _with_encounter_id(claims_df, star).select(
        "billing_id",
        "encounter_id",
        "specialty_id",
        "encounter_date_key",
        "claim_date_key",
        "claim_status_key",
        "claim_status",
        "claim_amount",
        "allowed_amount",
    )


def bridge_encounter_diagnoses(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the bridge table from loaded encounters to their diagnoses, including the diagnosis sequence."""
    return _load_bridge(spark, source, schema.DIAGNOSES, warehouse)


def bridge_encounter_procedures(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the bridge table from loaded encounters to their procedures, including the procedure date key."""
    return _load_bridge(spark, source, schema.PROCEDURES, warehouse)


def _load_bridge(
    spark: SparkSession, source: Source, bridge: schema.Bridge, warehouse: str | None
) -> DataFrame:
    star = stage_load(
        spark, source, replace(ENCOUNTERS_ONLY, bridges=(bridge,)), warehouse
    ).publish()
    bridge_df = with_natural_keys(
        _with_encounter_id(star.read(bridge.table), star), star, bridge.dimension
    )
    return bridge_df.select(
        *bridge.table.key, "encounter_id", bridge.dimension.natural_key, bridge.detail
    )


def _with_encounter_id(df: DataFrame, star: Snapshot) -> DataFrame:
    return df.join(
        star.read(schema.FACT_ENCOUNTERS).select("encounter_key", "encounter_id"),
        "encounter_key",
    )
