"""Validate source data against declared constraints and business rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardstar.functions.dates import as_date
from wardstar.functions.numbers import exceeds_money
from wardstar.functions.rows import explode_matches, explode_structs, make_struct
from wardstar.operators import constraints
from wardstar.operators.profile import profile_columns
from wardstar.operators.relational import union_all
from wardstar.sources import hospital
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import Table
from wardstar.warehouse.encounters import TOTAL_MEASURES, roll_up
from wardstar.warehouse.options import FULL_LOAD
from wardstar.warehouse.schema import BRIDGES

# Tables that users and feeds continually append to, as opposed to curated reference and link tables.
INPUT_TABLES = (
    hospital.PATIENTS,
    hospital.PROVIDERS,
    hospital.ENCOUNTERS,
    hospital.BILLING,
    hospital.BILLING_FEED,
    hospital.PROVIDER_CHANGES,
)

# Columns that are nullable in the source but required to load a row into the warehouse.
REQUIRED_COLUMNS = {
    hospital.ENCOUNTERS: (
        "patient_id",
        "provider_id",
        "department_id",
        "encounter_type",
        "encounter_date",
    ),
    hospital.PROVIDERS: ("specialty_id",),
    hospital.SPECIALTIES: ("specialty_name",),
    hospital.DEPARTMENTS: ("department_name",),
    hospital.DIAGNOSIS_CODES: ("icd10_code",),
    hospital.PROCEDURE_CODES: ("cpt_code",),
    hospital.ENCOUNTER_DIAGNOSES: ("encounter_id", "diagnosis_id"),
    hospital.ENCOUNTER_PROCEDURES: ("encounter_id", "procedure_id"),
    hospital.BILLING: ("encounter_id",),
}


def _with_table_and_column(
    df: DataFrame, table: Table, column: str | None = None
) -> DataFrame:
    metadata_columns = [
        lit(table.name).alias("table_name"),
        *([lit(column).alias("column_name")] if column else []),
    ]
    return df.select(*metadata_columns, "*")


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return null or duplicate key values that would violate a source or bridge table's primary key."""
    tables = open_source(spark, source)
    primary_keys = {table: table.key for table in INPUT_TABLES}
    primary_keys |= {
        bridge.links: ["encounter_id", bridge.dimension.natural_key]
        for bridge in BRIDGES
    }

    def find_violations(table: Table) -> DataFrame:
        violations_df = constraints.find_key_violations(
            tables.read(table), primary_keys[table]
        )
        return _with_table_and_column(
            violations_df.withColumnsRenamed(
                dict(zip(primary_keys[table], ("key_1", "key_2")))
            ),
            table,
        )

    return union_all(map(find_violations, primary_keys)).select(
        "table_name", "key_1", "key_2", "row_count", "problem"
    )


def check_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return MRNs shared by multiple patients, and duplicate names or codes that reports would group together."""
    tables = open_source(spark, source)
    label_columns = {
        dimension.source: dimension.label
        for dimension in FULL_LOAD.dimensions
        if dimension.label
    }

    def find_duplicates(table: Table, column: str) -> DataFrame:
        id_bounds = (
            F.min(table.id).alias("first_id"),
            F.max(table.id).alias("last_id"),
        )
        duplicates_df = constraints.find_duplicate_values(
            tables.read(table), [column], *id_bounds
        )
        return _with_table_and_column(
            duplicates_df.withColumnRenamed(column, "repeated_value"), table, column
        )

    return union_all(
        find_duplicates(table, column)
        for table, column in {hospital.PATIENTS: "mrn", **label_columns}.items()
    )


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count of every required source column, including columns with no nulls."""
    tables = open_source(spark, source)
    null_counts_df = union_all(
        _with_table_and_column(
            constraints.count_nulls(tables.read(table), table.id, columns), table
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )
    return null_counts_df.withColumn("passed", col("null_count") == 0)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign key values in the normalized tables and billing feed that have no parent row."""
    tables = open_source(spark, source)
    return union_all(
        _with_table_and_column(
            constraints.find_missing_parents(
                tables.read(table),
                field.name,
                tables.read(field.parent),
                field.parent.id,
            ),
            table,
            field.name,
        )
        for table in (*hospital.SOURCE_TABLES, hospital.BILLING_FEED)
        for field in table.foreign_keys
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return strings that exceed their declared length, and encounters whose claim totals overflow the money type."""
    tables = open_source(spark, source)
    length_violations_df = union_all(
        _with_table_and_column(
            constraints.find_length_violations(tables.read(table), table), table
        )
        for table in INPUT_TABLES
    )
    total_structs = [
        make_struct(column_name=amount_column, total_amount=col(total_column))
        for total_column, amount_column in TOTAL_MEASURES.items()
    ]
    overflow_df = (
        roll_up(tables.read(hospital.BILLING), hospital.BILLING)
        .select(col("encounter_id").alias("row_id"), explode_structs(total_structs))
        .where(exceeds_money("total_amount"))
    )
    return union_all(
        [
            length_violations_df.distinct(),
            _with_table_and_column(overflow_df, hospital.BILLING),
        ]
    )


def check_dates_and_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows with inconsistent dates or amounts. No constraint catches them, but they distort reports."""
    tables = open_source(spark, source)

    def find_rule_violations(table: Table, parent: Table, **rules: Column) -> DataFrame:
        joined_df = tables.read(table).join(tables.read(parent), parent.id, "left")
        return joined_df.select(
            explode_matches(rules).alias("rule_name"),
            col(table.id).alias("row_id"),
            "encounter_id",
        )

    encounter_day = as_date("encounter_date")
    discharge_day = as_date("discharge_date")
    encounter_violations_df = find_rule_violations(
        hospital.ENCOUNTERS,
        hospital.PATIENTS,
        discharge_before_start=col("discharge_date") < col("encounter_date"),
        encounter_before_birth=encounter_day < col("date_of_birth"),
    )
    procedure_violations_df = find_rule_violations(
        hospital.ENCOUNTER_PROCEDURES,
        hospital.ENCOUNTERS,
        procedure_before_encounter=col("procedure_date") < encounter_day,
        procedure_after_discharge=col("procedure_date") > discharge_day,
    )
    claim_violations_df = find_rule_violations(
        hospital.BILLING,
        hospital.ENCOUNTERS,
        claim_before_encounter=col("claim_date") < encounter_day,
        allowed_above_claim=F.abs("allowed_amount") > F.abs("claim_amount"),
    )
    return union_all(
        [encounter_violations_df, procedure_violations_df, claim_violations_df]
    )


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row, null and exact distinct counts, plus min and max, for every column of the ten normalized tables."""
    tables = open_source(spark, source)
    return profile_columns(
        {table.name: tables.read(table) for table in hospital.SOURCE_TABLES}
    )
