"""Warehouse maintenance that needs no new source rows: age refresh, deletes, compaction and storage cleanup."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from wardstar.functions.clinical import age_group
from wardstar.functions.numbers import total
from wardstar.operators.relational import later_copies, union_all
from wardstar.plans.late_billing import apply_billing_feed
from wardstar.plans.table_loads import load_dimensions
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.sources.table import Table
from wardstar.warehouse import schema
from wardstar.warehouse.dimensions import age_on
from wardstar.warehouse.encounters import DELETED_ENCOUNTERS, adjust_fact_totals
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import BRIDGES_ONLY, DEFAULT_LOAD_DATE, LoadOptions

# Encounters that match on all of these columns are duplicate registrations of the same visit.
ENCOUNTER_DEDUP_KEY = ("patient_id", "provider_id", "encounter_type", "encounter_date")

DEPENDENT_TABLES = (
    schema.BRIDGE_DIAGNOSES,
    schema.BRIDGE_PROCEDURES,
    schema.FACT_CLAIMS,
)


def refresh_age_groups(
    spark: SparkSession, warehouse: str, load_date: date
) -> Snapshot:
    """Publish the patient dimension with ages and age groups as of `load_date`. Other columns are unchanged."""
    draft = open_store(spark, warehouse).edit()
    replace(LoadOptions.of(draft), load_date=load_date).record_in(draft)
    age = age_on(load_date)
    patients_df = draft.read(schema.DIM_PATIENT).withColumns(
        {"age": age, "age_group": age_group(age)}
    )
    return draft.replace(schema.DIM_PATIENT, patients_df).publish()


def age_group_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    first_load_date: date = date(2025, 2, 28),
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the patient dimension, refresh it for a later date, and flag patients whose age group changed."""
    before = load_dimensions(
        spark, source, [schema.PATIENT], warehouse, first_load_date
    )
    after = refresh_age_groups(spark, before.location, load_date)

    previous_df = before.read(schema.DIM_PATIENT).select(
        "patient_id",
        col("patient_key").alias("previous_key"),
        col("age_group").alias("previous_age_group"),
    )
    is_changed = (col("age_group") != col("previous_age_group")).alias("changed")
    patients_df = after.read(schema.DIM_PATIENT).join(previous_df, "patient_id")
    key_cols = ["patient_id", "patient_key", "previous_key"]
    return patients_df.select(
        *key_cols, "previous_age_group", "age_group", is_changed, "age"
    )


def delete_encounters(
    spark: SparkSession, warehouse: str, encounters_df: DataFrame
) -> Snapshot:
    """Delete the given `encounter_id`s, cascade the delete to all referencing rows, and publish the result."""
    draft = open_store(spark, warehouse).edit()
    deletes_df = draft.read(schema.FACT_ENCOUNTERS).join(
        encounters_df, "encounter_id", "left_semi"
    )
    deletes_df = materialize(deletes_df, "deleted-facts").withColumn(
        "delete", lit(True)
    )

    def cascade_delete(table: Table) -> None:
        draft.replace_rows_of(table, deletes_df, ["encounter_key"], table.empty(spark))

    steps = [
        partial(draft.merge, schema.FACT_ENCOUNTERS, deletes_df, delete_when="delete"),
        partial(draft.append, DELETED_ENCOUNTERS, deletes_df),
        partial(adjust_fact_totals, draft, deletes_df, -1),
        *(
            partial(cascade_delete, table)
            for table in DEPENDENT_TABLES
            if draft.has(table)
        ),
    ]
    run_concurrently(spark, steps)
    return draft.publish()


def encounter_cascade_delete(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the fact and bridge tables, delete duplicate encounters, and count the rows deleted from each table."""
    before = stage_load(spark, source, BRIDGES_ONLY, warehouse).publish()
    encounters_df = open_source(spark, source).read(ENCOUNTERS)
    loaded_df = encounters_df.join(
        before.read(schema.FACT_ENCOUNTERS), "encounter_id", "left_semi"
    )
    after = delete_encounters(
        spark,
        before.location,
        later_copies(loaded_df, ENCOUNTER_DEDUP_KEY, "encounter_id"),
    )

    def count_deleted_rows(table: Table) -> DataFrame:
        versions_df = union_all(
            snapshot.read(table).select(lit(snapshot is after).alias("after"))
            for snapshot in (before, after)
        )
        rows_before = count_if(~col("after"))
        rows_after = count_if("after")
        return versions_df.agg(
            lit(table.name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_deleted"),
            rows_after.alias("rows_after"),
        )

    return union_all(
        map(
            count_deleted_rows,
            (schema.FACT_ENCOUNTERS, schema.BRIDGE_DIAGNOSES, schema.BRIDGE_PROCEDURES),
        )
    )


def compact(spark: SparkSession, location: str) -> Snapshot:
    """Compact the small files that incremental and streaming loads have appended to the tables at `location`."""
    draft = open_store(spark, location).edit()
    if not draft.version:
        raise LookupError(f"Nothing has been published at {location}")
    run_concurrently(
        spark, [partial(draft.compact, table) for table in draft.tables.values()]
    )
    return draft.publish()


def reclaim_storage(
    spark: SparkSession, location: str, keep_versions: int = 1
) -> Counter[str]:
    """Delete folders written by this run that no retained version references. Returns the bytes freed per table.

    Folders written by earlier runs are never deleted; `Snapshot.unused_folders` lists them for manual cleanup.
    """
    return open_store(spark, location).remove_own_unused_folders(keep_versions)


def warehouse_storage_reclaim(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load twice, apply the billing feed, delete superseded files, and compare stored and published row counts."""
    for _ in range(2):
        warehouse = (
            stage_load(spark, source, LoadOptions(limit_totals=True), warehouse)
            .publish()
            .location
        )
    snapshot = apply_billing_feed(spark, source, warehouse)
    freed_bytes = reclaim_storage(spark, warehouse)

    def summarize_storage(table: Table) -> DataFrame:
        stored_df = spark.read.schema(table.schema).parquet(
            snapshot.root.uri(table.name), recursiveFileLookup=True
        )
        revenue = (
            total("total_allowed_amount")
            if table is schema.FACT_ENCOUNTERS
            else lit(None)
        )
        return stored_df.agg(
            lit(table.name).alias("table_name"),
            lit(snapshot.read(table).count()).cast("long").alias("published_rows"),
            count("*").alias("stored_rows"),
            revenue.alias("stored_allowed_amount"),
            lit(freed_bytes[table.name]).cast("long").alias("freed_bytes"),
        )

    return union_all(
        map(
            summarize_storage,
            (schema.FACT_ENCOUNTERS, schema.BRIDGE_DIAGNOSES, schema.BRIDGE_PROCEDURES),
        )
    )
