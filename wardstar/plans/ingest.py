"""Ingest an unvalidated raw export into normalized tables that satisfy their declared constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from wardstar.functions.rows import first_match
from wardstar.operators.bitmaps import count_duplicate_ids
from wardstar.operators.constraints import find_duplicate_values, too_long
from wardstar.operators.relational import all_not_null, union_all
from wardstar.session import run_concurrently
from wardstar.sources.catalog import register_tables
from wardstar.sources.files import materialize
from wardstar.sources.hospital import LOAD_ORDER, SOURCE_TABLES
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Draft, Snapshot, open_store
from wardstar.sources.table import Table, TableSource


def with_rejection_reason(
    df: DataFrame, table: Table, parent_tables: TableSource
) -> DataFrame:
    """Add a `reason` column naming the first declared constraint each row violates, or null if it is valid.

    All rows with a duplicate key or unique value are rejected, since there is no way to tell which is correct.
    """
    violation_conditions = {f"{table.id} is null": ~all_not_null(table.id)}
    flagged_df = df
    for field in table.fields:
        col_name = field.name
        flag_col = f"_matched_{field.name}"
        # Duplicate keys are rare, and a bitmap check rules them out far more cheaply than shuffling the table by key.
        if field.unique or (
            col_name == table.id and count_duplicate_ids(df, col_name).count()
        ):
            duplicates_df = find_duplicate_values(df, [col_name]).select(
                col_name, lit(True).alias(flag_col)
            )
            flagged_df = flagged_df.join(duplicates_df, col_name, "left")
            violation_conditions[f"{col_name} is repeated"] = all_not_null(flag_col)
        if field.max_length:
            violation_conditions[f"{col_name} is too long"] = too_long(field)
        if field.parent:
            parent_keys_df = parent_tables.read(field.parent).select(
                col(field.parent.id).alias(col_name), lit(True).alias(flag_col)
            )
            flagged_df = flagged_df.join(parent_keys_df, col_name, "left")
            violation_conditions[f"{col_name} is not in {field.parent.name}"] = (
                all_not_null(col_name) & ~all_not_null(flag_col)
            )
    return flagged_df.select(
        *table.columns, first_match(violation_conditions).alias("reason")
    )


def ingest(
    spark: SparkSession, source: Source, location: str | None = None
) -> Snapshot:
    """Overwrite all ten tables with the valid source rows, quarantine the rest, and publish the result.

    Parent tables load first and foreign keys are checked against the loaded rows, so rejections cascade
    to child tables.
    """
    raw = open_source(spark, source)
    draft = open_store(spark, location).start_over()
    for tables in LOAD_ORDER:
        run_concurrently(
            spark, [partial(_ingest_table, draft, raw, table) for table in tables]
        )
    return draft.publish()


def _ingest_table(draft: Draft, raw: TableSource, table: Table) -> None:
    checked_df = materialize(
        with_rejection_reason(raw.read(table), table, draft), table.name
    )
    writes = [
        partial(draft.replace, table, checked_df.where(~all_not_null("reason"))),
        partial(
            draft.replace, table.quarantine, checked_df.where(all_not_null("reason"))
        ),
    ]
    run_concurrently(draft.spark, writes)


def source_tables_load(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest the raw tables, register them in the catalog, and return read, loaded and rejected row counts."""
    snapshot = ingest(spark, source, location)
    register_tables(snapshot, SOURCE_TABLES, namespace, analyze=False)

    def count_rows_by_status(table: Table) -> DataFrame:
        return union_all([snapshot.read(table), snapshot.read(table.quarantine)]).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_read"),
            count_if(~all_not_null("reason")).alias("rows_loaded"),
            count("reason").alias("rows_rejected"),
        )

    return union_all(map(count_rows_by_status, SOURCE_TABLES))
