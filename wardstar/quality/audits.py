"""Audits of loaded and rejected rows, and of rows that pass every constraint but still distort metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardstar.functions.clinical import is_inpatient
from wardstar.operators.relational import later_copies, all_not_null, union_all
from wardstar.operators.temporal import TimedFrame, count_overlaps
from wardstar.sources.hospital import BILLING, ENCOUNTERS, SOURCE_TABLES
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.claims import read_quarantined_rows
from wardstar.warehouse.encounters import (
    COUNT_MEASURES,
    is_loadable_encounter,
    with_dimension_keys,
    rejection_reason,
    with_measures,
)
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import BRIDGES_ONLY, ENCOUNTERS_ONLY, LoadOptions
from wardstar.warehouse.schema import BRIDGES, CHILD_TABLES, FACT_ENCOUNTERS
from wardstar.warehouse.star import StarView, open_star

# Claims that match on all of these columns are treated as duplicate submissions of one claim.
CLAIM_DEDUP_KEY = ("encounter_id", "claim_date", "claim_amount")


def row_counts(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    count_dfs = {
        table.name: source.read(table).agg(count("*").alias("row_count"))
        for table in tables
    }
    return union_all(
        count_df.select(lit(name).alias("table_name"), "row_count")
        for name, count_df in count_dfs.items()
    )


def warehouse_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact and bridge table row counts: actual counts for a warehouse, expected counts for source tables.

    The two should match, so comparing them is the quickest way to validate a load.
    """
    tables = (FACT_ENCOUNTERS, *(bridge.table for bridge in BRIDGES))
    return row_counts(open_star(spark, source, BRIDGES_ONLY), tables)


def quarantine_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count quarantined rows by source table and reason. Runs a load first if `source` is not a warehouse."""
    star = open_star(spark, source, BRIDGES_ONLY)
    if isinstance(star, StarView):
        star = stage_load(spark, source, LoadOptions(measures=(BILLING,))).publish()
    quarantined_df = union_all(
        read_quarantined_rows(star, table).select(
            lit(table.name).alias("table_name"), "reason"
        )
        for table in SOURCE_TABLES
        if star.has(table.quarantine)
    )
    return quarantined_df.groupBy("table_name", "reason").agg(
        count("*").alias("row_count")
    )


def dropped_encounters_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter a load rejects, with its first rejection reason, child row counts and lost revenue."""
    tables = open_source(spark, source)
    keyed_df = with_dimension_keys(
        tables.read(ENCOUNTERS), StarView(spark, tables, ENCOUNTERS_ONLY)
    )
    rejected_df = keyed_df.where(~is_loadable_encounter()).select(
        "encounter_id", rejection_reason().alias("reason")
    )
    return with_measures(rejected_df, tables, CHILD_TABLES).select(
        *rejected_df.columns,
        *COUNT_MEASURES.values(),
        col("total_allowed_amount").alias("lost_allowed_amount"),
    )


def duplicate_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims that duplicate an earlier claim under a new id, which inflates revenue."""
    duplicates_df = later_copies(
        open_source(spark, source).read(BILLING), CLAIM_DEDUP_KEY, "billing_id"
    )
    original_billing_id = col("original_id").alias("original_billing_id")
    return duplicates_df.select(
        "billing_id",
        original_billing_id,
        *CLAIM_DEDUP_KEY,
        "allowed_amount",
        "set_size",
    )


def overlapping_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return overlapping inpatient stays of the same patient, which double-count bed days and discharges."""
    has_positive_duration = col("discharge_date") > col("encounter_date")
    stays_df = (
        open_source(spark, source)
        .read(ENCOUNTERS)
        .where(is_inpatient() & all_not_null("patient_id") & has_positive_duration)
    )
    intervals = TimedFrame(stays_df, "encounter_date", "encounter_id")
    return count_overlaps(
        intervals, "discharge_date", "patient_id", "overlap_count"
    ).where("overlap_count > 0")
