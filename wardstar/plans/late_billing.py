"""Apply the feed of late-arriving claims and corrections to stored revenue totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from wardstar.functions.numbers import MONEY_TOTAL_TYPE, total
from wardstar.operators.relational import join_null_safe, union_all
from wardstar.reports.joins import sum_claims_by_month_and_specialty
from wardstar.session import run_concurrently
from wardstar.sources.hospital import BILLING, BILLING_FEED
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.sources.table import Field, Table, TableSource
from wardstar.warehouse.claims import (
    CLAIM_CORRECTIONS,
    apply_messages,
    get_claim_revisions,
    current_claims,
    load_claim_fact,
)
from wardstar.warehouse.encounters import REVENUE_MEASURES, narrow_totals
from wardstar.warehouse.load import stage_load, start_standalone_draft
from wardstar.warehouse.options import REVENUE_ONLY
from wardstar.warehouse.schema import FACT_ENCOUNTERS

REVENUE_SUMMARY = Table(
    "revenue_summary",
    "Claims and allowed amounts by claim month and specialty.",
    (
        Field("month_start", "date"),
        Field("specialty_name", "string"),
        Field("claims", "bigint"),
        Field("allowed", MONEY_TOTAL_TYPE),
    ),
    key_width=2,
)


def apply_billing_feed(spark: SparkSession, source: Source, warehouse: str) -> Snapshot:
    """Update the fact table's totals from the billing feed and publish them. Reapplying a feed is idempotent."""
    source_tables = open_source(spark, source)
    draft = open_store(spark, warehouse).edit()
    apply_messages(draft, source_tables, source_tables.read(BILLING_FEED))
    return draft.publish()


def rebuild_claim_fact(spark: SparkSession, source: Source, warehouse: str) -> Snapshot:
    """Add the claim-grain fact table to a warehouse that lacks it, such as one populated by a streaming load."""
    return load_claim_fact(
        open_store(spark, warehouse).edit(), open_source(spark, source)
    ).publish()


def late_billing_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the fact table from billing, apply the feed, and return each encounter's totals with a `changed` flag."""
    before = stage_load(
        spark, source, replace(REVENUE_ONLY, limit_totals=True), warehouse
    ).publish()
    after = apply_billing_feed(spark, source, before.location)

    measures = struct(*REVENUE_MEASURES)
    previous_df = before.read(FACT_ENCOUNTERS).select(
        "encounter_id", measures.alias("previous")
    )
    facts_df = after.read(FACT_ENCOUNTERS).join(previous_df, "encounter_id")
    facts_df = facts_df.withColumn("changed", measures != col("previous"))
    return narrow_totals(facts_df).select("encounter_id", *REVENUE_MEASURES, "changed")


def store_revenue_summary(
    spark: SparkSession, source: Source, location: str | None = None
) -> Snapshot:
    """Publish revenue by claim month and specialty from the billing table, without applying the feed."""
    source_tables = open_source(spark, source)
    summary_df = _summarize_revenue(
        source_tables.read(BILLING).withColumn("sign", lit(1)), source_tables
    )
    return (
        start_standalone_draft(spark, location)
        .replace(REVENUE_SUMMARY, summary_df)
        .publish()
    )


def refresh_revenue_summary(
    spark: SparkSession, source: Source, location: str
) -> Snapshot:
    """Add the feed's new claim versions to the stored summary and subtract the versions they supersede.

    Applied versions are published atomically with the summary, so no message is applied twice. Claims
    are subtracted from their current specialty, so rebuild the summary after a provider changes specialty.
    """
    source_tables = open_source(spark, source)
    draft = open_store(spark, location).edit()
    new_versions_df, prior_versions_df = get_claim_revisions(
        draft, source_tables.read(BILLING_FEED)
    )
    superseded_df = current_claims(
        source_tables.read(BILLING).join(new_versions_df, "billing_id", "left_semi"),
        prior_versions_df,
    )
    deltas_df = union_all(
        [
            new_versions_df.withColumn("sign", lit(1)),
            superseded_df.withColumn("sign", lit(-1)),
        ]
    )
    summary_df = (
        union_all(
            [draft.read(REVENUE_SUMMARY), _summarize_revenue(deltas_df, source_tables)]
        )
        .groupBy(*REVENUE_SUMMARY.key)
        .agg(F.sum("claims").alias("claims"), total("allowed").alias("allowed"))
        .where(col("claims") != 0)
    )
    writes = [
        lambda: draft.replace(REVENUE_SUMMARY, summary_df),
        lambda: draft.append(CLAIM_CORRECTIONS, new_versions_df),
    ]
    run_concurrently(spark, writes)
    return draft.publish()


def _summarize_revenue(signed_claims_df: DataFrame, source: TableSource) -> DataFrame:
    sums = {
        "claims": col("sign"),
        "allowed": zeroifnull("allowed_amount") * col("sign"),
    }
    return sum_claims_by_month_and_specialty(signed_claims_df, source, sums)


def revenue_summary_refresh(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Store the monthly revenue summary, refresh it from the feed, and return each group's totals before and after."""
    before = store_revenue_summary(spark, source, location)
    after = refresh_revenue_summary(spark, source, before.location)

    join_keys = REVENUE_SUMMARY.key
    joined_df = join_null_safe(
        before.read(REVENUE_SUMMARY).toDF(
            *join_keys, "claims_before", "allowed_before"
        ),
        after.read(REVENUE_SUMMARY).toDF(*join_keys, "claims_after", "allowed_after"),
        join_keys,
        "full",
    )
    measure_cols = ["claims_before", "claims_after", "allowed_before", "allowed_after"]
    allowed_change = (col("allowed_after") - col("allowed_before")).cast(
        MONEY_TOTAL_TYPE
    )
    zero_filled_df = joined_df.select(
        *join_keys, *(zeroifnull(name).alias(name) for name in measure_cols)
    )
    return zero_filled_df.withColumn("allowed_change", allowed_change)
