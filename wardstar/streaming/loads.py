"""Streaming loads into the star schema. Each micro-batch goes through the same steps as the batch job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wardstar.functions.numbers import total
from wardstar.operators.relational import all_not_null, union_all
from wardstar.plans.provider_changes import ensure_provider_history
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.hospital import (
    BILLING,
    BILLING_FEED,
    ENCOUNTERS,
    PROVIDER_CHANGES,
)
from wardstar.sources.readers import Export, DataFrameSource, open_file_source
from wardstar.sources.store import Draft, Snapshot, open_store, publish_with_retry
from wardstar.sources.table import TableSource
from wardstar.streaming.sink import run_stream
from wardstar.warehouse import schema
from wardstar.warehouse.calendar import extend_calendar, table_spans
from wardstar.warehouse.claims import (
    PENDING_CLAIMS,
    apply_messages,
    enable_billing_measures,
)
from wardstar.warehouse.dimensions import add_members, with_natural_keys
from wardstar.warehouse.encounters import (
    COUNT_MEASURES,
    REVENUE_MEASURES,
    TOTAL_MEASURES,
    get_month_partitions,
    narrow_totals,
)
from wardstar.warehouse.load import add_arrivals, find_new_arrivals, stage_load
from wardstar.warehouse.options import ENCOUNTERS_ONLY, REVENUE_ONLY, LoadOptions
from wardstar.warehouse.providers import PROVIDER_HISTORY, extend_history

FIXED_DIMENSIONS = (
    schema.PATIENT,
    schema.PROVIDER,
    schema.SPECIALTY,
    schema.DEPARTMENT,
)


def stream_fact_append(
    spark: SparkSession,
    source: str | Export,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append streamed encounters to the fact table, with default measures until their links and claims load.

    The patient, provider, specialty and department dimensions are updated at job start. Once the
    warehouse contains links or claims, new encounters are loaded with their matching rows from the source.
    """
    file_source = open_file_source(spark, source)
    initial_snapshot = publish_with_retry(
        open_store(spark, warehouse),
        partial(_prepare_encounter_load, file_source, ENCOUNTERS_ONLY),
    )
    snapshot = run_stream(
        file_source.stream(ENCOUNTERS),
        initial_snapshot,
        "encounters",
        partial(_append_encounters, file_source),
        every,
    )
    facts = with_natural_keys(
        snapshot.read(schema.FACT_ENCOUNTERS), snapshot, *FIXED_DIMENSIONS
    )
    return narrow_totals(facts).select(
        "encounter_key",
        "encounter_id",
        *(dimension.natural_key for dimension in FIXED_DIMENSIONS),
        "encounter_date_key",
        "length_of_stay_days",
        "is_inpatient_flag",
        *COUNT_MEASURES.values(),
        *TOTAL_MEASURES,
    )


def stream_late_billing_upsert(
    spark: SparkSession,
    source: str | Export,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the fact table's revenue measures from the claim feed.

    A missing fact table is loaded first. If it was loaded without billing, its totals are backfilled first.
    """
    file_source = open_file_source(spark, source)

    def prepare(current: Snapshot) -> Draft:
        if current.has(schema.FACT_ENCOUNTERS):
            return enable_billing_measures(current.edit(), file_source)
        return stage_load(spark, file_source, REVENUE_ONLY, current.location)

    def upsert(draft: Draft, messages: DataFrame) -> None:
        apply_messages(draft, file_source, messages)

    initial_snapshot = publish_with_retry(open_store(spark, warehouse), prepare)
    snapshot = run_stream(
        file_source.stream(BILLING_FEED),
        initial_snapshot,
        "late-billing",
        upsert,
        every,
    )
    return narrow_totals(snapshot.read(schema.FACT_ENCOUNTERS)).select(
        "encounter_id", *REVENUE_MEASURES
    )


def stream_encounters_and_claims(
    spark: SparkSession,
    source: str | Export,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one fact table from independent streams of encounters, claims and corrections.

    The three streams share micro-batches, which keeps them in sync. A billing row is treated as the oldest
    version of its claim. Returns revenue per encounter, from either the fact table or pending claims.
    """
    file_source = open_file_source(spark, source)
    streamed_tables = (ENCOUNTERS, BILLING, BILLING_FEED)
    # Claims come only from the stream, so lookups use an empty billing table.
    static_source = DataFrameSource(
        spark, {BILLING.name: BILLING.empty(spark)}, fallback=file_source
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch = materialize(batch, "arrivals")
        encounters, *claims = (
            batch.where(all_not_null(table.name)).select(f"{table.name}.*")
            for table in streamed_tables
        )
        _append_encounters(static_source, draft, encounters)
        apply_messages(draft, static_source, union_all(claims))

    stream = union_all(
        file_source.stream(table).select(struct("*").alias(table.name))
        for table in streamed_tables
    )
    initial_snapshot = publish_with_retry(
        open_store(spark, warehouse),
        partial(_prepare_encounter_load, static_source, REVENUE_ONLY),
    )
    snapshot = run_stream(
        stream, initial_snapshot, "encounters-and-claims", process_batch, every
    )

    facts = narrow_totals(snapshot.read(schema.FACT_ENCOUNTERS)).withColumn(
        "in_fact", lit(True)
    )
    pending_columns = {
        "in_fact": lit(False),
        "claim_count": lit(1),
        **{name: col(amount_col) for name, amount_col in TOTAL_MEASURES.items()},
    }
    revenue = union_all(
        [facts, snapshot.read(PENDING_CLAIMS).withColumns(pending_columns)]
    ).groupBy("encounter_id", "in_fact")
    return revenue.agg(
        F.sum("claim_count").alias("claim_count"),
        *(total(name).alias(name) for name in TOTAL_MEASURES),
    )


def stream_provider_history(
    spark: SparkSession,
    source: str | Export,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the provider history from a change feed with backdated, out-of-order updates."""
    file_source = open_file_source(spark, source)
    initial_snapshot = ensure_provider_history(spark, file_source, warehouse)
    snapshot = run_stream(
        file_source.stream(PROVIDER_CHANGES),
        initial_snapshot,
        "provider-history",
        extend_history,
        every,
    )
    return snapshot.read(PROVIDER_HISTORY).drop("provider_key")


def _prepare_encounter_load(
    source: TableSource, options: LoadOptions, current: Snapshot
) -> Draft:
    """Update the fixed dimensions, and create an empty fact table with these options if none exists."""
    draft = current.edit()
    if not draft.has(schema.FACT_ENCOUNTERS):
        options.record_in(draft).create(schema.FACT_ENCOUNTERS, PENDING_CLAIMS)
    run_concurrently(
        draft.spark,
        [
            partial(add_members, draft, source, dimension)
            for dimension in FIXED_DIMENSIONS
        ],
    )
    return draft


def _append_encounters(
    source: TableSource, draft: Draft, encounters: DataFrame
) -> None:
    arrivals = find_new_arrivals(
        draft, source, encounters, get_month_partitions(encounters)
    )
    steps = [
        partial(add_members, draft, arrivals, schema.ENCOUNTER_TYPE),
        partial(
            extend_calendar,
            draft,
            table_spans(arrivals, LoadOptions.of(draft).activity_tables),
        ),
    ]
    run_concurrently(draft.spark, steps)
    add_arrivals(draft, arrivals)
