"""Backfill late-arriving rows that reached the source after their period was loaded."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.full_load import monthly_control_totals
from wardstar.plans.provider_changes import apply_provider_changes
from wardstar.session import run_concurrently
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import DataFrameSource, Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.warehouse.claims import add_claims, get_effective_claims
from wardstar.warehouse.encounters import restate_measures, roll_up
from wardstar.warehouse.load import (
    add_arrivals,
    add_bridges,
    add_dimensions,
    find_new_arrivals,
    stage_load,
    filter_to_cutoff,
)
from wardstar.warehouse.options import ENCOUNTERS_ONLY, REVENUE_ONLY, LoadOptions
from wardstar.warehouse.schema import (
    BRIDGES,
    CHILD_TABLES,
    FACT_CLAIMS,
    FACT_ENCOUNTERS,
)


def backfill_encounters(
    spark: SparkSession, source: Source, warehouse: str
) -> Snapshot:
    """Publish pre-cutoff encounters that are missing from the fact table, with their bridge rows and claims.

    These were either entered after their date was loaded, or quarantined because of a missing patient
    or provider that has since arrived. Rows that still cannot be loaded are quarantined again.
    """
    draft = open_store(spark, warehouse).edit()
    source_tables = filter_to_cutoff(open_source(spark, source), LoadOptions.of(draft))
    arrivals = find_new_arrivals(draft, source_tables, source_tables.read(ENCOUNTERS))
    add_dimensions(draft, arrivals)
    add_arrivals(draft, arrivals)
    return draft.publish()


def quarantine_replay(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the fact table, apply the provider feed, retry quarantined rows, and return the recovered encounters."""
    before = stage_load(spark, source, REVENUE_ONLY, warehouse).publish()
    apply_provider_changes(spark, source, before.location)
    after = backfill_encounters(spark, source, before.location)
    recovered_df = after.read(FACT_ENCOUNTERS).join(
        before.read(ENCOUNTERS.quarantine), "encounter_id"
    )
    return recovered_df.select(
        "encounter_id", "encounter_key", "reason", "claim_count", "total_allowed_amount"
    )


def backfill_children(spark: SparkSession, source: Source, warehouse: str) -> Snapshot:
    """Rebuild and publish fact measures, bridges and claims from the current source child rows, preserving all keys.

    This covers measures that a streaming load left at their defaults, and links or claims that arrived
    after the incremental load for their date. Only month partitions whose measures changed are rewritten.
    """
    draft = open_store(spark, warehouse).edit()
    replace(LoadOptions.of(draft), measures=CHILD_TABLES, bridges=BRIDGES).record_in(
        draft
    )
    source_tables = open_source(spark, source)
    source_tables = DataFrameSource(
        spark,
        {BILLING.name: get_effective_claims(draft, source_tables)},
        fallback=source_tables,
    )
    rollups = [roll_up(source_tables.read(child), child) for child in CHILD_TABLES]
    facts_df = draft.read(FACT_ENCOUNTERS)

    def rebuild_dependent_tables() -> None:
        add_dimensions(draft, source_tables)
        dependent_tables = [
            FACT_CLAIMS,
            *(bridge.table for bridge in BRIDGES),
            *(t.quarantine for t in CHILD_TABLES),
        ]
        draft.clear(*filter(draft.has, dependent_tables))
        run_concurrently(
            spark,
            [
                partial(load_fn, draft, source_tables, facts_df)
                for load_fn in (add_bridges, add_claims)
            ],
        )

    run_concurrently(
        spark,
        [rebuild_dependent_tables, partial(restate_measures, draft, facts_df, rollups)],
    )
    return draft.publish()


def late_children_backfill(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load only encounters, backfill their child rows, and return monthly totals, which match a full load."""
    initial_snapshot = stage_load(spark, source, ENCOUNTERS_ONLY, warehouse).publish()
    return monthly_control_totals(
        backfill_children(spark, source, initial_snapshot.location)
    )
