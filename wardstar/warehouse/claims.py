"""Claim loading: resolve current claim versions and maintain revenue totals and the claim-grain fact table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardstar.functions.dates import date_key, date_literal, start_of_day
from wardstar.operators.relational import (
    IdSet,
    latest_per_key,
    filter_by_batch_ids,
    matching,
    not_matching,
    all_not_null,
    union_all,
    within_span,
)
from wardstar.operators.skew import join_salted
from wardstar.operators.temporal import date_span
from wardstar.session import run_concurrently
from wardstar.sources.files import ZSTD_OPTIONS, materialize
from wardstar.sources.hospital import BILLING, BILLING_FEED, ENCOUNTERS
from wardstar.sources.readers import DataFrameSource
from wardstar.sources.store import Draft, Snapshot
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.calendar import extend_calendar
from wardstar.warehouse.dimensions import add_members, get_key_map
from wardstar.warehouse.encounters import look_up_facts, restate_measures, roll_up
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import CLAIM_STATUS, FACT_CLAIMS, FACT_ENCOUNTERS

# Ordering columns for deduplicating a claim's feed messages; the latest message takes precedence.
MESSAGE_ORDER = ("posted_at", "message_id")

CLAIM_CORRECTIONS = Table(
    "claim_corrections",
    "Feed messages that were the newest of their claim on arrival.",
    BILLING_FEED.fields,
)
PENDING_CLAIMS = Table(
    "held_claims",
    "Current feed messages whose encounter is not in the fact yet.",
    BILLING_FEED.fields,
)


def get_latest_claim_versions(messages: DataFrame) -> DataFrame:
    return latest_per_key(messages, ["billing_id"], MESSAGE_ORDER).select(
        *BILLING.columns
    )


def current_claims(billing: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per claim: its latest feed message, or its billing row if it has no messages."""
    return not_matching(billing, messages, "billing_id").unionByName(
        get_latest_claim_versions(messages)
    )


def claims_before(claims: DataFrame, cutoff: date | None) -> DataFrame:
    """Filter to claims before the cutoff, if any. Keep undated claims, which no incremental load would pick up."""
    return (
        claims.where(
            ~all_not_null("claim_date") | (col("claim_date") < date_literal(cutoff))
        )
        if cutoff
        else claims
    )


def get_effective_claims(
    warehouse: Snapshot, source: TableSource, encounters: DataFrame | None = None
) -> DataFrame:
    """Return the claims behind the warehouse totals: billing before the cutoff, merged with applied corrections.

    If `encounters` is given, it must be materialized, and only its claims are returned. Billing is then
    filtered first, which limits the scan to their ID range and avoids a shuffle for small sets of encounters.
    """
    claims = claims_before(source.read(BILLING), LoadOptions.of(warehouse).cutoff)
    corrections = (
        warehouse.read(CLAIM_CORRECTIONS) if warehouse.has(CLAIM_CORRECTIONS) else None
    )
    if encounters is None:
        return claims if corrections is None else current_claims(claims, corrections)
    encounter_ids = IdSet.of(encounters, "encounter_id")
    if corrections is None:
        return encounter_ids.matching(claims)
    uncorrected = IdSet.of(corrections, "billing_id").not_matching(
        encounter_ids.matching(claims)
    )
    corrected = get_latest_claim_versions(
        filter_by_batch_ids(
            corrections, encounter_ids.matching(corrections), "billing_id"
        )
    )
    return uncorrected.unionByName(encounter_ids.matching(corrected))


def quarantine_claims(
    draft: Draft,
    source: TableSource,
    claims: DataFrame,
    facts: DataFrame,
    due: date | None,
) -> None:
    """Quarantine claims with no matching encounter in `facts`, so that no revenue is silently dropped.

    Claims for encounters dated on or after `due` are deferred to the incremental load of those encounters.
    """
    unmatched_claims = IdSet.of(facts, "encounter_id").not_matching(claims)
    if due:
        future_encounters = source.read(ENCOUNTERS).where(
            col("encounter_date") >= start_of_day(due)
        )
        unmatched_claims = IdSet.of(future_encounters, "encounter_id").not_matching(
            unmatched_claims
        )
    draft.append(
        BILLING.quarantine, unmatched_claims.withColumn("reason", lit("encounter"))
    )


def read_quarantined_rows(warehouse: Snapshot, table: Table) -> DataFrame:
    """Read a source table's quarantined rows, excluding corrected claims, which are counted or pending instead."""
    rows = warehouse.read(table.quarantine)
    if table is BILLING and warehouse.has(CLAIM_CORRECTIONS):
        return not_matching(rows, warehouse.read(CLAIM_CORRECTIONS), "billing_id")
    return rows


def add_claims(draft: Draft, source: TableSource, facts: DataFrame) -> None:
    """Update the quarantine, pending claims and claim fact table for newly loaded encounter facts.

    Source claims that match these facts must already be aggregated into them.
    """
    options = LoadOptions.of(draft)
    if BILLING not in options.measures:
        return
    claims = source.read(BILLING)
    quarantine_claims(draft, source, claims, facts, options.cutoff)
    if options.quarantine_overflow:
        overflow_claims = matching(
            claims, facts.where("claim_count = 0"), "encounter_id"
        )
        draft.append(
            BILLING.quarantine,
            overflow_claims.withColumn("reason", lit("total_overflow")),
        )
    if draft.has(PENDING_CLAIMS):
        draft.replace(
            PENDING_CLAIMS,
            not_matching(draft.read(PENDING_CLAIMS), facts, "encounter_id"),
        )
    if draft.has(FACT_CLAIMS):
        draft.append(
            FACT_CLAIMS,
            _build_claim_facts(draft, claims, facts.where("claim_count > 0")),
        )


def enable_billing_measures(draft: Draft, source: TableSource) -> Draft:
    """Give a fact that was loaded without billing its revenue totals, and keep them from now on."""
    options = LoadOptions.of(draft)
    if BILLING not in options.measures:
        replace(options, measures=(*options.measures, BILLING)).record_in(draft)
        claims = get_effective_claims(draft, source)
        facts = draft.read(FACT_ENCOUNTERS)
        restate_measures(draft, facts, [roll_up(claims, BILLING)])
        quarantine_claims(draft, source, claims, facts, options.cutoff)
    return draft


def refresh_claims(draft: Draft, source: TableSource, facts: DataFrame) -> DataFrame:
    """Recompute revenue and claim fact rows for the materialized `facts`. Return the encounter facts that changed."""
    claims = materialize(
        get_effective_claims(draft, source, facts), "claims", **ZSTD_OPTIONS
    )

    def refresh_claim_fact() -> None:
        if draft.has(FACT_CLAIMS):
            draft.replace_rows_of(
                FACT_CLAIMS,
                facts,
                ["encounter_key"],
                _build_claim_facts(draft, claims, facts),
            )

    steps = [
        partial(restate_measures, draft, facts, [roll_up(claims, BILLING)]),
        refresh_claim_fact,
    ]
    return run_concurrently(draft.spark, steps)[0]


def get_claim_revisions(
    draft: Draft, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new version of each changed claim, and the corrections previously applied to those claims.

    Messages that duplicate or predate an applied correction are ignored.
    """
    applied = filter_by_batch_ids(
        draft.create(CLAIM_CORRECTIONS).read(CLAIM_CORRECTIONS), messages, "billing_id"
    )
    candidates = union_all([messages, applied.withColumn("applied", lit(True))])
    latest_versions = latest_per_key(
        candidates, ["billing_id"], [*MESSAGE_ORDER, "applied"]
    )
    new_versions = materialize(
        latest_versions.where(~all_not_null("applied")).drop("applied"),
        "claim-versions",
        **ZSTD_OPTIONS,
    )
    return new_versions, applied.join(new_versions, "billing_id", "left_semi")


def apply_messages(draft: Draft, source: TableSource, messages: DataFrame) -> None:
    """Apply feed messages to the encounter fact's revenue totals, tolerating duplicate and out-of-order delivery.

    Reassigning a claim updates both its old and new encounters. A claim whose encounter is not in the
    fact table stays pending, and is counted as soon as that encounter is loaded.
    """
    enable_billing_measures(draft, source)
    new_versions, prior_versions = get_claim_revisions(draft, messages)
    affected_keys = materialize(
        new_versions.unionByName(prior_versions).select("billing_id", "encounter_id"),
        "named-claims",
    )
    affected_billing = _get_affected_billing(source.read(BILLING), affected_keys)
    facts = materialize(
        look_up_facts(draft, union_all([affected_keys, affected_billing])),
        "touched-facts",
        **ZSTD_OPTIONS,
    )

    still_pending = (
        draft.create(PENDING_CLAIMS)
        .read(PENDING_CLAIMS)
        .join(new_versions, "billing_id", "left_anti")
    )
    draft.append(CLAIM_CORRECTIONS, new_versions)
    steps = [
        partial(
            refresh_claims,
            draft,
            DataFrameSource(draft.spark, {BILLING.name: affected_billing}),
            facts,
        ),
        partial(
            draft.replace,
            PENDING_CLAIMS,
            still_pending.unionByName(
                not_matching(new_versions, facts, "encounter_id")
            ),
        ),
    ]
    run_concurrently(draft.spark, steps)


def load_claim_fact(draft: Draft, source: TableSource) -> Draft:
    """Build the claim-grain fact table from the effective claims. All later warehouse updates maintain it."""
    billed_encounters = (
        enable_billing_measures(draft, source)
        .read(FACT_ENCOUNTERS)
        .where("claim_count > 0")
    )
    return draft.replace(
        FACT_CLAIMS,
        _build_claim_facts(
            draft, get_effective_claims(draft, source), billed_encounters
        ),
    )


def _get_affected_billing(billing: DataFrame, named: DataFrame) -> DataFrame:
    """Return billing rows for the claims in `named` and for every encounter they reference or were billed to.

    A second lookup is needed only if a claim was reassigned from an encounter that is not in `named`.
    """
    rows = within_span(billing, named, *named.columns)
    for key in named.columns:
        rows = IdSet.of(named, key).marked(rows, f"by_{key}")
    rows = materialize(
        rows.where(all_not_null("by_billing_id") | all_not_null("by_encounter_id")),
        "billed-claims",
        **ZSTD_OPTIONS,
    )
    reassigned_claims = rows.where(
        all_not_null("encounter_id") & ~all_not_null("by_encounter_id")
    )
    if reassigned_claims.isEmpty():
        return rows
    original_encounter_rows = materialize(
        filter_by_batch_ids(billing, reassigned_claims, "encounter_id"),
        "left-claims",
        **ZSTD_OPTIONS,
    )
    return union_all(
        [rows.where(all_not_null("by_encounter_id")), original_encounter_rows]
    )


def _build_claim_facts(draft: Draft, claims: DataFrame, facts: DataFrame) -> DataFrame:
    """Build claim fact rows for the given encounters, first adding new statuses and dates to their dimensions."""
    steps = [
        partial(
            add_members,
            draft,
            DataFrameSource(draft.spark, {BILLING.name: claims}),
            CLAIM_STATUS,
        ),
        partial(extend_calendar, draft, [date_span(claims, "claim_date")]),
    ]
    run_concurrently(draft.spark, steps)
    return (
        join_salted(claims, facts, "encounter_id", "billing_id")
        .join(get_key_map(draft, CLAIM_STATUS), "claim_status", "left")
        .withColumn("claim_date_key", date_key("claim_date"))
    )
