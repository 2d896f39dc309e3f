"""Apply the provider change feed to a stored warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from wardstar.operators.relational import any_of, filter_by_batch_ids
from wardstar.plans.table_loads import load_dimensions
from wardstar.sources.files import materialize
from wardstar.sources.hospital import PROVIDER_CHANGES, PROVIDERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Draft, Snapshot, open_store, partitions_of
from wardstar.warehouse.dimensions import with_natural_keys
from wardstar.warehouse.encounters import UNRESOLVED_ENCOUNTERS, get_provider_keys
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import ENCOUNTERS_ONLY
from wardstar.warehouse.providers import (
    PROVIDER_ATTRIBUTES,
    PROVIDER_HISTORY,
    extend_history,
    upsert_providers,
    init_provider_history,
)
from wardstar.warehouse.schema import (
    DIM_PROVIDER,
    FACT_CLAIMS,
    FACT_ENCOUNTERS,
    PROVIDER,
    SPECIALTY,
    UNKNOWN_KEY,
)

REPAIRABLE_KEYS = (PROVIDER.key, SPECIALTY.key)


def apply_provider_changes(
    spark: SparkSession, source: Source, warehouse: str
) -> Snapshot:
    """Upsert the feed into the provider dimension (SCD Type 1) and repair any Unknown keys in the fact table.

    Only Unknown provider and specialty keys are looked up again. Resolved keys never change, so
    historical encounters keep the specialty they were loaded with.
    """
    draft = open_store(spark, warehouse).edit()
    return stage_provider_changes(
        draft, open_source(spark, source).read(PROVIDER_CHANGES)
    ).publish()


def stage_provider_changes(draft: Draft, changes_df: DataFrame) -> Draft:
    upsert_providers(draft, changes_df)
    if draft.has(UNRESOLVED_ENCOUNTERS):
        repaired_df = materialize(_repair_fact_keys(draft), "repaired-facts")
        draft.merge(FACT_ENCOUNTERS, repaired_df)
        if draft.has(FACT_CLAIMS):
            claims_df = draft.read(
                FACT_CLAIMS, partitions_of(FACT_CLAIMS, repaired_df)
            ).drop(SPECIALTY.key)
            claims_df = claims_df.join(
                repaired_df.select("encounter_key", SPECIALTY.key), "encounter_key"
            )
            draft.replace_rows_of(
                FACT_CLAIMS, repaired_df, ["encounter_key"], claims_df
            )
    return draft


def _repair_fact_keys(warehouse: Snapshot) -> DataFrame:
    resolved_keys_df = (
        warehouse.read(UNRESOLVED_ENCOUNTERS)
        .join(get_provider_keys(warehouse), "provider_id")
        .select("encounter_id", struct(*REPAIRABLE_KEYS).alias("found"))
    )
    replacements = {
        key: when(col(key) == UNKNOWN_KEY, col("found")[key]) for key in REPAIRABLE_KEYS
    }
    return (
        filter_by_batch_ids(
            warehouse.read(FACT_ENCOUNTERS),
            warehouse.read(UNRESOLVED_ENCOUNTERS),
            "encounter_id",
        )
        .join(resolved_keys_df, "encounter_id")
        .where(any_of(replacement.isNotNull() for replacement in replacements.values()))
        .withColumns(
            {
                key: coalesce(replacement, key)
                for key, replacement in replacements.items()
            }
        )
        .drop("found")
    )


def record_provider_history(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> Snapshot:
    """Merge the feed into the stored provider history, initializing it from the roster if it does not exist."""
    source_tables = open_source(spark, source)
    draft = ensure_provider_history(spark, source, warehouse).edit()
    extend_history(draft, source_tables.read(PROVIDER_CHANGES))
    return draft.publish()


def ensure_provider_history(
    spark: SparkSession, source: Source, warehouse: str | None
) -> Snapshot:
    """Return the current snapshot, first publishing the roster as the provider history if none exists."""
    current = open_store(spark, warehouse)
    if current.has(PROVIDER_HISTORY):
        return current
    draft = current.edit()
    init_provider_history(draft, open_source(spark, source).read(PROVIDERS))
    return draft.publish()


def provider_scd_type1(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the provider dimension, apply the feed as SCD Type 1, and return each provider's load action."""
    before = load_dimensions(spark, source, [PROVIDER], warehouse)
    after = apply_provider_changes(spark, source, before.location)

    attributes = struct(*PROVIDER_ATTRIBUTES)
    previous_df = before.read(DIM_PROVIDER).select(
        "provider_id",
        col("provider_key").alias("previous_key"),
        attributes.alias("previous"),
    )
    load_action = (
        when(col("previous_key").isNull(), "inserted")
        .when(attributes != col("previous"), "updated")
        .otherwise("unchanged")
    )
    providers_df = after.read(DIM_PROVIDER).join(previous_df, "provider_id", "left")
    return providers_df.select(
        "provider_id",
        "provider_key",
        "previous_key",
        *PROVIDER_ATTRIBUTES,
        load_action.alias("load_action"),
    )


def provider_scd_type2(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Apply the feed as SCD Type 2 and return every provider version with its validity interval."""
    return record_provider_history(spark, source, warehouse).read(PROVIDER_HISTORY)


def unknown_member_repair(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load all encounters, apply the late-arriving provider records, and flag the Unknown keys they resolved."""
    before = stage_load(
        spark, source, replace(ENCOUNTERS_ONLY, keep_unknown=True), warehouse
    ).publish()
    after = apply_provider_changes(spark, source, before.location)

    previous_df = before.read(FACT_ENCOUNTERS).select(
        "encounter_key", struct(*REPAIRABLE_KEYS).alias("previous")
    )
    facts_df = after.read(FACT_ENCOUNTERS).join(previous_df, "encounter_key")
    return with_natural_keys(facts_df, after, PROVIDER, SPECIALTY).select(
        "encounter_id",
        "provider_id",
        "specialty_id",
        (col("provider_key") != col("previous.provider_key")).alias(
            "provider_repaired"
        ),
        (col("specialty_key") != col("previous.specialty_key")).alias(
            "specialty_repaired"
        ),
    )
