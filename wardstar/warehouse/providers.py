"""Apply provider changes to the warehouse as SCD Type 1 upserts or SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardstar.operators.relational import (
    join_null_safe,
    latest_per_key,
    matching,
    all_not_null,
    union_all,
)
from wardstar.operators.slowly_changing import build_scd_type2_versions, apply_scd_type1
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.hospital import PROVIDER_CHANGES, PROVIDERS
from wardstar.sources.store import Draft, partitions_of
from wardstar.sources.table import Field, Partitioning, Table, TableSource
from wardstar.warehouse.dimensions import assign_surrogate_keys
from wardstar.warehouse.schema import DIM_PROVIDER

PROVIDER_ATTRIBUTES = PROVIDERS.columns[1:]

# Ordering columns that determine the latest change for a provider.
CHANGE_ORDER = ("changed_at", "change_id")

BY_PROVIDER_BUCKET = Partitioning("provider_bucket", "pmod(xxhash64(provider_id), 16)")

PROVIDER_HISTORY = Table(
    "dim_provider_history",
    "One row per version of a provider, valid over [valid_from, valid_to), where null means no end.",
    (
        Field("provider_key", "bigint"),
        Field("provider_id", "bigint", required=True),
        Field("version_no", "int", required=True, default="1"),
        *DIM_PROVIDER.fields[2:],
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz"),
        Field("is_current", "boolean", required=True, default="true"),
    ),
    partitioning=BY_PROVIDER_BUCKET,
    sorted_by=("provider_id", "version_no"),
)

PROVIDER_RECORDS = Table(
    "provider_records",
    "The roster and the last change per provider and time, including those that opened no version.",
    PROVIDER_CHANGES.fields,
    key_width=0,
    partitioning=BY_PROVIDER_BUCKET,
)

APPLIED_CHANGES = Table(
    "applied_provider_changes",
    "The change that each overwritten provider's values are from.",
    PROVIDER_CHANGES.fields,
)


def get_current_providers(source: TableSource) -> DataFrame:
    """Return one row per provider from their latest change, falling back to the provider roster."""
    records = union_all([source.read(PROVIDERS), source.read(PROVIDER_CHANGES)])
    return latest_per_key(records, ["provider_id"], CHANGE_ORDER).select(
        *PROVIDERS.columns
    )


def upsert_providers(draft: Draft, changes: DataFrame) -> None:
    """Upsert each provider's latest change (SCD Type 1), regardless of arrival order. New providers get new keys."""
    all_changes = (
        draft.create(APPLIED_CHANGES).read(APPLIED_CHANGES).unionByName(changes)
    )
    draft.replace(
        APPLIED_CHANGES, latest_per_key(all_changes, ["provider_id"], CHANGE_ORDER)
    )
    updates = draft.read(APPLIED_CHANGES).select(*PROVIDERS.columns)
    existing_providers = draft.read(DIM_PROVIDER)
    new_providers, _ = assign_surrogate_keys(
        draft,
        DIM_PROVIDER,
        updates.join(existing_providers, "provider_id", "left_anti"),
        ["provider_id"],
    )
    draft.replace(
        DIM_PROVIDER,
        apply_scd_type1(existing_providers, updates, "provider_id").unionByName(
            new_providers
        ),
    )


def init_provider_history(draft: Draft, roster: DataFrame) -> None:
    """Create an initial version with a null (unbounded) `valid_from` for every provider on the roster."""
    versions, _ = assign_surrogate_keys(
        draft, PROVIDER_HISTORY, roster, ["provider_id"]
    )
    writes = [
        lambda: draft.replace(PROVIDER_HISTORY, versions),
        lambda: draft.replace(PROVIDER_RECORDS, roster),
    ]
    run_concurrently(draft.spark, writes)


def extend_history(draft: Draft, changes: DataFrame) -> None:
    """Merge changes into the SCD Type 2 history. The merge is idempotent and handles out-of-order changes.

    A backdated change can split a version or make a previous no-op change take effect, so each affected
    provider's history is rebuilt from all their records. A version with the same `valid_from` as an existing
    one keeps its surrogate key. Only the affected providers' buckets are read and rewritten.
    """
    buckets = partitions_of(PROVIDER_HISTORY, changes)
    existing_records = matching(
        draft.read(PROVIDER_RECORDS, buckets), changes, "provider_id"
    )
    combined_records = union_all(
        [changes, existing_records.withColumn("stored", lit(True))]
    )
    records = latest_per_key(
        combined_records, ["provider_id", "changed_at"], ["change_id", "stored"]
    )
    records = materialize(records, "provider-records")

    def rewrite_history() -> None:
        history = draft.read(PROVIDER_HISTORY, buckets)
        natural_key = ["provider_id", "valid_from"]
        versions = build_scd_type2_versions(
            records.withColumnRenamed("changed_at", "valid_from"),
            "provider_id",
            PROVIDER_ATTRIBUTES,
        )
        versions = join_null_safe(
            versions, history.select(*natural_key, "provider_key"), natural_key, "left"
        )
        versions = materialize(versions, "provider-versions")
        new_versions, _ = assign_surrogate_keys(
            draft,
            PROVIDER_HISTORY,
            versions.where(~all_not_null("provider_key")),
            natural_key,
        )
        keyed_versions = union_all(
            [versions.where(all_not_null("provider_key")), new_versions]
        )
        draft.replace_rows_of(
            PROVIDER_HISTORY,
            versions.where("is_current"),
            ["provider_id"],
            keyed_versions,
        )

    new_records = records.where(~all_not_null("stored"))
    run_concurrently(
        draft.spark,
        [rewrite_history, lambda: draft.append(PROVIDER_RECORDS, new_records)],
    )
