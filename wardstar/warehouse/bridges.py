"""Bridge tables that link encounters to their diagnoses and procedures."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, min_by, row_number, when

from wardstar.functions.dates import date_key, start_of_day
from wardstar.functions.rows import first_match
from wardstar.operators.pairs import MAX_WIDE_GROUPS, find_wide_groups
from wardstar.operators.relational import IdSet, all_not_null
from wardstar.operators.sizing import estimate_task_count
from wardstar.operators.skew import SALT_COLUMN, HotKeys
from wardstar.session import run_concurrently
from wardstar.sources.files import ZSTD_OPTIONS, materialize
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.store import Draft, Snapshot
from wardstar.sources.table import TableSource
from wardstar.warehouse.dimensions import get_key_map
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import PROCEDURES, Bridge


def deduplicate_links(
    links: DataFrame, bridge: Bridge, warehouse: TableSource
) -> DataFrame:
    """Keep the link with the lowest ID for each encounter ID and code ID.

    Adds the code's surrogate key, which is null if the code is not in its dimension.
    """
    link_id, encounter_id, code_id, detail = bridge.links.columns
    deduplicated = links.groupBy(encounter_id, code_id).agg(
        min_by(detail, link_id).alias(detail)
    )
    return _with_code_keys(deduplicated, bridge, warehouse)


def _with_code_keys(
    links: DataFrame, bridge: Bridge, warehouse: TableSource
) -> DataFrame:
    *_, code_id, detail = bridge.links.columns
    keyed = links.join(get_key_map(warehouse, bridge.dimension), code_id, "left")
    return (
        keyed.withColumn("procedure_date_key", date_key(detail))
        if bridge is PROCEDURES
        else keyed
    )


def is_loadable_link(bridge: Bridge) -> Column:
    """Return whether a deduplicated link has both keys that the bridge table requires."""
    return all_not_null(*bridge.table.key)


def validate_links(
    links: DataFrame,
    bridge: Bridge,
    warehouse: TableSource,
    facts: DataFrame,
    waiting: IdSet | None = None,
    fact_tasks: int | None = None,
) -> DataFrame:
    """Add surrogate keys and a rejection `reason` to each link. The reason is null for valid links.

    Duplicate detection and the encounter lookup share one shuffle. Skewed encounters are salted by code.
    Rows with the same ID as the retained link count as that one link. Links of `waiting` encounters are excluded.
    The task count for `facts` is estimated by counting them, unless `fact_tasks` is given.
    """
    link_id, encounter_id, code_id, detail = bridge.links.columns
    link_tasks = estimate_task_count(links)
    partition_keys = [encounter_id, SALT_COLUMN]
    hot_keys = (
        HotKeys.of(links, encounter_id) if link_tasks > 1 else HotKeys(encounter_id, ())
    )
    dedup_window = Window.partitionBy(*partition_keys, code_id).orderBy(
        asc_nulls_last(link_id)
    )
    running_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        hot_keys.dealt(waiting.not_matching(links) if waiting else links, code_id)
        .repartition(
            max(link_tasks, fact_tasks or estimate_task_count(facts)), *partition_keys
        )
        .withColumns(
            {
                "repeated": row_number().over(dedup_window) > 1,
                "first_link": F.min(link_id).over(running_window),
            }
        )
        .where(~col("repeated") | (col(link_id) != col("first_link")))
        .withColumn(detail, when(all_not_null(link_id), col(detail)))
        .join(
            hot_keys.copied(
                facts.select(encounter_id, "encounter_key", "encounter_date_key")
            ),
            partition_keys,
            "left",
        )
    )
    missing_key_checks = {
        "encounter": ~all_not_null("encounter_key"),
        "code": ~all_not_null(bridge.dimension.key),
    }
    reason = first_match(missing_key_checks | {"repeated_link": col("repeated")})
    return _with_code_keys(ranked, bridge, warehouse).withColumn("reason", reason)


def find_pending_encounters(
    draft: Draft, source: TableSource, facts: DataFrame
) -> IdSet | None:
    """Return the IDs of source encounters on or after the cutoff that are not in `facts`, or None if no cutoff."""
    if not (cutoff := LoadOptions.of(draft).cutoff):
        return None
    post_cutoff_ids = IdSet.of(
        source.read(ENCOUNTERS).where(col("encounter_date") >= start_of_day(cutoff)),
        "encounter_id",
    )
    loaded_ids = IdSet.of(post_cutoff_ids.matching(facts), "encounter_id")
    return replace(post_cutoff_ids, ids=loaded_ids.not_matching(post_cutoff_ids.ids))


def add_links(
    draft: Draft,
    source: TableSource,
    bridge: Bridge,
    facts: DataFrame,
    waiting: IdSet | None,
) -> DataFrame:
    """Append the valid source links for `facts` to the bridge and quarantine the rest. Returns the valid links.

    Links of `waiting` encounters are skipped: they are loaded in the same increment as their encounter.
    """
    resolved = validate_links(source.read(bridge.links), bridge, draft, facts, waiting)
    # Only rejected links need their source IDs, so set them to null on valid links to save space.
    source_only_columns = [
        name for name in bridge.links.columns if name not in bridge.table.columns
    ]
    quarantine_columns = (
        when(all_not_null("reason"), col(name)).alias(name)
        for name in source_only_columns
    )
    resolved = materialize(
        resolved.select(*bridge.table.columns, *quarantine_columns, "reason"),
        "resolved-links",
        **ZSTD_OPTIONS,
    )
    valid = resolved.where(~all_not_null("reason"))
    rejected = resolved.where(all_not_null("reason"))
    writes = [
        lambda: draft.append(bridge.table, valid),
        lambda: draft.append(bridge.links.quarantine, rejected),
    ]
    run_concurrently(draft.spark, writes)
    return valid


def get_wide_encounters(warehouse: TableSource) -> list[int] | None:
    """Return the keys of encounters with very many links, or None if no load has recorded them."""
    return (
        warehouse.properties.get("wide_encounters")
        if isinstance(warehouse, Snapshot)
        else None
    )


def record_wide_encounters(draft: Draft, new_links: list[DataFrame]) -> None:
    """Store wide encounter keys so pair reports need not scan for them. This affects the plan, not the counts."""
    wide_keys = dict.fromkeys(
        [
            *(get_wide_encounters(draft) or []),
            *find_wide_groups(new_links, "encounter_key"),
        ]
    )
    draft.properties["wide_encounters"] = list(wide_keys)[:MAX_WIDE_GROUPS]
