"""The encounter fact table: validation, dimension key lookups and measures."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from wardstar.functions.clinical import is_inpatient, length_of_stay_days
from wardstar.functions.dates import date_key
from wardstar.functions.numbers import cast_money_checked, exceeds_money, total
from wardstar.functions.rows import first_match
from wardstar.operators.relational import (
    any_of,
    join_totals,
    filter_by_batch_ids,
    not_matching,
    all_not_null,
)
from wardstar.operators.skew import HotKeys
from wardstar.session import run_concurrently
from wardstar.sources.files import ZSTD_OPTIONS, materialize
from wardstar.sources.hospital import (
    BILLING,
    ENCOUNTER_DIAGNOSES,
    ENCOUNTER_PROCEDURES,
    ENCOUNTERS,
)
from wardstar.sources.store import MAX_BROADCAST_KEYS, Draft, Snapshot, partitions_of
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.dimensions import (
    get_key_map,
    get_last_surrogate_key,
    assign_surrogate_keys,
)
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import (
    DEPARTMENT,
    DIM_PROVIDER,
    ENCOUNTER_TYPE,
    FACT_ENCOUNTERS,
    PATIENT,
    SPECIALTY,
    UNKNOWN_KEY,
)

# Maps each rejection reason to the column that must be non-null for an encounter to load.
REQUIRED_KEY_BY_DIMENSION = {
    "patient": "patient_key",
    "provider": "provider_key",
    "specialty": "specialty_key",
    "department": "department_key",
    "encounter_type": "encounter_type",
    "encounter_date": "encounter_date",
}

COUNT_MEASURES = {
    ENCOUNTER_DIAGNOSES: "diagnosis_count",
    ENCOUNTER_PROCEDURES: "procedure_count",
    BILLING: "claim_count",
}
TOTAL_MEASURES = {
    "total_claim_amount": "claim_amount",
    "total_allowed_amount": "allowed_amount",
}
REVENUE_MEASURES = (COUNT_MEASURES[BILLING], *TOTAL_MEASURES)
REQUIRED_KEYS = [field.name for field in FACT_ENCOUNTERS.foreign_keys if field.required]
_RUNNING_TOTALS = {
    "fact_rows": "1",
    "total_claims": "claim_count",
    "total_allowed_amount": "total_allowed_amount",
}

UNRESOLVED_ENCOUNTERS = ENCOUNTERS.set_aside(
    "unresolved_encounters",
    "The source rows of encounters that were loaded with an Unknown key.",
)
DELETED_ENCOUNTERS = Table(
    "deleted_encounters",
    "Encounters that were deleted, and must not be loaded again.",
    FACT_ENCOUNTERS.fields[:2],
)


def is_loadable_encounter() -> Column:
    """Return whether a row from `with_dimension_keys` has a value in every required column."""
    return all_not_null(*REQUIRED_KEY_BY_DIMENSION.values())


def rejection_reason() -> Column:
    """Return the rejection reason for the first required column that is null in a `with_dimension_keys` row."""
    return first_match(
        {
            reason: col(name).isNull()
            for reason, name in REQUIRED_KEY_BY_DIMENSION.items()
        }
    )


def get_provider_keys(warehouse: TableSource) -> DataFrame:
    """Return the provider key and specialty key for each `provider_id`. The specialty key is null if unmatched."""
    providers = warehouse.read(DIM_PROVIDER).join(
        get_key_map(warehouse, SPECIALTY), "specialty_id", "left"
    )
    return providers.select("provider_id", "provider_key", "specialty_key")


def with_dimension_keys(
    encounters: DataFrame, warehouse: TableSource, salted: bool = False
) -> DataFrame:
    """Add dimension keys (null if unmatched) and row-level measures to each encounter.

    The specialty is the provider's, while the department is where the encounter took place. Date
    keys are computed directly to avoid joining the calendar once per date role.

    Shared records, such as the unidentified patient and the duty account, cause heavy join skew.
    If `salted`, these hot keys are detected first and salted to spread their encounters across all tasks.
    A stored provider dimension that is known to be small is broadcast instead.
    """
    derived_columns = {
        "encounter_date_key": date_key("encounter_date"),
        "discharge_date_key": date_key("discharge_date"),
        "length_of_stay_days": length_of_stay_days(),
        "is_inpatient_flag": coalesce(is_inpatient(), lit(False)),
    }
    key_maps = {
        "patient_id": get_key_map(warehouse, PATIENT),
        "provider_id": get_provider_keys(warehouse),
    }
    broadcast_providers = (
        isinstance(warehouse, Snapshot)
        and 0 < get_last_surrogate_key(warehouse, DIM_PROVIDER) <= MAX_BROADCAST_KEYS
    )
    join_keys = ["patient_id"] if broadcast_providers else list(key_maps)
    skew_checks = [partial(HotKeys.of, encounters, key) for key in join_keys]
    hot_key_sets = (
        run_concurrently(encounters.sparkSession, skew_checks)
        if salted
        else [HotKeys(key, ()) for key in join_keys]
    )
    for hot_keys in hot_key_sets:
        encounters = hot_keys.join(
            encounters, key_maps[hot_keys.key], "encounter_id", "left"
        )
    if broadcast_providers:
        encounters = encounters.join(
            broadcast(key_maps["provider_id"]), "provider_id", "left"
        )
    return (
        encounters.join(get_key_map(warehouse, DEPARTMENT), "department_id", "left")
        .join(get_key_map(warehouse, ENCOUNTER_TYPE), "encounter_type", "left")
        .withColumns(derived_columns)
    )


def roll_up(rows: DataFrame, child: Table) -> DataFrame:
    """Aggregate a child table by `encounter_id` into a row count and, for claims, amount totals."""
    totals = (
        [total(amount_col).alias(name) for name, amount_col in TOTAL_MEASURES.items()]
        if child is BILLING
        else []
    )
    per_encounter = rows.where(all_not_null("encounter_id")).groupBy("encounter_id")
    return per_encounter.agg(count("*").alias(COUNT_MEASURES[child]), *totals)


def with_measures(
    encounters: DataFrame, source: TableSource, child_tables: Iterable[Table]
) -> DataFrame:
    """Add each child table's measures, aggregating before the join to avoid fan-out."""
    for child in child_tables:
        encounters = join_totals(
            encounters, roll_up(source.read(child), child), ["encounter_id"]
        )
    return encounters


def has_total_overflow() -> Column:
    """Return whether any of an encounter's totals overflows the claim amount type."""
    return any_of(map(exceeds_money, TOTAL_MEASURES))


def narrow_totals(facts: DataFrame) -> DataFrame:
    """Cast the totals to the claim amount type, failing the job on overflow."""
    return facts.withColumns(
        {name: cast_money_checked(name) for name in TOTAL_MEASURES}
    )


def look_up_facts(
    warehouse: Snapshot, rows: DataFrame, months: Collection[int] | None = None
) -> DataFrame:
    """Return fact rows matching materialized `rows` on `encounter_id`. Small lookups avoid shuffling the fact."""
    return filter_by_batch_ids(
        warehouse.read(FACT_ENCOUNTERS, months), rows, "encounter_id"
    )


def get_month_partitions(encounters: DataFrame) -> set[int]:
    """Return the fact table's month partitions for the given source encounters."""
    with_date_key = encounters.withColumn(
        "encounter_date_key", coalesce(date_key("encounter_date"), lit(UNKNOWN_KEY))
    )
    return partitions_of(FACT_ENCOUNTERS, with_date_key)


def filter_new_encounters(
    encounters: DataFrame, warehouse: Snapshot, months: Collection[int] | None
) -> DataFrame:
    """Exclude encounters that already exist in these months of the fact table or were deleted from it."""
    new_encounters = not_matching(
        encounters, look_up_facts(warehouse, encounters, months), "encounter_id"
    )
    if warehouse.has(DELETED_ENCOUNTERS):
        return new_encounters.join(
            warehouse.read(DELETED_ENCOUNTERS), "encounter_id", "left_anti"
        )
    return new_encounters


def fact_totals(warehouse: Snapshot) -> dict[str, Decimal]:
    """Return the fact table's row, claim and revenue totals from metadata. Maintained only if a cutoff is set."""
    stored_totals = warehouse.properties.get("fact_totals", {})
    return {name: Decimal(stored_totals.get(name, 0)) for name in _RUNNING_TOTALS}


def adjust_fact_totals(draft: Draft, facts: DataFrame, sign: int) -> None:
    """Update the running totals for rows added to (+1) or removed from (-1) the fact table."""
    if LoadOptions.of(draft).cutoff:
        delta = facts.agg(
            *(
                total(expr(sql_expr)).alias(name)
                for name, sql_expr in _RUNNING_TOTALS.items()
            )
        ).first()
        draft.properties["fact_totals"] = {
            name: str(value + sign * delta[name])
            for name, value in fact_totals(draft).items()
        }


def add_encounters(draft: Draft, source: TableSource) -> DataFrame:
    """Append source encounters to the fact table, recording those with missing keys as quarantined or unresolved.

    The dimensions must be loaded, and the encounters must be new. Measures that the warehouse does not
    roll up get their declared defaults. Returns the rows added.
    """
    options = LoadOptions.of(draft)
    previous_key = get_last_surrogate_key(draft, FACT_ENCOUNTERS)
    previous_partitions = draft.create(FACT_ENCOUNTERS).partitions(FACT_ENCOUNTERS)
    keyed = materialize(
        with_dimension_keys(source.read(ENCOUNTERS), draft, salted=True),
        "keyed-encounters",
        **ZSTD_OPTIONS,
    )
    incomplete = keyed.where(~is_loadable_encounter()).withColumn(
        "reason", rejection_reason()
    )
    if options.keep_unknown:
        accepted, error_table = (
            keyed.fillna(UNKNOWN_KEY, REQUIRED_KEYS),
            UNRESOLVED_ENCOUNTERS,
        )
    else:
        accepted, error_table = (
            keyed.where(is_loadable_encounter()),
            ENCOUNTERS.quarantine,
        )

    def append_facts() -> None:
        facts, _ = assign_surrogate_keys(
            draft, FACT_ENCOUNTERS, accepted, ["encounter_id"]
        )
        facts = FACT_ENCOUNTERS.conform(with_measures(facts, source, options.measures))
        if options.quarantine_overflow:
            facts = facts.withColumns(
                {
                    m: when(has_total_overflow(), 0).otherwise(col(m))
                    for m in REVENUE_MEASURES
                }
            )
        draft.append(
            FACT_ENCOUNTERS, narrow_totals(facts) if options.limit_totals else facts
        )

    run_concurrently(
        draft.spark, [append_facts, lambda: draft.append(error_table, incomplete)]
    )
    updated_months = draft.partitions(FACT_ENCOUNTERS) - previous_partitions
    added = draft.read(FACT_ENCOUNTERS, updated_months).where(
        col("encounter_key") > previous_key
    )
    adjust_fact_totals(draft, added, +1)
    return added


def restate_measures(
    draft: Draft, facts: DataFrame, rollups: Sequence[DataFrame]
) -> DataFrame:
    """Overwrite the measures of stored fact rows from the rollups, defaulting to 0. Returns the changed rows.

    Measures are replaced rather than incremented, so this is idempotent. Only month partitions that
    contain a changed row are rewritten.
    """
    measures = [
        name for rollup in rollups for name in rollup.columns if name != "encounter_id"
    ]
    facts = facts.withColumn("before", struct(*measures)).drop(*measures)
    for rollup in rollups:
        facts = join_totals(facts, rollup, ["encounter_id"])
    changed = facts.where(
        any_of(col(name) != col(f"before.{name}") for name in measures)
    )
    if LoadOptions.of(draft).limit_totals:
        changed = narrow_totals(changed)
    changed = materialize(changed, "restated-facts")
    draft.merge(FACT_ENCOUNTERS, changed)
    adjust_fact_totals(
        draft, changed.withColumns({name: col("before")[name] for name in measures}), -1
    )
    adjust_fact_totals(draft, changed, +1)
    return changed
