"""Warehouse load stages: dimensions, then the fact table, then the bridge tables.

Every stage appends to the draft's existing data, so a full load is an incremental load into an empty draft.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from wardstar.functions.dates import start_of_day
from wardstar.operators.constraints import (
    find_constraint_violations,
    find_length_violations,
)
from wardstar.operators.relational import (
    filter_by_batch_ids,
    matching,
    not_matching,
    all_not_null,
    union_all,
)
from wardstar.operators.sizing import sized_shuffles
from wardstar.session import run_concurrently
from wardstar.sources.files import ZSTD_OPTIONS, materialize, scratch_scope
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import DataFrameSource, Source, open_source
from wardstar.sources.store import Draft, Snapshot, open_store
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.bridges import (
    add_links,
    record_wide_encounters,
    find_pending_encounters,
)
from wardstar.warehouse.calendar import extend_calendar, table_spans
from wardstar.warehouse.claims import add_claims, claims_before, get_effective_claims
from wardstar.warehouse.dimensions import add_members, quarantine_unlabelled
from wardstar.warehouse.encounters import add_encounters, filter_new_encounters
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import FACT_ENCOUNTERS, UNKNOWN_KEY


class LoadRefused(Exception):
    """A load violated constraints and was not published. `violations` maps each constraint to its violation count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            "; ".join(
                f"{name} ({count})" for name, count in violations.items() if count
            )
        )
        self.violations = violations


def add_dimensions(
    draft: Draft, source: TableSource, more_days: Iterable[DataFrame] = ()
) -> None:
    """Add new source members to every dimension, and extend the calendar to cover the source dates and `more_days`."""
    options = LoadOptions.of(draft)
    source = filter_to_cutoff(source, options)
    date_spans = [*table_spans(source, options.activity_tables), *more_days]
    labelled_dimensions = [
        dimension for dimension in options.dimensions if dimension.label
    ]
    steps = [
        *(
            partial(add_members, draft, source, dimension)
            for dimension in options.dimensions
        ),
        partial(extend_calendar, draft, date_spans),
        *(
            partial(quarantine_unlabelled, draft, source, dimension)
            for dimension in labelled_dimensions
        ),
    ]
    run_concurrently(draft.spark, steps)


def add_facts(draft: Draft, source: TableSource) -> None:
    filtered_source = filter_to_cutoff(source, LoadOptions.of(draft))
    facts = add_encounters(draft, filtered_source)
    # Pass unfiltered encounters to distinguish orphan claims from claims whose encounter is deferred by the cutoff.
    add_claims(
        draft,
        DataFrameSource(
            draft.spark,
            {ENCOUNTERS.name: source.read(ENCOUNTERS)},
            fallback=filtered_source,
        ),
        facts,
    )


def add_bridges(
    draft: Draft, source: TableSource, facts: DataFrame | None = None
) -> None:
    """Load the source's links into the bridge tables for `facts`, or for all fact rows by default."""
    facts = draft.read(FACT_ENCOUNTERS) if facts is None else facts
    if bridges := LoadOptions.of(draft).bridges:
        pending_encounters = find_pending_encounters(draft, source, facts)
        steps = [
            partial(add_links, draft, source, bridge, facts, pending_encounters)
            for bridge in bridges
        ]
        record_wide_encounters(draft, run_concurrently(draft.spark, steps))


def add_arrivals(draft: Draft, arrivals: TableSource) -> DataFrame:
    """Load the output of `find_new_arrivals`, replacing its encounters' quarantined rows. Return the new fact rows."""
    encounters = arrivals.read(ENCOUNTERS)

    def remove_from_quarantine(quarantine_table: Table) -> None:
        if not matching(
            draft.read(quarantine_table), encounters, "encounter_id"
        ).isEmpty():
            draft.replace(
                quarantine_table,
                not_matching(draft.read(quarantine_table), encounters, "encounter_id"),
            )

    quarantine_tables = filter(
        draft.has, (table.quarantine for table in LoadOptions.of(draft).activity_tables)
    )
    run_concurrently(
        draft.spark,
        [partial(remove_from_quarantine, table) for table in quarantine_tables],
    )
    facts = add_encounters(draft, arrivals)
    run_concurrently(
        draft.spark,
        [
            partial(load_fn, draft, arrivals, facts)
            for load_fn in (add_bridges, add_claims)
        ],
    )
    return facts


STAGES = {"dimensions": add_dimensions, "fact": add_facts, "bridges": add_bridges}


def stage_load(
    spark: SparkSession,
    source: Source,
    options: LoadOptions,
    warehouse: str | None = None,
    *,
    run_id: str | None = None,
    last_stage: str = "bridges",
    check_lengths: bool = False,
) -> Draft:
    """Write a new, unpublished warehouse through `last_stage`, with surrogate keys starting at 1.

    With a `run_id`, each completed stage is checkpointed, and a later call with the same id resumes from
    the checkpoint, or restarts if the source data has changed. With `check_lengths`, a string over its length
    limit raises `LoadRefused` as soon as the dimensions, which hold all string columns, are written.
    """
    snapshot = open_store(spark, warehouse)
    source_tables = open_source(spark, source)
    draft = snapshot.start_over(run_id)
    if draft.properties and LoadOptions.of(draft) != options:
        raise ValueError(f"Run {run_id} was started with other options")
    if run_id and draft.properties.get("source") != (
        fingerprint := _fingerprint_source(source_tables, options)
    ):
        draft = snapshot.start_over()
        draft.properties["source"] = fingerprint
    finished_stages = options.record_in(draft).properties.setdefault(
        "finished_stages", []
    )

    with sized_shuffles(*map(source_tables.read, options.activity_tables)):
        for stage_name in list(STAGES)[
            len(finished_stages) : list(STAGES).index(last_stage) + 1
        ]:
            if check_lengths and stage_name == "fact":
                _validate_text_lengths(draft)
            with scratch_scope():
                STAGES[stage_name](draft, source_tables)
            finished_stages.append(stage_name)
            if run_id:
                draft.save_progress(run_id)
    return draft


def _validate_text_lengths(draft: Draft) -> None:
    """If any string exceeds its length limit, raise `LoadRefused` with all dimension constraint violations."""
    tables = [dimension.table for dimension in LoadOptions.of(draft).dimensions]
    if union_all(
        find_length_violations(draft.read(table), table) for table in tables
    ).count():
        validate_constraints(draft, tables, check_lengths=True)


def _fingerprint_source(source: TableSource, options: LoadOptions) -> list[str]:
    """Return a checksum for each table the load reads, independent of file layout and row order."""

    def compute_checksum(table: Table) -> str:
        row_hash = xxhash64(*table.columns, *map(isnull, table.columns)).cast(
            "decimal(20,0)"
        )
        return str(source.read(table).agg(F.sum(row_hash)).first()[0])

    tables = dict.fromkeys(
        [
            *(dimension.source for dimension in options.dimensions),
            *options.activity_tables,
        ]
    )
    return run_concurrently(
        source.spark, [partial(compute_checksum, table) for table in tables]
    )


def start_standalone_draft(spark: SparkSession, location: str | None) -> Draft:
    """Return an empty draft for standalone tables, raising an error if it would overwrite a warehouse."""
    snapshot = open_store(spark, location)
    if snapshot.has(FACT_ENCOUNTERS):
        raise ValueError(
            f"{snapshot.location} holds a warehouse, which only a full load may replace"
        )
    return snapshot.start_over()


def validate_constraints(
    warehouse: Snapshot, tables: Sequence[Table] = (), *, check_lengths: bool = False
) -> None:
    """Raise `LoadRefused` on key, not-null, foreign key or (optionally) length violations in stored tables."""
    options = LoadOptions.of(warehouse)
    tables = tables or options.star_tables

    def count_violations(table: Table) -> list[tuple[str, int]]:
        df = warehouse.read(table)
        if options.keep_unknown:
            df = df.where(~col(table.id).eqNullSafe(UNKNOWN_KEY))
        counts = find_constraint_violations(
            df, table, warehouse, lengths=check_lengths
        ).collect()
        return [(f"{table.name}: {constraint}", count) for constraint, count in counts]

    results = run_concurrently(
        warehouse.spark,
        [partial(count_violations, table) for table in reversed(tables)],
    )
    if violations := {
        name: count for table_violations in results for name, count in table_violations
    }:
        raise LoadRefused(violations)


def find_new_arrivals(
    draft: Draft,
    source: TableSource,
    encounters: DataFrame,
    months: Collection[int] | None = None,
) -> TableSource:
    """Filter the source to the new rows in `encounters` and their child rows, using one lookup per table.

    If the encounters' `months` are given, only those fact partitions are checked for existing encounters.
    """
    new_encounters = materialize(
        filter_new_encounters(encounters, draft, months),
        "new-encounters",
        **ZSTD_OPTIONS,
    )

    def materialize_child_rows(table: Table) -> tuple[str, DataFrame]:
        if table is BILLING:
            return table.name, materialize(
                get_effective_claims(draft, source, new_encounters),
                table.name,
                **ZSTD_OPTIONS,
            )
        return table.name, materialize(
            filter_by_batch_ids(source.read(table), new_encounters, "encounter_id"),
            table.name,
            **ZSTD_OPTIONS,
        )

    child_dfs = run_concurrently(
        draft.spark,
        [
            partial(materialize_child_rows, table)
            for table in LoadOptions.of(draft).child_tables
        ],
    )
    return DataFrameSource(
        draft.spark,
        {ENCOUNTERS.name: new_encounters, **dict(child_dfs)},
        fallback=source,
    )


def filter_to_cutoff(source: TableSource, options: LoadOptions) -> TableSource:
    """Return the source without encounters and claims dated on or after the cutoff."""
    if options.cutoff is None:
        return source
    cutoff_filter = ~all_not_null("encounter_date") | (
        col("encounter_date") < start_of_day(options.cutoff)
    )
    filtered_dfs = {ENCOUNTERS.name: source.read(ENCOUNTERS).where(cutoff_filter)}
    if BILLING in options.measures:
        filtered_dfs[BILLING.name] = claims_before(source.read(BILLING), options.cutoff)
    return DataFrameSource(source.spark, filtered_dfs, fallback=source)
