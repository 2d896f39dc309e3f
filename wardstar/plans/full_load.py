"""Rebuild the whole warehouse and publish all of its tables atomically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardstar.functions.dates import month_from_key
from wardstar.functions.numbers import total
from wardstar.functions.rows import explode_structs, make_struct, create_literal_df
from wardstar.operators.constraints import length_constraint_name, find_duplicate_values
from wardstar.operators.relational import IdSet, join_totals, all_not_null
from wardstar.quality.audits import row_counts
from wardstar.session import run_concurrently
from wardstar.sources.catalog import default_namespace, enable_catalog_sync
from wardstar.sources.files import materialize
from wardstar.sources.hospital import BILLING, PATIENTS, PROVIDERS
from wardstar.sources.readers import DataFrameSource, Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.sources.table import TableSource
from wardstar.warehouse import schema
from wardstar.warehouse.claims import load_claim_fact
from wardstar.warehouse.encounters import has_total_overflow, roll_up
from wardstar.warehouse.load import LoadRefused, stage_load, validate_constraints
from wardstar.warehouse.options import (
    DEFAULT_LOAD_DATE,
    ENCOUNTERS_ONLY,
    FULL_LOAD,
    LoadOptions,
)
from wardstar.warehouse.providers import get_current_providers
from wardstar.warehouse.star import StarView


def load_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    options: LoadOptions = FULL_LOAD,
    *,
    strict: bool = False,
    check_lengths: bool = False,
    run_id: str | None = None,
    namespace: str | None = None,
) -> Snapshot:
    """Rebuild and validate every table, then publish them as a single version.

    Invalid source rows are quarantined, or fail the load if `strict` is set. With `check_lengths`, a string
    over its declared max length also fails the load. After a validation failure or a crash, readers still see
    the previous version, and a rerun with the same `run_id` reuses the completed stages. If `namespace` is
    given, the star tables are registered in that catalog namespace with fresh statistics and kept in sync
    with every later version.
    """
    if strict:
        violations = count_strict_violations(open_source(spark, source))
        if any(violations.values()):
            raise LoadRefused(violations)
    draft = stage_load(
        spark, source, options, warehouse, run_id=run_id, check_lengths=check_lengths
    )
    validate_constraints(draft, check_lengths=check_lengths)
    if BILLING in options.measures:
        load_claim_fact(draft, open_source(spark, source))
    if namespace:
        enable_catalog_sync(draft, options.star_tables, namespace)
    return draft.publish()


def find_strict_violations(source: TableSource) -> dict[str, DataFrame]:
    """Return, per rule, the rows that would violate a warehouse constraint if nothing were quarantined."""
    violations_by_rule = {}
    for dimension in FULL_LOAD.dimensions:
        if required_col := dimension.label or dimension.values_of:
            violations_by_rule[f"null_{required_col}"] = source.read(
                dimension.source
            ).where(~all_not_null(required_col))
    violations_by_rule["repeated_mrn"] = find_duplicate_values(
        source.read(PATIENTS), ["mrn"]
    )

    loadable_encounters_df = StarView(source.spark, source, ENCOUNTERS_ONLY).read(
        schema.FACT_ENCOUNTERS
    )
    for bridge in schema.BRIDGES:
        code_id_col = bridge.dimension.natural_key
        violations_by_rule[f"repeated_{code_id_col.removesuffix('_id')}_link"] = (
            find_duplicate_values(
                source.read(bridge.links), ["encounter_id", code_id_col]
            )
            .join(source.read(bridge.dimension.source), code_id_col, "left_semi")
            .join(loadable_encounters_df, "encounter_id", "left_semi")
        )
    violations_by_rule["total_overflow"] = roll_up(source.read(BILLING), BILLING).where(
        has_total_overflow()
    )
    return violations_by_rule


def count_strict_violations(source: TableSource) -> dict[str, int]:
    violations_by_rule = find_strict_violations(source)
    return dict(
        zip(
            violations_by_rule,
            run_concurrently(
                source.spark, [df.count for df in violations_by_rule.values()]
            ),
        )
    )


def warehouse_full_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
    namespace: str | None = None,
) -> DataFrame:
    """Load all eleven star tables, register them in the catalog with fresh statistics, and return row counts."""
    options = LoadOptions(load_date)
    store = open_store(spark, warehouse)
    snapshot = load_warehouse(
        spark,
        source,
        store.location,
        options,
        namespace=namespace or default_namespace(store),
    )
    return row_counts(snapshot, options.star_tables)


def warehouse_strict_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish a warehouse, attempt a strict reload, and report violations per rule and the visible fact row count."""
    location = (
        stage_load(spark, source, LoadOptions(quarantine_overflow=True), warehouse)
        .publish()
        .location
    )
    try:
        load_warehouse(spark, source, location, strict=True)
        violations = dict.fromkeys(
            find_strict_violations(open_source(spark, source)), 0
        )
    except LoadRefused as exc:
        violations = exc.violations

    rule_structs = [
        make_struct(rule_name=name, violations=lit(count).cast("long"))
        for name, count in violations.items()
    ]
    fact_count_df = (
        open_store(spark, location)
        .read(schema.FACT_ENCOUNTERS)
        .agg(F.count("*").alias("visible_fact_rows"))
    )
    is_published = lit(not any(violations.values())).alias("published")
    return fact_count_df.select(
        explode_structs(rule_structs), is_published, "visible_fact_rows"
    )


def warehouse_length_enforcement(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Attempt a length-checked load with the provider roster, then with the current providers, and report on both.

    Returns one row per attempt and length-limited dimension column taken from the source, with the number
    of values that exceed the limit.
    """
    source_tables = open_source(spark, source)
    location = open_store(spark, warehouse).location
    updated_source = DataFrameSource(
        spark,
        {
            PROVIDERS.name: materialize(
                get_current_providers(source_tables), "providers"
            )
        },
        fallback=source_tables,
    )
    length_limited_fields = [
        (dimension.table, field)
        for dimension in FULL_LOAD.dimensions
        for field in dimension.table.fields
        if field.max_length
        and field.name in (dimension.natural_key, *dimension.source.columns)
    ]
    report_rows = []
    for attempt, attempt_source in {
        "roster": source_tables,
        "current": updated_source,
    }.items():
        try:
            load_warehouse(spark, attempt_source, location, check_lengths=True)
            violations = {}
        except LoadRefused as exc:
            violations = exc.violations
        snapshot = open_store(spark, location)
        provider_count = (
            snapshot.read(schema.DIM_PROVIDER).count()
            if snapshot.has(schema.DIM_PROVIDER)
            else 0
        )
        for table, field in length_limited_fields:
            violation_count = violations.get(
                f"{table.name}: {length_constraint_name(field)}", 0
            )
            report_rows.append(
                (
                    attempt,
                    table.name,
                    field.name,
                    violation_count,
                    not violations,
                    provider_count,
                )
            )
    key_columns_ddl = "attempt string, table_name string, column_name string"
    return create_literal_df(
        spark,
        f"{key_columns_ddl}, violations bigint, published boolean, visible_providers bigint",
        report_rows,
    )


def warehouse_load_restart(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Simulate a load interrupted between the fact and bridge stages, resume it, and return monthly totals."""
    interrupted_draft = stage_load(
        spark, source, FULL_LOAD, warehouse, run_id="drill", last_stage="fact"
    )
    return monthly_control_totals(
        load_warehouse(spark, source, interrupted_draft.location, run_id="drill")
    )


def monthly_control_totals(warehouse: Snapshot) -> DataFrame:
    """Return the fact row count, the row counts of both bridge tables, and revenue per encounter month."""
    bridges = {
        "diagnosis_links": schema.BRIDGE_DIAGNOSES,
        "procedure_links": schema.BRIDGE_PROCEDURES,
    }
    facts_df = warehouse.read(schema.FACT_ENCOUNTERS)
    month = month_from_key("encounter_date_key").alias("month_start")
    total_amount = total("total_allowed_amount").alias("total_allowed_amount")
    encounter_keys = IdSet.of(facts_df, "encounter_key")
    daily_totals_df = facts_df.groupBy("encounter_date_key").agg(
        F.count("*").alias("fact_rows"), total_amount
    )
    for name, table in bridges.items():
        # Bridge rows already have the encounter date key, so the fact table is only needed for an existence check.
        link_counts_df = (
            encounter_keys.matching(warehouse.read(table))
            .groupBy("encounter_date_key")
            .agg(F.count("*").alias(name))
        )
        daily_totals_df = join_totals(
            daily_totals_df, link_counts_df, ["encounter_date_key"]
        )
    return daily_totals_df.groupBy(month).agg(
        *(F.sum(name).alias(name) for name in ("fact_rows", *bridges)), total_amount
    )
