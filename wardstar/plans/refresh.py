"""Production warehouse jobs: a single refresh that applies all changes, and a SQL namespace kept in sync."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull

from wardstar.functions.dates import start_of_day
from wardstar.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, total
from wardstar.functions.rows import create_literal_df
from wardstar.operators.relational import all_not_null
from wardstar.plans.full_load import load_warehouse
from wardstar.plans.incremental import get_cutoff, load_increment, stage_increment
from wardstar.plans.late_billing import apply_billing_feed
from wardstar.plans.provider_changes import stage_provider_changes
from wardstar.sources.catalog import default_namespace, get_catalog_statistics
from wardstar.sources.files import scratch_scope
from wardstar.sources.hospital import BILLING_FEED, ENCOUNTERS, PROVIDER_CHANGES
from wardstar.sources.readers import DataFrameSource, CatalogSource, Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.warehouse.claims import apply_messages
from wardstar.warehouse.dimensions import with_natural_keys
from wardstar.warehouse.encounters import (
    REVENUE_MEASURES,
    has_total_overflow,
    narrow_totals,
)
from wardstar.warehouse.load import (
    LoadRefused,
    add_bridges,
    add_facts,
    stage_load,
    validate_constraints,
)
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import BRIDGES, FACT_ENCOUNTERS, PROVIDER, SPECIALTY

# Event-time column of each change feed. Other tables are filtered by the warehouse's cutoff.
EVENT_TIME_COLUMNS = {PROVIDER_CHANGES: "changed_at", BILLING_FEED: "posted_at"}


@scratch_scope()
def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    cutoff: date,
    reload: bool = False,
) -> Snapshot:
    """Publish all data available before `cutoff` as one validated version. The refresh is idempotent.

    Overwrites changed providers, resolves Unknown keys, inserts new encounters with their bridge rows, and
    updates totals from claims and corrections. Runs a full load instead if the location is empty or `reload`
    is set, mapping every missing key to an Unknown member. Encounters with a null date are always excluded.
    """
    tables = open_source(spark, source)
    snapshot = open_store(spark, warehouse)
    filtered_dfs = {
        table.name: tables.read(table).where(col(time_column) < start_of_day(cutoff))
        for table, time_column in EVENT_TIME_COLUMNS.items()
    }
    filtered_dfs[ENCOUNTERS.name] = tables.read(ENCOUNTERS).where(
        all_not_null("encounter_date")
    )
    filtered_source = DataFrameSource(spark, filtered_dfs, fallback=tables)

    if reload or not snapshot.has(FACT_ENCOUNTERS):
        options = LoadOptions(cutoff=cutoff, keep_unknown=True)
        draft = stage_load(
            spark, filtered_source, options, warehouse, last_stage="dimensions"
        )
        stage_provider_changes(draft, filtered_source.read(PROVIDER_CHANGES))
        add_facts(draft, filtered_source)
        add_bridges(draft, filtered_source)
    else:
        draft = stage_provider_changes(
            snapshot.edit(), filtered_source.read(PROVIDER_CHANGES)
        )
        if cutoff > get_cutoff(snapshot):
            draft = stage_increment(draft, filtered_source, cutoff)
    apply_messages(draft, filtered_source, filtered_source.read(BILLING_FEED))

    validate_constraints(draft)
    if (
        overflow_count := draft.read(FACT_ENCOUNTERS)
        .where(has_total_overflow())
        .count()
    ):
        raise LoadRefused(
            {f"{FACT_ENCOUNTERS.name}: totals fit {MONEY_TYPE}": overflow_count}
        )
    return draft.publish()


def warehouse_production_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    first_cutoff: date = date(2025, 1, 1),
    cutoff: date = date(2026, 2, 1),
) -> DataFrame:
    """Load the warehouse as of `first_cutoff`, refresh it to `cutoff`, and return each fact row's load action."""
    location = open_store(spark, warehouse).location
    before = refresh_warehouse(spark, source, location, first_cutoff, reload=True)
    after = refresh_warehouse(spark, source, location, cutoff)

    tracked_values = struct(PROVIDER.key, SPECIALTY.key, *REVENUE_MEASURES)
    previous_df = before.read(FACT_ENCOUNTERS).select(
        "encounter_key", tracked_values.alias("previous")
    )
    load_action = (
        when(isnull("previous"), "inserted")
        .when(tracked_values != col("previous"), "updated")
        .otherwise("unchanged")
    )
    facts_df = (
        after.read(FACT_ENCOUNTERS)
        .join(previous_df, "encounter_key", "left")
        .withColumn("load_action", load_action)
    )
    facts_df = narrow_totals(with_natural_keys(facts_df, after, PROVIDER, SPECIALTY))
    return facts_df.select(
        "encounter_id", "provider_id", "specialty_id", *REVENUE_MEASURES, "load_action"
    )


def warehouse_sql_namespace(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    namespace: str | None = None,
    start: date = date(2025, 12, 1),
    end: date = date(2026, 1, 1),
) -> DataFrame:
    """Return catalog table totals and statistics after the full load, the incremental load and the billing feed."""
    store = open_store(spark, warehouse)
    catalog = CatalogSource(spark, namespace or default_namespace(store))

    def collect_catalog_metrics(stage: str) -> tuple:
        aggregates = (
            count("*"),
            zeroifnull(F.sum("claim_count")),
            total("total_allowed_amount"),
        )
        row_count, claim_count, revenue = (
            catalog.read(FACT_ENCOUNTERS).agg(*aggregates).first()
        )
        bridge_counts = [catalog.read(bridge.table).count() for bridge in BRIDGES]
        statistics = get_catalog_statistics(
            spark, catalog.name, FACT_ENCOUNTERS, "total_allowed_amount"
        )
        return (
            stage,
            row_count,
            *bridge_counts,
            claim_count,
            revenue,
            statistics["rows"],
            statistics["max"],
        )

    load_warehouse(
        spark,
        source,
        store.location,
        LoadOptions(cutoff=start, limit_totals=True),
        namespace=catalog.name,
    )
    stage_metrics = [collect_catalog_metrics("load")]
    load_increment(spark, source, store.location, start, end)
    stage_metrics.append(collect_catalog_metrics("increment"))
    apply_billing_feed(spark, source, store.location)
    stage_metrics.append(collect_catalog_metrics("feed"))
    result_schema = (
        "stage string, fact_rows bigint, diagnosis_links bigint, procedure_links bigint, total_claims bigint, "
        f"total_allowed_amount {MONEY_TOTAL_TYPE}, stats_rows bigint, stats_max_allowed {MONEY_TOTAL_TYPE}"
    )
    return create_literal_df(spark, result_schema, stage_metrics)
