"""Incremental loads that advance a warehouse's cutoff date without a full reload.

The cutoff is published atomically with the rows it covers, so it also serves as the high-water mark
from which loading resumes, and no period can be applied twice or partially.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardstar.functions.dates import date_literal, start_of_day
from wardstar.functions.numbers import MONEY_TOTAL_TYPE
from wardstar.sources.files import ZSTD_OPTIONS, materialize, scratch_scope
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Draft, Snapshot, open_store
from wardstar.sources.table import Field, Table, TableSource
from wardstar.warehouse.claims import quarantine_claims, refresh_claims
from wardstar.warehouse.encounters import (
    REVENUE_MEASURES,
    fact_totals,
    look_up_facts,
    get_month_partitions,
    narrow_totals,
)
from wardstar.warehouse.load import (
    add_arrivals,
    add_dimensions,
    find_new_arrivals,
    stage_load,
)
from wardstar.warehouse.options import REVENUE_ONLY, LoadOptions
from wardstar.warehouse.schema import FACT_ENCOUNTERS

ONE_DAY = timedelta(days=1)

LOAD_LOG = Table(
    "load_log",
    "One row per published increment: its first day, what it changed, and the whole fact after it.",
    (
        Field("load_date", "date"),
        Field("inserted_rows", "bigint"),
        Field("updated_rows", "bigint"),
        Field("fact_rows", "bigint"),
        Field("total_claims", "bigint"),
        Field("total_allowed_amount", MONEY_TOTAL_TYPE),
    ),
)


def load_increment(
    spark: SparkSession, source: Source, warehouse: str, start: date, end: date
) -> Snapshot:
    """Publish the encounters and claims dated in [start, end), skipping days that are already loaded."""
    current = open_store(spark, warehouse)
    cutoff = get_cutoff(current)
    if start > cutoff:
        raise ValueError(
            f"The warehouse ends before {cutoff}, so starting at {start} would leave a gap"
        )
    return (
        stage_increment(current, open_source(spark, source), end).publish()
        if end > cutoff
        else current
    )


def load_days(
    spark: SparkSession, source: Source, warehouse: str, last_day: date
) -> Snapshot:
    """Publish one increment per day, from the current cutoff through `last_day` inclusive."""
    current = open_store(spark, warehouse)
    source_tables = open_source(spark, source)
    while (day := get_cutoff(current)) <= last_day:
        current = stage_increment(current, source_tables, day + ONE_DAY).publish()
    return current


@scratch_scope()
def stage_increment(current: Snapshot, source: TableSource, end: date) -> Draft:
    """Stage all data between the warehouse's cutoff and `end` without publishing it.

    Existing encounters with a claim in the period get updated totals and keep their surrogate keys. New
    encounters then go through the same stages as a full load and get keys above all existing ones.
    """
    start = get_cutoff(current)
    options = replace(LoadOptions.of(current), cutoff=end)
    draft = options.record_in(current.edit())
    updated_count = (
        _add_period_claims(draft, source, start, end)
        if BILLING in options.measures
        else 0
    )

    in_period = (col("encounter_date") >= start_of_day(start)) & (
        col("encounter_date") < start_of_day(end)
    )
    # Materializing gives Spark the batch's size, so it can join it to the fact table without a shuffle.
    encounters_df = materialize(
        source.read(ENCOUNTERS).where(in_period), "period", **ZSTD_OPTIONS
    )
    arrivals = find_new_arrivals(
        draft, source, encounters_df, get_month_partitions(encounters_df)
    )
    single_row_df = draft.spark.range(1, numPartitions=1)
    period_df = single_row_df.select(
        date_literal(start).alias("first_day"),
        date_literal(end - ONE_DAY).alias("last_day"),
    )
    add_dimensions(draft, arrivals, more_days=[period_df])
    inserted_count = add_arrivals(draft, arrivals).count()

    log_entry = {
        "load_date": date_literal(start),
        "inserted_rows": inserted_count,
        "updated_rows": updated_count,
        **fact_totals(draft),
    }
    return draft.append(
        LOAD_LOG,
        single_row_df.withColumns(
            {name: lit(value) for name, value in log_entry.items()}
        ),
    )


def _add_period_claims(
    draft: Draft, source: TableSource, start: date, end: date
) -> int:
    """Apply or quarantine the period's claims on earlier encounters. Returns the number of fact rows updated."""
    in_period = (col("claim_date") >= date_literal(start)) & (
        col("claim_date") < date_literal(end)
    )
    claims_df = materialize(
        source.read(BILLING).where(in_period), "period-claims", **ZSTD_OPTIONS
    )
    affected_facts_df = materialize(
        look_up_facts(draft, claims_df), "touched-facts", **ZSTD_OPTIONS
    )
    quarantine_claims(draft, source, claims_df, affected_facts_df, due=start)
    return refresh_claims(draft, source, affected_facts_df).count()


def get_cutoff(warehouse: Snapshot) -> date:
    cutoff = LoadOptions.of(warehouse).cutoff
    if cutoff is None:
        raise ValueError(
            f"The warehouse at {warehouse.location} was loaded without a cutoff to continue from"
        )
    return cutoff


def incremental_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    start: date = date(2025, 12, 1),
    end: date = date(2026, 1, 1),
) -> DataFrame:
    """Load a warehouse up to `start`, apply the increment up to `end`, and return each fact row's load action."""
    before = stage_load(
        spark, source, LoadOptions(cutoff=start, limit_totals=True), warehouse
    ).publish()
    after = load_increment(spark, source, before.location, start, end)

    previous_df = before.read(FACT_ENCOUNTERS).select(
        "encounter_id",
        col("encounter_key").alias("previous_key"),
        col("claim_count").alias("previous_claims"),
    )
    load_action = (
        when(col("previous_key").isNull(), "inserted")
        .when(col("claim_count") != col("previous_claims"), "updated")
        .otherwise("unchanged")
    )
    facts_df = narrow_totals(after.read(FACT_ENCOUNTERS)).join(
        previous_df, "encounter_id", "left"
    )
    key_cols = ["encounter_id", "encounter_key", "previous_key", "encounter_date_key"]
    return facts_df.select(
        *key_cols, *REVENUE_MEASURES, load_action.alias("load_action")
    )


def daily_loads_resume(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    first_day: date = date(2025, 12, 29),
) -> DataFrame:
    """Simulate three daily loads where the second is interrupted before publishing and the third is submitted twice.

    Returns the load log, which matches that of three normal runs.
    """
    second_day = first_day + ONE_DAY
    third_day = first_day + 2 * ONE_DAY
    location = (
        stage_load(spark, source, replace(REVENUE_ONLY, cutoff=first_day), warehouse)
        .publish()
        .location
    )

    after_first_day = load_days(spark, source, location, first_day)
    stage_increment(after_first_day, open_source(spark, source), second_day + ONE_DAY)
    load_days(spark, source, location, third_day)
    return load_increment(spark, source, location, third_day, third_day + ONE_DAY).read(
        LOAD_LOG
    )
