"""Read star schema tables for reports, from either a loaded warehouse or the normalized source tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    raise_error,
    size,
    sort_array,
    when,
)

from wardstar.operators.relational import all_not_null
from wardstar.operators.sizing import estimate_task_count
from wardstar.session import run_concurrently
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.sources.store import Snapshot, open_store
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.bridges import (
    deduplicate_links,
    validate_links,
    is_loadable_link,
)
from wardstar.warehouse.calendar import build_calendar, table_spans
from wardstar.warehouse.dimensions import MAX_KEY_BY_TYPE, build_dimension_rows
from wardstar.warehouse.encounters import (
    is_loadable_encounter,
    with_dimension_keys,
    with_measures,
)
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import (
    DIM_DATE,
    ENCOUNTER_TYPE,
    FACT_ENCOUNTERS,
    Bridge,
    Dimension,
)


@dataclass(frozen=True)
class StarView:
    """Star schema tables exposed as queries over the source, using the same rules as a load.

    Nothing is persisted, so source ids serve as keys instead of generated surrogate keys.
    """

    spark: SparkSession
    source: TableSource
    options: LoadOptions

    def read(self, table: Table) -> DataFrame:
        builders = {
            DIM_DATE: lambda: build_calendar(
                table_spans(self.source, self.options.activity_tables)
            ),
            FACT_ENCOUNTERS: self._facts,
            **{
                dimension.table: partial(self._members, dimension)
                for dimension in self.options.dimensions
            },
            **{
                bridge.table: partial(self._links, bridge)
                for bridge in self.options.bridges
            },
        }
        return table.conform(builders[table]())

    def _members(self, dimension: Dimension) -> DataFrame:
        df = build_dimension_rows(self.source, dimension, self.options.load_date)
        if dimension is ENCOUNTER_TYPE:
            return _assign_encounter_type_keys(df)
        return df.withColumn(dimension.key, col(dimension.natural_key))

    def _facts(self) -> DataFrame:
        valid_encounters = with_dimension_keys(
            self.source.read(ENCOUNTERS), self
        ).where(is_loadable_encounter())
        facts = with_measures(valid_encounters, self.source, self.options.measures)
        return facts.withColumn("encounter_key", col("encounter_id"))

    def _links(self, bridge: Bridge) -> DataFrame:
        links = self.source.read(bridge.links)
        fact_tasks = estimate_task_count(self.source.read(ENCOUNTERS))
        return validate_links(
            links, bridge, self, self._facts(), fact_tasks=fact_tasks
        ).where(~all_not_null("reason"))


def _assign_encounter_type_keys(encounter_types: DataFrame) -> DataFrame:
    """Generate keys for encounter types, which have no source id. The smallint key limit lets them fit in one array."""
    max_key = MAX_KEY_BY_TYPE["smallint"]
    names = sort_array(collect_list("type_name"))
    validated_names = when(
        size(names) > max_key, raise_error("Too many encounter types")
    ).otherwise(names)
    indexed_types = (
        encounter_types.limit(max_key + 1)
        .agg(validated_names.alias("names"))
        .select(posexplode("names"))
    )
    # Grouping tells the optimizer that names are unique, so it can eliminate the lookup join when the key is unused.
    return indexed_types.groupBy(col("col").alias("type_name")).agg(
        (F.min("pos") + 1).alias(ENCOUNTER_TYPE.key)
    )


def open_star(spark: SparkSession, source: Source, options: LoadOptions) -> TableSource:
    """Return the warehouse if `source` is one, otherwise a `StarView` over the normalized tables."""
    tables = open_source(spark, source)
    if not (isinstance(tables, Snapshot) and tables.has(FACT_ENCOUNTERS)):
        return StarView(spark, tables, options)
    if missing_measures := [
        table.name
        for table in options.measures
        if table not in LoadOptions.of(tables).measures
    ]:
        raise LookupError(
            f"The warehouse at {tables.location} was loaded without {', '.join(missing_measures)}"
        )
    return tables


def open_mart(
    spark: SparkSession, source: Source, options: LoadOptions, *tables: Table
) -> TableSource:
    """Return the warehouse if `source` is one, otherwise materialize a data mart containing only `tables`."""
    star = open_star(spark, source, options)
    if not isinstance(star, StarView):
        return star
    mart = options.record_in(open_store(spark).start_over())

    def write_table(table: Table) -> None:
        # A mart is always read in full and never updated, so skip partitioning to avoid a shuffle.
        mart.replace(replace(table, partitioning=None), star.read(table))

    run_concurrently(spark, [partial(write_table, table) for table in tables])
    return mart.publish()


def read_bridge_for_join(star: TableSource, bridge: Bridge) -> DataFrame:
    """Return a bridge's rows for a caller that joins them to the fact table.

    A `StarView` relies on that join to drop the links of rejected encounters, which avoids
    validating the encounters twice.
    """
    if not isinstance(star, StarView):
        return star.read(bridge.table).select(*bridge.table.key, bridge.detail)
    links = deduplicate_links(
        star.source.read(bridge.links), bridge, star
    ).withColumnRenamed("encounter_id", "encounter_key")
    return links.where(is_loadable_link(bridge)).select(
        *bridge.table.key, bridge.detail
    )


def get_sizing_rows(star: TableSource, table: Table) -> DataFrame:
    """Return a DataFrame that needs no joins and whose row count is an upper bound for the fact or bridge table."""
    if not isinstance(star, StarView):
        return star.read(table)
    source_by_table = {
        FACT_ENCOUNTERS: ENCOUNTERS,
        **{bridge.table: bridge.links for bridge in star.options.bridges},
    }
    return star.source.read(source_by_table[table])


def read_date_range(
    star: TableSource, table: Table, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return fact or bridge rows within an inclusive encounter date range. Either bound may be None.

    In a warehouse, partitions for other months are pruned before their files are listed.
    """
    if not start_date and not end_date:
        return star.read(table)
    start_key, end_key = (
        int(day.isoformat().replace("-", ""))
        for day in (start_date or date.min, end_date or date.max)
    )
    df = (
        star.read(table, range(start_key // 100, end_key // 100 + 1))
        if isinstance(star, Snapshot)
        else star.read(table)
    )
    return df.where(col("encounter_date_key").between(start_key, end_key))


def has_unknown_members(star: TableSource) -> bool:
    return isinstance(star, Snapshot) and LoadOptions.of(star).keep_unknown
