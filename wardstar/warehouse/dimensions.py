"""Dimension members and their surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardstar.functions.clinical import age_group, age_years
from wardstar.functions.dates import date_literal
from wardstar.operators.ordered import add_row_numbers
from wardstar.operators.relational import IdSet, all_not_null
from wardstar.sources.files import materialize
from wardstar.sources.store import Draft, Snapshot
from wardstar.sources.table import Table, TableSource
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.schema import PATIENT, UNKNOWN_KEY, Dimension

MAX_KEY_BY_TYPE = {"smallint": 2**15 - 1, "int": 2**31 - 1, "bigint": 2**63 - 1}


def build_dimension_rows(
    source: TableSource, dimension: Dimension, load_date: date
) -> DataFrame:
    """Build the dimension's rows from the current source data, without surrogate keys."""
    df = source.read(dimension.source)
    if dimension.values_of:
        distinct_values = (
            df.where(all_not_null(dimension.values_of))
            .select(dimension.values_of)
            .distinct()
        )
        return distinct_values.toDF(dimension.natural_key)
    if dimension is PATIENT:
        return df.withColumn("age", age_on(load_date)).withColumn(
            "age_group", age_group(col("age"))
        )
    return df.where(all_not_null(dimension.label)) if dimension.label else df


def age_on(as_of_date: date) -> Column:
    return age_years("date_of_birth", date_literal(as_of_date))


def build_unknown_member(
    spark: SparkSession, table: Table, label: str | None = None
) -> DataFrame:
    """Build the Unknown member for unmatched keys. Its natural key is null, so no source value can match it."""
    values = {table.id: UNKNOWN_KEY, label: "Unknown"}
    columns = [lit(values.get(name)).alias(name) for name in table.columns]
    return table.conform(spark.range(1, numPartitions=1).select(*columns))


def get_last_surrogate_key(warehouse: Snapshot, table: Table) -> int:
    """Return the highest surrogate key ever assigned for a table. Keys of deleted rows are not reused."""
    return warehouse.properties.get(f"last_key.{table.name}", 0)


def assign_surrogate_keys(
    draft: Draft, table: Table, df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Assign the table's next consecutive surrogate keys, sorted by `order_by`. Returns the rows and their count."""
    previous_key = get_last_surrogate_key(draft, table)
    keyed, last_key = add_row_numbers(df, order_by, table.id, after=previous_key)
    if last_key > MAX_KEY_BY_TYPE[table.fields[0].type]:
        raise OverflowError(f"{table.name} has run out of {table.fields[0].type} keys")
    draft.properties[f"last_key.{table.name}"] = last_key
    return keyed, last_key - previous_key


def add_members(draft: Draft, source: TableSource, dimension: Dimension) -> None:
    """Append new source members to the dimension table, creating it if needed."""
    table = dimension.table
    options = LoadOptions.of(draft)
    needs_unknown = options.keep_unknown and not draft.has(table)
    existing_members = draft.create(table).read(table)
    source_members = build_dimension_rows(source, dimension, options.load_date)
    if dimension is PATIENT and get_last_surrogate_key(draft, table):
        new_members = IdSet.of(existing_members, dimension.natural_key).not_matching(
            source_members
        )
    else:
        new_members = source_members.join(
            existing_members, dimension.natural_key, "left_anti"
        )
    if get_last_surrogate_key(draft, table):
        # Key assignment reads its input several times, and that input is a plain scan only if the dimension is empty.
        new_members = materialize(new_members, "new-members")
    keyed, new_count = assign_surrogate_keys(
        draft, table, new_members, [dimension.natural_key]
    )
    if needs_unknown:
        keyed = table.conform(keyed).unionByName(
            build_unknown_member(draft.spark, table, dimension.label)
        )
    if new_count or needs_unknown:
        draft.append(table, keyed)


def quarantine_unlabelled(
    draft: Draft, source: TableSource, dimension: Dimension
) -> None:
    """Quarantine source rows that are missing the dimension's required name or code."""
    unlabelled = source.read(dimension.source).where(~all_not_null(dimension.label))
    draft.replace(
        dimension.source.quarantine,
        unlabelled.withColumn("reason", lit(dimension.label)),
    )


def get_key_map(warehouse: TableSource, dimension: Dimension) -> DataFrame:
    """Return the dimension's surrogate and natural keys, with the natural key aliased to its source column name."""
    natural_key = col(dimension.natural_key).alias(dimension.source_column)
    return warehouse.read(dimension.table).select(dimension.key, natural_key)


def with_natural_keys(
    df: DataFrame, warehouse: TableSource, *dimensions: Dimension
) -> DataFrame:
    """Add each dimension's natural key by joining on its surrogate key. It is null for the Unknown member."""
    for dimension in dimensions:
        df = df.join(get_key_map(warehouse, dimension), dimension.key, "left")
    return df


def with_label(
    df: DataFrame, warehouse: TableSource, dimension: Dimension
) -> DataFrame:
    """Add a dimension's name or code. Reports group by this label, so members that share one are combined."""
    return df.join(
        warehouse.read(dimension.table).select(dimension.key, dimension.label),
        dimension.key,
    )
