"""Expressions that classify a row or explode it into multiple rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode,
    inline,
    lit,
    struct,
    when,
)


def make_struct(**fields: Column | str | int | bool) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with its fields as columns."""
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, embedded as literals in the query plan."""
    structs = (struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(1, numPartitions=1).select(explode_structs(structs))


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first true condition, or `default` if none is true."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(default)
    )


def explode_matches(conditions: Mapping[str, Column]) -> Column:
    """Generate one row per true condition, containing the condition's name."""
    names = array(
        *(when(condition, name).otherwise("") for name, condition in conditions.items())
    )
    return explode(array_remove(names, ""))
