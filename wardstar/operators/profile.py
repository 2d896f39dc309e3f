"""Exact column profiling across any number of tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    get,
    lit,
    posexplode,
    rpad,
    split_part,
    when,
    zeroifnull,
)

from wardstar.operators import bitmaps
from wardstar.operators.relational import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts, and min and max as strings, per `table_name` and `column_name`.

    Columns of the same type are unpivoted into (column, value) rows and aggregated together. Each
    column is thus read once, and there are two shuffles per type regardless of the number of tables.
    """
    by_type: dict[str, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
    for table, df in tables.items():
        for column, data_type in df.dtypes:
            by_type[data_type][table].append(column)
    return union_all(
        _profile_columns_of_type(tables, columns, data_type)
        for data_type, columns in by_type.items()
    )


def _profile_columns_of_type(
    tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]], data_type: str
) -> DataFrame:
    column_refs, dfs = [], []
    for table, names in columns.items():
        unpivoted = tables[table].select(
            posexplode(array(*names)).alias("place", "value")
        )
        dfs.append(
            unpivoted.withColumns(
                {"place": col("place") + len(column_refs), "weight": lit(1)}
            )
        )
        column_refs += [(table, name) for name in names]
    # Add a zero-weight null per column so that the columns of empty tables still appear in the result.
    column_indices = dfs[0].sparkSession.range(len(column_refs), numPartitions=1)
    dfs.append(
        column_indices.select(
            col("id").cast("int").alias("place"), lit(0).alias("weight")
        )
    )

    table_name, column_name = (
        get(lit(list(values)), "place") for values in zip(*column_refs)
    )
    return (
        _aggregate_value_buckets(union_all(dfs), data_type)
        .groupBy("place")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            F.sum("weight").alias("row_count"),
            F.sum(when(col("lowest").isNull(), col("weight"))).alias("null_count"),
            zeroifnull(F.sum("values")).alias("distinct_count"),
            _format_as_string(F.min("lowest"), data_type).alias("min_value"),
            _format_as_string(F.max("highest"), data_type).alias("max_value"),
        )
        .drop("place")
    )


def _aggregate_value_buckets(unpivoted: DataFrame, data_type: str) -> DataFrame:
    """Group each column's values into disjoint buckets with row count (`weight`), distinct `values`, min and max.

    A bucket is a single value, or for integers a bitmap word, which compresses consecutive ids up to 64-fold.
    """
    weight = F.sum("weight").alias("weight")
    value = col("value")
    if data_type in bitmaps.INTEGER_TYPES:
        min_max = F.min(value).alias("lowest"), F.max(value).alias("highest")
        distinct_count = bit_count(bitmaps.bitmap_agg("value")).alias("values")
        return unpivoted.groupBy("place", bitmaps.bitmap_word_index("value")).agg(
            weight, distinct_count, *min_max
        )
    single_value_stats = {
        "values": value.isNotNull().cast("int"),
        "lowest": value,
        "highest": value,
    }
    return unpivoted.groupBy("place", value).agg(weight).withColumns(single_value_stats)


def _format_as_string(value: Column, data_type: str) -> Column:
    text = value.cast("string")
    if not data_type.startswith("timestamp"):
        return text
    # Avoid `date_format`, which would convert a wall-clock time through the session time zone.
    seconds, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
    return concat(seconds, lit("."), rpad(fraction, 6, "0"))
