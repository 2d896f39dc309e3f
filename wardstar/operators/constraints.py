"""Data quality checks that return violations of key, uniqueness, not-null, foreign key and length constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from wardstar.functions.rows import make_struct
from wardstar.operators import bitmaps
from wardstar.operators.relational import any_of, all_not_null, union_all
from wardstar.operators.sizing import estimate_task_count
from wardstar.operators.skew import HotKeys
from wardstar.sources.table import Field, Table, TableSource


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their `row_count` and `problem` type.

    Nearly all keys are distinct, so only hot keys benefit from partial aggregation before the shuffle.
    """
    has_null = ~all_not_null(*key_cols)
    keys = df.select(*key_cols, struct(*key_cols).alias("_key"))
    num_partitions = estimate_task_count(df)
    hot_keys = HotKeys.of(keys, "_key") if num_partitions > 1 else HotKeys("_key", ())
    subsets = keys.where(hot_keys.is_hot()), keys.where(~hot_keys.is_hot()).repartition(
        num_partitions, *key_cols
    )
    return (
        union_all(
            subset.groupBy(*key_cols).agg(count("*").alias("row_count"))
            for subset in subsets
        )
        .where(has_null | (col("row_count") > 1))
        .withColumn("problem", when(has_null, "null_key").otherwise("repeated"))
    )


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return values that occur in more than one row, with their `row_count`. Rows with a null in `columns` are ignored."""
    return (
        df.where(all_not_null(*columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"), *aggregates)
        .where(col("row_count") > 1)
    )


def count_nulls(df: DataFrame, id_col: str, columns: Iterable[str]) -> DataFrame:
    """Compute `row_count`, `null_count` and the lowest id with a null (`first_bad_id`) per `column_name` in one pass."""
    column_stats = [
        make_struct(
            column_name=name,
            row_count=count("*"),
            null_count=count_if(~all_not_null(name)),
            first_bad_id=F.min(when(~all_not_null(name), col(id_col))),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def find_missing_parents(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no parent row as `missing_id`, with the `row_count` referencing it."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(col(column).alias("missing_id"))
        .agg(count("*").alias("row_count"))
        .join(
            parent_df.select(col(parent_key).alias("missing_id")),
            "missing_id",
            "left_anti",
        )
    )


def too_long(field: Field) -> Column:
    """Check whether a string exceeds the field's maximum length in code points, including trailing spaces."""
    return length(field.name) > field.max_length


def length_constraint_name(field: Field) -> str:
    return f"{field.name} fits {field.max_length}"


def find_length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the `column_name`, `row_id` and `text_length` of each value that exceeds its declared maximum length."""
    bounded_fields = [field for field in table.fields if field.max_length]
    lengths = [
        when(too_long(field), length(field.name)).alias(field.name)
        for field in bounded_fields
    ]
    return (
        df.where(any_of(map(too_long, bounded_fields)))
        .select(col(table.id).alias("row_id"), *lengths)
        .unpivot(
            "row_id",
            [field.name for field in bounded_fields],
            "column_name",
            "text_length",
        )
        .where(col("text_length").isNotNull())
        .select("column_name", "row_id", "text_length")
    )


def find_constraint_violations(
    df: DataFrame, table: Table, parent_source: TableSource, *, lengths: bool = False
) -> DataFrame:
    """Return a `violations` count for each violated primary key, unique, not-null or foreign key `constraint`.

    Duplicate rows, nulls and orphan ids are counted but not identified. This allows bitmap
    comparisons, which make the check cheap enough to run before every publish. If `lengths` is
    true, maximum string lengths are checked as well.
    """

    def with_constraint_name(counts: DataFrame, constraint: str) -> DataFrame:
        return counts.toDF("violations").withColumn("constraint", lit(constraint))

    def count_duplicates(columns: Sequence[str]) -> DataFrame:
        if len(columns) == 1 and table.field(columns[0]).type in bitmaps.INTEGER_TYPES:
            return bitmaps.count_duplicate_ids(df, columns[0])
        return find_duplicate_values(df, columns).selectExpr("row_count - 1")

    checks = [with_constraint_name(count_duplicates(table.key), "primary key")]
    for field in table.fields:
        if field.unique:
            checks.append(
                with_constraint_name(
                    count_duplicates([field.name]), f"{field.name} is unique"
                )
            )
        if lengths and field.max_length:
            checks.append(
                with_constraint_name(
                    df.where(too_long(field)).selectExpr("1"),
                    length_constraint_name(field),
                )
            )
        if field.parent:
            orphan_counts = bitmaps.count_orphan_ids(
                df, field.name, parent_source.read(field.parent), field.parent.id
            )
            checks.append(
                with_constraint_name(
                    orphan_counts, f"{field.name} is in {field.parent.name}"
                )
            )

    # File statistics usually show that there are no nulls, so predicate pushdown skips all the data.
    rows_with_nulls = df.where(~all_not_null(*table.required))
    null_flags = rows_with_nulls.selectExpr(
        *(f"int(`{name}` IS NULL) AS `{name} is required`" for name in table.required)
    )
    checks.append(null_flags.unpivot([], None, "constraint", "violations"))
    return (
        union_all(checks)
        .where("violations > 0")
        .groupBy("constraint")
        .agg(F.sum("violations").alias("violations"))
    )
