"""Exact sets of integer ids, stored as bitmaps with one 64-bit word per row.

Ids are mostly consecutive, so map-side aggregation reduces the row count by up to 64x before the shuffle.
Sparse ids take one row each, as they would without a bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardstar.operators.relational import all_not_null

INTEGER_TYPES = ("smallint", "int", "bigint")


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit word that contains each id."""
    return expr(f"shiftright(bigint(`{column}`), 6) AS word")


def bitmap_agg(column: str) -> Column:
    """Aggregate ids that share a word index into a 64-bit bitmap."""
    return expr(f"bit_or(shiftleft(1L, int(`{column}` & 63)))")


def build_id_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """Aggregate a column's non-null ids into one row per `word` index, with its `bits` and input `row_count`."""
    grouped = df.where(all_not_null(column)).groupBy(bitmap_word_index(column))
    return grouped.agg(bitmap_agg(column).alias("bits"), expr("count(*) AS row_count"))


def count_duplicate_ids(df: DataFrame, column: str) -> DataFrame:
    """Return partial counts (`surplus`) that sum to the number of duplicate rows, excluding each id's first row."""
    return (
        build_id_bitmaps(df, column)
        .selectExpr("row_count - bit_count(bits) AS surplus")
        .where("surplus > 0")
    )


def count_orphan_ids(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return partial counts (`unknown`) that sum to the number of distinct ids missing from the parent table."""
    parent_bitmaps = build_id_bitmaps(parent_df, parent_key).selectExpr(
        "word", "bits AS known"
    )
    joined = build_id_bitmaps(df, column).join(parent_bitmaps, "word", "left")
    return joined.selectExpr("bit_count(bits & ~ifnull(known, 0)) AS unknown").where(
        "unknown > 0"
    )
