"""Tests for relational operators and constraint checks, covering nulls, ties and extreme IDs."""

import random

from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from wardstar.operators import bitmaps, constraints, relational
from wardstar.operators.profile import profile_columns
from wardstar.operators.slowly_changing import apply_scd_type1
from wardstar.quality.checks import check_type_bounds
from wardstar.sources import hospital
from wardstar.sources.readers import Export, DataFrameSource


def test_differences_is_null_safe_and_includes_unmatched_rows(spark):
    left = create_df(
        spark,
        "key string, ours int",
        [(None, 1), ("same", 2), ("other", 3), ("left", 4)],
    )
    right = create_df(
        spark,
        "key string, theirs int",
        [(None, 1), ("same", 2), ("other", 9), ("right", 5)],
    )
    expected = [("left", 4, None), ("other", 3, 9), ("right", None, 5)]
    assert collect_sorted_rows(relational.differences(left, right, ["key"])) == expected


def test_semi_and_anti_joins_split_rows_without_fan_out(spark):
    left = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    right = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(relational.matching(left, right, "key")) == [(1,), (1,)]
    assert collect_sorted_rows(relational.not_matching(left, right, "key")) == [
        (2,),
        (None,),
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key int, at int, id int, value string",
        [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None)],
    )
    assert collect_sorted_rows(
        relational.latest_per_key(df, ["key"], ["at", "id"])
    ) == [(1, 5, 2, None)]


def test_scd_type1_overwrites_value_with_null(spark):
    dimension_df = create_df(
        spark, "key int, id int, name string", [(1, 10, "old"), (2, 20, "kept")]
    )
    updates_df = create_df(spark, "id int, name string", [(10, None)])
    assert collect_sorted_rows(apply_scd_type1(dimension_df, updates_df, "id")) == [
        (1, 10, None),
        (2, 20, "kept"),
    ]


def test_bitmap_counts_are_exact_across_word_boundaries_and_signs(spark):
    choices = random.Random(4).choices
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, None]
    child_ids = [*choices(ids, k=300), *ids[-3:]]
    parent_ids = choices(ids, k=300)
    child_df, parent_df = (
        create_df(spark, "id bigint", [(i,) for i in values])
        for values in (child_ids, parent_ids)
    )
    non_null_ids = [i for i in child_ids if i is not None]
    assert collect_sorted_rows(
        bitmaps.count_duplicate_ids(child_df, "id"), F.sum("surplus")
    ) == [(len(non_null_ids) - len(set(non_null_ids)),)]
    assert collect_sorted_rows(
        bitmaps.count_orphan_ids(child_df, "id", parent_df, "id"), F.sum("unknown")
    ) == [(len({*non_null_ids} - {*parent_ids}),)]


def test_nulls_pass_unique_constraint_but_violate_primary_key(spark):
    df = create_df(spark, "id int", [(None,), (None,), (1,), (1,), (2,)])
    assert collect_sorted_rows(constraints.find_duplicate_values(df, ["id"])) == [
        (1, 2)
    ]
    assert collect_sorted_rows(constraints.find_key_violations(df, ["id"])) == [
        (1, 2, "repeated"),
        (None, 2, "null_key"),
    ]


def test_type_bounds_count_code_points_and_detect_sum_overflow_of_either_sign(
    spark, clinic_export
):
    patients = [(1, "😀" * 100, "x" * 100 + " ", None, "F", None)]
    claims = [
        (1, 7, "9999999999.98", "-9999999999.99", None, None),
        (2, 7, "0.01", "-0.01", None, None),
    ]
    tables = {hospital.PATIENTS: patients, hospital.BILLING: claims}
    dfs = {
        table.name: create_df(spark, table.schema, rows)
        for table, rows in tables.items()
    }
    assert collect_sorted_rows(
        check_type_bounds(
            spark, DataFrameSource(spark, dfs, fallback=Export(spark, clinic_export))
        )
    ) == [
        ("billing", "allowed_amount", 7, None, -(10**10)),
        ("patients", "last_name", 1, 101, None),
    ]


def test_profile_includes_columns_of_empty_table(spark):
    profile_df = profile_columns({"nothing": hospital.BILLING.empty(spark)})
    assert collect_sorted_rows(profile_df) == [
        ("nothing", name, 0, 0, 0, None, None)
        for name in sorted(hospital.BILLING.columns)
    ]
