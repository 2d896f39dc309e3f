"""Test that hot keys are split into slices and that slicing does not change the results."""

import random

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted_rows
from wardstar.operators import ordered
from wardstar.operators.ordered import OrderedGroups, add_row_numbers, rank_descending

SCHEMA = "id bigint, key string, time int, value int"


def skewed_rows(seed):
    """Generate rows with two hot keys (one of them null), many tied times and long runs of null values."""
    choice = random.Random(seed).choice
    return [
        (
            i,
            choice(["hot", None, f"cold{choice(range(60))}"]),
            choice([None, 1, 2, 3]),
            choice([None] * 30 + [i]),
        )
        for i in range(600)
    ]


def brute_force_windows(rows):
    def sort_key(row):
        return row[2] is not None, row[2], row[0]

    for row in rows:
        group_rows = sorted(
            (other for other in rows if other[1] == row[1] and other[3] is not None),
            key=sort_key,
        )
        preceding = [
            other[3] for other in group_rows if sort_key(other) < sort_key(row)
        ]
        following = [
            other[3] for other in group_rows if sort_key(other) > sort_key(row)
        ]
        yield row[0], sum(preceding), preceding[-1] if preceding else None, (
            following[0] if following else None
        )


@pytest.mark.parametrize("session, has_cuts", [("spark", False), ("strained", True)])
def test_window_functions_match_brute_force(request, session, has_cuts):
    rows, value_col = skewed_rows(1), col("value")
    groups = OrderedGroups.of(
        create_df(request.getfixturevalue(session), SCHEMA, rows),
        ["key"],
        ["time", "id"],
    )
    windowed = (
        groups.sum_before(total=value_col)
        .last_before(last=value_col)
        .first_after(next=value_col)
    )
    assert bool(groups.cut_groups) == has_cuts
    assert collect_sorted_rows(windowed.rows, "id", "total", "last", "next") == list(
        brute_force_windows(rows)
    )


def test_hot_key_is_split_even_when_all_times_are_equal(strained):
    df = strained.range(3000).selectExpr(
        "id", "if(id < 1000, -1, id) AS key", "0 AS time"
    )
    slice_counts = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .sliced.groupBy("key", "_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < 80
    assert all(row["_slice"] is None for row in slice_counts if row.key != -1)


def test_slice_count_is_bounded_by_max_cuts(strained, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 5)
    groups = OrderedGroups.of(strained.range(3000), [], ["id"])
    assert 2 <= groups.sliced.select("_slice").distinct().count() <= 6


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(
    strained, partitions
):
    ids = sorted(
        {-(2**63), 2**63 - 1, *random.Random(2).sample(range(-(10**12), 10**12), 300)}
    )
    df = create_df(strained, "id bigint", [(i,) for i in reversed(ids)]).repartition(
        partitions
    )
    numbered_df, last_row_number = add_row_numbers(df, ["id"], "number", after=10)
    assert collect_sorted_rows(numbered_df) == [
        (i, row_number) for row_number, i in enumerate(ids, 11)
    ]
    assert last_row_number == 10 + len(ids)


def test_tied_values_get_the_same_rank(strained):
    rows = [(i, key, 0, 0 if i % 3 else i // 6) for i, key, _, _ in skewed_rows(3)]
    expected = [
        (row[0], 1 + sum(other[1] == row[1] and other[3] > row[3] for other in rows))
        for row in rows
    ]
    assert (
        collect_sorted_rows(
            rank_descending(
                create_df(strained, SCHEMA, rows), ["key"], "value", "rank"
            ),
            "id",
            "rank",
        )
        == expected
    )
