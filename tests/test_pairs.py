"""Test pair and itemset counts against brute force, using groups wide enough to cover every code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import create_df, collect_rows, collect_sorted_rows, sort_rows
from wardstar.operators import itemsets, pairs
from wardstar.operators.itemsets import frequent_itemsets
from wardstar.operators.pairs import GroupedPairs


def links(seed, num_rows):
    """Generate skewed (group, item) rows. Groups 0 and 1 each contain every item and about a third of the rows."""
    choice = random.Random(seed).choice
    items = ["a"] * 8 + ["b"] * 4 + list("cdefgh") + [None]
    return [
        (choice([0, 1, choice([*range(2, 150), None])]), choice(items))
        for _ in range(num_rows)
    ]


LEFT, RIGHT = links(1, 900), links(2, 600)


def brute_force_pair_counts(groups=range(150)):
    """Return (left, right, row count, distinct group count) for each pair, most common first."""
    groups_by_pair = defaultdict(list)
    for group, left in LEFT:
        for right in (
            right
            for right_group, right in RIGHT
            if right_group == group and group in groups
        ):
            groups_by_pair[left, right].append(group)
    counts = sort_rows(
        (*pair, len(group_ids), len(set(group_ids)))
        for pair, group_ids in groups_by_pair.items()
    )
    return sorted(counts, key=lambda row: (-row[3], -row[2]))


@pytest.fixture(scope="module")
def sides(spark):
    return create_df(spark, "group bigint, left string", LEFT), create_df(
        spark, "group bigint, right string", RIGHT
    )


@pytest.mark.parametrize("wide_groups_listed", [0, 1, 2])
def test_counts_are_exact_for_any_wide_group_limit(
    sides, monkeypatch, wide_groups_listed
):
    monkeypatch.setattr(pairs, "MAX_WIDE_GROUPS", wide_groups_listed)
    grouped_pairs = GroupedPairs(*sides, "group")
    assert len(grouped_pairs.wide_groups) == wide_groups_listed
    assert collect_sorted_rows(grouped_pairs.counts()) == sort_rows(
        brute_force_pair_counts()
    )


@pytest.mark.parametrize("min_groups", [2, 3, 8])
def test_frequent(sides, min_groups):
    expected = sort_rows(
        row for row in brute_force_pair_counts() if row[3] >= min_groups
    )
    assert (
        collect_sorted_rows(GroupedPairs(*sides, "group").frequent(min_groups))
        == expected
    )


@pytest.mark.parametrize("top", [12, 80])
def test_most_common(sides, top):
    assert (
        collect_rows(GroupedPairs(*sides, "group").most_common(top))
        == brute_force_pair_counts()[:top]
    )


@pytest.mark.parametrize("top", [1, 4, 8])
def test_most_common_on_large_input_is_exact_with_too_few_initial_candidates(
    spark, sides, monkeypatch, top
):
    monkeypatch.setattr(pairs, "ITEMS_PER_PLACE", 1)
    grouped_pairs = GroupedPairs(
        *sides, "group", tasks=spark.sparkContext.defaultParallelism + 1
    )
    assert (
        collect_rows(grouped_pairs.most_common(top)) == brute_force_pair_counts()[:top]
    )


def test_duplicate_items_within_a_group_do_not_displace_most_common_pair(spark):
    rows = [(item, item) for item in range(7) for _ in range(10 + item)] + [
        (group, None) for group in range(20, 23)
    ]
    left_df, right_df = (
        create_df(spark, f"group bigint, {side} int", rows)
        for side in ("left", "right")
    )
    grouped_pairs = GroupedPairs(
        left_df,
        right_df,
        "group",
        wide_groups=[],
        tasks=spark.sparkContext.defaultParallelism + 1,
    )
    assert collect_rows(grouped_pairs.most_common(1)) == [(None, None, 3, 3)]


def test_most_common_on_large_input_prunes_rare_items_before_pairing(
    spark, monkeypatch
):
    rows = [(group, item) for group in range(1, 31) for item in (0, group)]
    left_df, right_df = (
        create_df(spark, f"group bigint, {side} int", rows)
        for side in ("left", "right")
    )
    row_counts = []
    original_count = GroupedPairs._count
    monkeypatch.setattr(
        GroupedPairs,
        "_count",
        lambda self, df: row_counts.append(df.count()) or original_count(self, df),
    )
    grouped_pairs = GroupedPairs(
        left_df,
        right_df,
        "group",
        wide_groups=[],
        tasks=spark.sparkContext.defaultParallelism + 1,
    )
    assert collect_rows(grouped_pairs.most_common(1)) == [(0, 0, 30, 30)]
    assert row_counts == [30]


def test_small_top_n_does_not_enumerate_all_wide_group_pairs(sides, monkeypatch):
    monkeypatch.setattr(
        GroupedPairs,
        "_all_wide_pairs",
        lambda self: pytest.fail("listed all pairs of a wide group"),
    )
    assert (
        collect_rows(GroupedPairs(*sides, "group").most_common(3))
        == brute_force_pair_counts()[:3]
    )


@pytest.mark.parametrize(
    "groups_per_list", [1, 5, 140], ids=["only wide groups", "low bar", "high bar"]
)
def test_most_common_per_list(sides, groups_per_list):
    """The first list contains the wide groups. Its top-N threshold must not affect the other lists."""
    left_df, right_df = sides
    right_with_list_df = right_df.withColumn(
        "list", right_df.group - right_df.group % groups_per_list
    )
    ranked_df = GroupedPairs(left_df, right_with_list_df, "group").most_common(
        4, ["list"]
    )
    expected = [
        (first_group, rank, *row)
        for first_group in range(0, 150, groups_per_list)
        for rank, row in enumerate(
            brute_force_pair_counts(range(first_group, first_group + groups_per_list))[
                :4
            ],
            1,
        )
    ]
    assert (
        collect_sorted_rows(
            ranked_df, "list", "rank", "left", "right", "pair_rows", "groups"
        )
        == expected
    )


def test_frequent_itemsets_respects_max_size(spark):
    identical_basket_rows = [
        (group, item) for group in range(200, 204) for item in "abcdefghijklmn"
    ]
    rows = [row for row in LEFT + RIGHT if None not in row] + identical_basket_rows
    baskets = [
        sorted({item for row_group, item in rows if row_group == group})
        for group in {group for group, _ in rows}
    ]
    support = Counter(
        subset
        for basket in baskets
        for size in (2, 3)
        for subset in combinations(basket, size)
    )

    itemsets_df = frequent_itemsets(
        create_df(spark, "group bigint, item string", rows), min_support=7, max_size=3
    )
    assert {tuple(items): n for items, n in itemsets_df.collect()} == {
        items: n for items, n in support.items() if n >= 7
    }


def test_wide_baskets_are_split_across_tasks_without_double_counting(spark):
    baskets = [
        range(100),
        range(100),
        range(30, 140),
        *(range(start, start + 4) for start in range(0, 140, 3)),
    ]
    support = Counter(
        subset
        for basket in baskets
        for size in (2, 3)
        for subset in combinations(basket, size)
    )
    rows = [(group, item) for group, basket in enumerate(baskets) for item in basket]
    itemsets_df = frequent_itemsets(
        create_df(spark, "group bigint, item int", rows), min_support=4, max_size=3
    )
    assert {tuple(items): n for items, n in itemsets_df.collect()} == {
        items: n for items, n in support.items() if n >= 4
    }

    seeds_df = itemsets._seed_itemsets(
        spark.range(1).selectExpr("sequence(1, 900) AS rest"), "first"
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(seeds_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) < 600
