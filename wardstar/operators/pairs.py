"""Co-occurrence of items within a group, such as the diagnoses and procedures of one encounter.

Nearly all groups are narrow (few rows), and cost one shuffle and a handful of pairs each. The few wide
groups are detected up front and handled separately. They are reduced to distinct items before any shuffle,
and when only frequent pairs are needed, they are probed for candidate pairs instead of being fully expanded.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from wardstar.operators.relational import join_null_safe, all_not_null, union_all
from wardstar.operators.sizing import estimate_task_count
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize

# A group is wide if its row count across both sides exceeds this limit, as estimated from a sample of this fraction.
MAX_NARROW_GROUP_ROWS = 256
SIZE_SAMPLE_FRACTION = 1 / 16

# Only this many of the largest groups are treated as wide. The rest use the narrow path, which is also exact.
MAX_WIDE_GROUPS = 10_000

# Number of tasks that share the work when all pairs of a wide group must be enumerated.
NUM_TILES = 32

# A top-N ranking first tries N times this many of each side's most frequent items. This does not affect the result.
ITEMS_PER_PLACE = 6

# A side with more frequent items than this is not pre-filtered.
MAX_BROADCAST_ITEMS = 100_000


class GroupedPairs:
    """Generate and count the (left item, right item) pairs within each group.

    `group_col` is an integer column, and each side's remaining columns form its item. `keep` filters the
    pairs. Pass `wide_groups` to skip detecting them, if they are already known or can be found on cheaper
    DataFrames. Pass `tasks` to skip counting the input rows. Counts include `pair_rows`, the number of
    rows that a plain join on the group would produce, and `groups`, the number of groups that contain
    both items.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        group_col: str,
        keep: Column | None = None,
        wide_groups: list[int] | None = None,
        tasks: int | None = None,
    ):
        self._sides = [side.where(all_not_null(group_col)) for side in (left, right)]
        self._group = group_col
        self._keep = lit(True) if keep is None else keep
        self._left_items, self._right_items = (
            side.drop(group_col).columns for side in (left, right)
        )
        self._items = [*self._left_items, *self._right_items]
        self.wide_groups = (
            find_wide_groups((left, right), group_col)
            if wide_groups is None
            else wide_groups
        )
        self._tasks = tasks or estimate_task_count(left, right)

    def each(self) -> DataFrame:
        """Return one row per group and distinct item pair."""
        narrow_pairs = self._narrow_pairs()
        return (
            narrow_pairs.unionByName(self._all_wide_pairs())
            if self.wide_groups
            else narrow_pairs
        )

    def counts(self) -> DataFrame:
        """Return the counts for every pair."""
        return self._count(self.each())

    def frequent(self, min_groups: int) -> DataFrame:
        """Return the counts for pairs that occur in at least `min_groups` groups."""
        counts = self._count(self._narrow_pairs())
        if self.wide_groups:
            counts = self._add_wide_groups(
                materialize(counts, "narrow-pairs"), min_groups
            )
        return counts.where(col("groups") >= min_groups)

    def most_common(self, top: int, rank_keys: Sequence[str] = ()) -> DataFrame:
        """Return the counts for the `top` pairs, ordered by descending `groups` and `pair_rows`, then by item.

        If `rank_keys` (columns of the right item) is given, pairs are ranked per key and get a `rank` column.
        """
        # If all tasks fit in one wave, an extra pruning pass costs more time than smaller tasks save.
        if (
            rank_keys
            or self._tasks
            <= self._sides[0].sparkSession.sparkContext.defaultParallelism
        ):
            return self._rank(top, rank_keys)
        return self._rank_common_items(top)

    def _rank_common_items(self, top: int) -> DataFrame:
        """Compute the exact top-N ranking, pruning items that are too rare to appear in it.

        A pair's group count cannot exceed the row count of either item. The N-th pair among the most frequent
        items therefore either proves the ranking complete or gives the row count threshold for a second pass.
        """

        def count_items(side: DataFrame) -> tuple[DataFrame, int]:
            counts = side.groupBy(*side.drop(self._group).columns).agg(
                count("*").alias("_item_rows")
            )
            counts = materialize(counts, "item-rows")
            first_excluded = (
                counts.orderBy(desc("_item_rows")).offset(top * ITEMS_PER_PLACE).first()
            )
            return counts, first_excluded["_item_rows"] + 1 if first_excluded else 0

        results = run_concurrently(
            self._sides[0].sparkSession,
            [partial(count_items, side) for side in self._sides],
        )
        counts, thresholds = zip(*results)
        if not (min_rows := max(thresholds)):
            return self._rank(top)
        ranked = materialize(
            self._without_rare_items(counts, min_rows)._rank(top), "common-pairs"
        )
        num_ranked, min_groups = ranked.agg(
            count("*"), zeroifnull(F.min("groups"))
        ).first()
        bound = min_groups if num_ranked == top else 0
        return (
            self._first(ranked, top, ())
            if bound >= min_rows
            else self._without_rare_items(counts, bound)._rank(top)
        )

    def _without_rare_items(
        self, item_counts: Sequence[DataFrame], min_rows: int
    ) -> GroupedPairs:
        def prune(side: DataFrame, counts: DataFrame) -> DataFrame:
            frequent = counts.where(col("_item_rows") >= min_rows).drop("_item_rows")
            can_broadcast = frequent.count() <= MAX_BROADCAST_ITEMS
            return (
                join_null_safe(side, broadcast(frequent), frequent.columns)
                if can_broadcast
                else side
            )

        pruned = copy(self)
        pruned._sides = list(map(prune, self._sides, item_counts))
        return pruned

    def _rank(self, top: int, rank_keys: Sequence[str] = ()) -> DataFrame:
        counts = self._count(self._narrow_pairs())
        if self.wide_groups:
            counts = materialize(counts, "narrow-pairs")
            counts = self._add_wide_groups(
                counts, self._groups_to_qualify(counts, top, rank_keys)
            )
        return self._first(counts, top, rank_keys)

    def _first(
        self, counts: DataFrame, top: int, rank_keys: Sequence[str]
    ) -> DataFrame:
        order = [desc("groups"), desc("pair_rows"), *map(asc_nulls_last, self._items)]
        if not rank_keys:
            return counts.orderBy(*order).limit(top)
        # Spark applies the rank limit in every task before the shuffle, so a large partition is not a bottleneck.
        ranked = counts.withColumn(
            "rank", row_number().over(Window.partitionBy(*rank_keys).orderBy(*order))
        )
        return ranked.where(col("rank") <= top)

    def _groups_to_qualify(
        self, narrow_counts: DataFrame, top: int, rank_keys: Sequence[str]
    ) -> int:
        """Return a lower bound on the group count a pair needs to enter any ranking that wide groups affect."""
        wide_keys = (
            self._sides[1]
            .where(self._is_wide())
            .select(*rank_keys, lit(True).alias("_has_wide"))
        )
        rankings = union_all(
            [self._first(narrow_counts, top, rank_keys), wide_keys]
        ).groupBy(*rank_keys)
        min_groups = when(count("groups") == top, F.min("groups")).otherwise(0)
        thresholds = rankings.agg(when(bool_or("_has_wide"), min_groups).alias("bar"))
        return thresholds.agg(F.min("bar")).first()[0] or 0

    def _add_wide_groups(self, narrow_counts: DataFrame, min_groups: int) -> DataFrame:
        """Add wide-group counts for every pair that can reach `min_groups`. Other pairs may keep partial counts."""
        min_narrow_groups = min_groups - len(self.wide_groups)
        if min_narrow_groups <= 0:
            return self._count(union_all([narrow_counts, self._all_wide_pairs()]))
        candidates = narrow_counts.where(col("groups") >= min_narrow_groups)
        left, right = self._wide_sides()
        left_matches = join_null_safe(
            candidates.select(*self._items), left, self._left_items
        )
        matches = join_null_safe(left_matches, right, [self._group, *self._right_items])
        return self._count(union_all([narrow_counts, self._weigh(matches)]))

    def _narrow_pairs(self) -> DataFrame:
        sides = (
            side.where(~self._is_wide()).repartition(self._tasks, self._group)
            for side in self._sides
        )
        left, right = _count_rows_per_item(*sides)
        # Partition sizes are bounded, so one side fits in a hash table and neither has to be sorted.
        return self._weigh(left.join(right.hint("shuffle_hash"), self._group))

    def _all_wide_pairs(self) -> DataFrame:
        left, right = self._wide_sides()
        salted = left.withColumn(
            "_tile", pmod(F.hash(*self._left_items), lit(NUM_TILES))
        )
        replicated = right.withColumn(
            "_tile", explode(sequence(lit(0), lit(NUM_TILES - 1)))
        )
        # The input is small but the output is large, so Spark must not coalesce these partitions by input size.
        tasks = max(
            NUM_TILES, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return self._weigh(
            salted.repartition(tasks, self._group, "_tile").join(
                replicated, [self._group, "_tile"]
            )
        )

    def _wide_sides(self) -> tuple[DataFrame, DataFrame]:
        return _count_rows_per_item(
            *(side.where(self._is_wide()) for side in self._sides)
        )

    def _is_wide(self) -> Column:
        return col(self._group).isin(self.wide_groups)

    def _weigh(self, joined: DataFrame) -> DataFrame:
        weights = ("_left_rows * _right_rows AS pair_rows", "1L AS groups")
        return joined.where(self._keep).selectExpr(self._group, *self._items, *weights)

    def _count(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*self._items).agg(
            F.sum("pair_rows").alias("pair_rows"), F.sum("groups").alias("groups")
        )


def find_wide_groups(sides: Sequence[DataFrame], group_col: str) -> list[int]:
    """Detect wide groups by sampling. An estimate is enough, because both the narrow and wide paths are exact."""
    rows = union_all(side.select(group_col) for side in sides).where(
        all_not_null(group_col)
    )
    group_sizes = rows.sample(SIZE_SAMPLE_FRACTION, seed=0).groupBy(group_col).count()
    wide_groups = group_sizes.where(
        col("count") > MAX_NARROW_GROUP_ROWS * SIZE_SAMPLE_FRACTION
    )
    return [
        row[group_col]
        for row in wide_groups.orderBy(desc("count")).limit(MAX_WIDE_GROUPS).collect()
    ]


def _count_rows_per_item(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        left.groupBy(*left.columns).agg(count("*").alias("_left_rows")),
        right.groupBy(*right.columns).agg(count("*").alias("_right_rows")),
    )


def common_items(rows: DataFrame, item: str, min_rows: int) -> DataFrame:
    """Return the rows whose item occurs in at least `min_rows` rows.

    An item's support cannot exceed its row count, and an itemset's support cannot exceed that of any
    of its items, so the dropped rows cannot be part of a frequent itemset. Counting rows instead of
    groups avoids a shuffle by group.
    """
    frequent = rows.groupBy(item).count().where(col("count") >= min_rows)
    return rows.join(materialize(frequent, "common-items"), item, "left_semi")
