"""Join, union and aggregation helpers shared across jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    zeroifnull,
)

# An id set is broadcast if its estimated number of bitmap blocks is within this limit (32 MB of bitmaps).
MAX_BROADCAST_BLOCKS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the file scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame that may have skewed keys.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, and a
    plain aggregate on the join keys would be fused with the join instead. Also grouping by a hash
    of the keys leaves the groups unchanged, but forces a separate shuffle for the join.
    """
    return (
        rows.groupBy(*keys, F.hash(*keys).alias("_key_hash"))
        .agg(*aggregates)
        .drop("_key_hash")
    )


def matching(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Semi join: return the rows whose key occurs in `others`. Tolerates skew on either side."""
    return rows.join(
        aggregate_for_skew_join(others, [key], count("*")), key, "left_semi"
    )


def not_matching(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Anti join: return the rows whose key is null or absent from `others`. Tolerates skew on either side."""
    return rows.join(
        aggregate_for_skew_join(others, [key], count("*")), key, "left_anti"
    )


def within_span(rows: DataFrame, others: DataFrame, *ids: str) -> DataFrame:
    """Return the rows in which any of the id columns lies within its min/max range in `others`.

    Applied before a join, this filter is pushed down to the scan and skips files and row groups outside the ranges.
    """
    ranges = others.agg(*(array(F.min(name), F.max(name)) for name in ids)).first()
    return rows.where(
        any_of(col(name).between(*bounds) for name, bounds in zip(ids, ranges))
    )


@dataclass(frozen=True)
class IdSet:
    """The non-null values of an integer `key`, used to filter other DataFrames without shuffling them if possible.

    Encoded as bitmaps of 512 consecutive ids each, even a large table's ids are often `compact` enough to
    broadcast. If they are too many or too sparse, a regular join is used instead. Both strategies are exact.
    """

    ids: DataFrame
    key: str
    span: tuple[int | None, int | None]
    compact: bool

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> IdSet:
        """Build the set. The key column is read eagerly and again on each use, so pass materialized rows."""
        ids = rows.select(key).where(all_not_null(key))
        min_id, max_id, num_blocks = ids.agg(
            F.min(key), F.max(key), approx_count_distinct(_block(key), 0.1)
        ).first()
        return cls(ids, key, (min_id, max_id), num_blocks <= MAX_BROADCAST_BLOCKS)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set, scanning only the set's min/max range."""
        return self._join(rows.where(col(self.key).between(*self.span)), "left_semi")

    def not_matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return self._join(rows, "left_anti")

    def marked(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a flag column that is true if the row's id is in the set, and null otherwise."""
        return self._join(rows, "left").withColumnRenamed("_member", flag_col)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        flag = lit(True).alias("_member")
        if self.span[0] is None:
            return rows.join(self.ids.select("*", flag).limit(0), self.key, how)
        if not self.compact:
            return rows.join(
                aggregate_for_skew_join(self.ids, [self.key], flag), self.key, how
            )
        word_index = f"int(shiftright(`{self.key}`, 6) & 7)"
        bit_mask = f"shiftleft(1L, int(`{self.key}` & 63))"
        words = ", ".join(
            f"bit_or(if({word_index} = {i}, {bit_mask}, 0L))" for i in range(8)
        )
        blocks = self.ids.groupBy(_block(self.key).alias("_block")).agg(
            expr(f"array({words}) AS _words"), flag
        )
        is_member = (_block(self.key) == col("_block")) & expr(
            f"(_words[{word_index}] & {bit_mask}) != 0"
        )
        return rows.join(broadcast(blocks), is_member, how).drop("_block", "_words")


def _block(key: str) -> Column:
    return expr(f"shiftright(bigint(`{key}`), 9)")


def filter_by_batch_ids(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id occurs in `batch`, scanning only its id range. The batch is evaluated twice."""
    return IdSet.of(batch, key).matching(rows)


def sort_in_single_partition(summary: DataFrame, *order: Column) -> DataFrame:
    """Sort a low-cardinality aggregate, such as one by month and specialty, in its final aggregation task.

    That task reads one partial row per group and upstream task. A global sort would add a sampling job and a shuffle.
    """
    return summary.coalesce(1).sortWithinPartitions(*order)


def join_totals(rows: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join counts and sums that have at most one row per key, filling missing values with 0."""
    measures = [name for name in totals.columns if name not in keys]
    return rows.join(totals, list(keys), "left").withColumns(
        {name: zeroifnull(name) for name in measures}
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on column names using null-safe equality, so that null keys match each other."""
    aliases = {name: f"_right_{name}" for name in keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    coalesced_keys = {name: coalesce(name, alias) for name, alias in aliases.items()}
    return joined.withColumns(coalesced_keys).drop(*aliases.values())


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `order`, with nulls sorting first.

    Uses an aggregate rather than a window, so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def later_copies(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return duplicates on non-null keys, excluding the row with the lowest id. Adds `original_id` and `set_size`."""
    groups = aggregate_for_skew_join(
        rows, keys, F.min(row_id).alias("original_id"), count("*").alias("set_size")
    )
    return rows.join(groups.where("set_size > 1"), list(keys)).where(
        col(row_id) != col("original_id")
    )


def differences(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys on which two reports differ, with their measures side by side.

    Measures are matched by position and must have different names. They are null on a side that lacks the key.
    """
    measure_pairs = list(
        zip(
            *(
                [name for name in side.columns if name not in keys]
                for side in (left, right)
            )
        )
    )
    return (
        join_null_safe(left, right, keys, "full")
        .where(
            any_of(
                ~col(left_col).eqNullSafe(col(right_col))
                for left_col, right_col in measure_pairs
            )
        )
        .select(*keys, *(name for pair in measure_pairs for name in pair))
    )
