"""Skew-resistant running sums and previous/next value lookups within ordered groups.

A window function processes each group in one task, which stalls when one patient or provider holds
a third of the table. Here a large group is range-partitioned into slices. The window runs per slice,
and one summary row per slice propagates its aggregate to the other slices of the group. Sampling
determines only the slice boundaries: the result is exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from wardstar.functions.numbers import deterministic_uniform
from wardstar.operators.relational import join_null_safe

ROWS_PER_SLICE_SETTING = "spark.wardstar.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

# Maximum number of slice boundaries. Beyond it slices grow, which bounds the data collected and broadcast.
MAX_CUTS = 16_384
SAMPLES_PER_SLICE = 8

_SLICE_COLUMN = "_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order` (ascending, nulls first), which must be unique within a group.

    The window methods add columns. The rows are shuffled only once, however many calls are chained.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    input_rows: int
    cut_groups: tuple[int, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Split large groups into slices. Eagerly counts and samples `rows`, so materialize expensive inputs first."""
        count = rows.count()
        group_hash = _group_hash(keys)
        position = struct(*keys, *order)
        bounds = _sample_slice_boundaries(
            rows.select(group_hash.alias("group"), position.alias("position")), count
        )
        split_groups = tuple({bound.group for bound in bounds})
        if bounds:
            rows = _assign_slice_ids(
                rows,
                group_hash.isin(*split_groups),
                position,
                [b.position for b in bounds],
            )
        return cls(rows, tuple(keys), tuple(order), count, split_groups)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def sum_before(self, **values: Column) -> OrderedGroups:
        """Add the running sum of each value over the group's preceding rows (0 for the first row)."""
        return self._scan(
            values, asc, F.sum, F.sum, lambda *parts: sum(map(zeroifnull, parts))
        )

    def last_before(self, **values: Column) -> OrderedGroups:
        """Add the last non-null value of each expression among the group's preceding rows."""
        return self._scan(values, asc, _last_non_null, self._value_at(max_by), coalesce)

    def first_after(self, **values: Column) -> OrderedGroups:
        """Add the first non-null value of each expression among the group's following rows."""
        return self._scan(
            values, desc, _last_non_null, self._value_at(min_by), coalesce
        )

    def _value_at(
        self, min_or_max_by: Callable[[Column, Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda value: min_or_max_by(
            value, when(value.isNotNull(), struct(*self.order))
        )

    def _scan(
        self,
        values: dict[str, Column],
        direction: Callable[[str], Column],
        window_agg: Callable[[Column], Column],
        slice_agg: Callable[[Column], Column],
        combine: Callable[..., Column],
    ) -> OrderedGroups:
        """Apply `window_agg` to the preceding rows in `direction`, within each slice and across slice summaries."""

        def preceding_window(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_window = preceding_window(
            [*self.keys, _SLICE_COLUMN] if self.cut_groups else self.keys, self.order
        )
        local_aggs = {
            name: window_agg(value).over(slice_window) for name, value in values.items()
        }
        if not self.cut_groups:
            return replace(
                self,
                sliced=self.sliced.withColumns(
                    {col: combine(local_aggs[col]) for col in local_aggs}
                ),
            )

        prefix_cols = {name: f"_far_{name}" for name in values}
        cross_slice_window = preceding_window(self.keys, [_SLICE_COLUMN])
        slice_id = struct(_SLICE_COLUMN, *self.keys)
        prefix_aggs = (
            self.sliced.where(_group_hash(self.keys).isin(*self.cut_groups))
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(slice_agg(value).alias(name) for name, value in values.items()))
            .select(
                slice_id.alias("_slice_id"),
                *(
                    window_agg(F.col(name))
                    .over(cross_slice_window)
                    .alias(prefix_cols[name])
                    for name in values
                ),
            )
        )
        # Safe to broadcast: at most two summary rows per boundary (the slice it starts and its group's first slice).
        sliced = (
            self.sliced.withColumns(local_aggs)
            .join(broadcast(prefix_aggs), slice_id == F.col("_slice_id"), "left")
            .withColumns(
                {
                    name: combine(F.col(name), F.col(prefix_cols[name]))
                    for name in values
                }
            )
            .drop("_slice_id", *prefix_cols.values())
        )
        return replace(self, sliced=sliced)


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at `after` + 1, and return the rows and the last number assigned.

    The `order` columns must be unique. The numbering matches a global `row_number`, so it is deterministic.
    """
    ordered = OrderedGroups.of(rows, [], order).sum_before(**{output_col: lit(1)})
    return (
        ordered.rows.withColumn(output_col, F.col(output_col) + (after + 1)),
        after + ordered.input_rows,
    )


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by a non-null numeric column, descending. Ties share a rank."""
    value_counts = rows.groupBy(*keys, value).agg(
        F.count("*").alias("_tied"), (-F.col(value)).alias("_negated")
    )
    cumulative = OrderedGroups.of(value_counts, keys, ["_negated"]).sum_before(
        _higher=F.col("_tied")
    )
    ranks = cumulative.rows.select(
        *keys, value, (F.col("_higher") + 1).alias(output_col)
    )
    return join_null_safe(rows, ranks, [*keys, value])


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash group keys of any type, including nulls or an empty key list. Used only to flag the groups to split."""
    return xxhash64(lit(0), *keys)


def _sample_slice_boundaries(positions: DataFrame, count: int) -> list[Row]:
    """Return evenly spaced boundaries for the large groups, ascending, as rows of `group` and JSON `position`."""
    rows_per_slice = int(
        positions.sparkSession.conf.get(
            ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)
        )
    )
    if count <= rows_per_slice:
        return []
    return (
        positions.withColumn("draw", deterministic_uniform(0, "cut", "position"))
        .where(
            F.col("draw") < SAMPLES_PER_SLICE / max(rows_per_slice, count / MAX_CUTS)
        )
        .orderBy("draw")
        .limit(MAX_CUTS * SAMPLES_PER_SLICE)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("group").orderBy("position"))
        )
        .where(F.col("rank") % SAMPLES_PER_SLICE == 0)
        .orderBy("position")
        .select("group", to_json("position", _JSON_OPTIONS).alias("position"))
        .collect()
    )


def _assign_slice_ids(
    rows: DataFrame, is_split: Column, position: Column, bounds: Sequence[str]
) -> DataFrame:
    """Add a slice id: the number of boundaries at or before the row's position, or null if its group is not split.

    This is a binary search with one projection per step, which keeps it in generated code. Each
    step appends one bit to the id and embeds only the boundaries that it may compare against.
    """
    rows = rows.withColumns({"_position": position, _SLICE_COLUMN: when(is_split, 0)})
    array_type = ArrayType(rows.schema["_position"].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(bounds[2**bit - 1 :: 2 * 2**bit])}]"),
            array_type,
            _JSON_OPTIONS,
        )
        next_bit = when(
            get(midpoints, _SLICE_COLUMN) <= F.col("_position"), 1
        ).otherwise(0)
        rows = rows.withColumn(_SLICE_COLUMN, 2 * F.col(_SLICE_COLUMN) + next_bit)
    return rows.drop("_position")
