"""Joins and groupings along time. None of them pairs up the rows of a key or gathers them in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wardstar.functions.dates import as_date, period_number, add_days
from wardstar.functions.rows import explode_structs, make_struct
from wardstar.operators.ordered import OrderedGroups
from wardstar.operators.relational import (
    all_not_null,
    aggregate_for_skew_join,
    union_all,
)


@dataclass(frozen=True)
class TimedFrame:
    """Rows with the column that holds their time, and a numeric id column that orders equal times."""

    rows: DataFrame
    time: str
    id: str


def date_span(rows: DataFrame, *columns: str) -> DataFrame:
    """One row with the `first_day` and `last_day` in the columns, both null if there is no date."""
    nothing = lit(None).cast("date")
    return rows.agg(
        least(nothing, *(as_date(F.min(name)) for name in columns)).alias("first_day"),
        greatest(nothing, *(as_date(F.max(name)) for name in columns)).alias(
            "last_day"
        ),
    )


def with_date_span(rows: DataFrame, span: DataFrame) -> DataFrame:
    """Add a one-row span's `first_day` and `last_day` to every row, as a scalar subquery."""
    return rows.withColumn("_span", span.select(struct("*")).scalar()).select(
        *rows.columns, "_span.*"
    )


def exists_within(
    probes: TimedFrame, events: TimedFrame, key: str, days: int, name: str
) -> DataFrame:
    """Flag each probe that has an event of its key strictly later and at most `days` days later.

    Time is cut into periods of `days` days, so a probe's range ends in the period after its own.
    It holds an event exactly if the last event of its own period comes after the probe, or the first
    of the next comes early enough. The events therefore shrink to two times per key and period.
    """
    periods = aggregate_for_skew_join(
        events.rows.where(all_not_null(key, events.time)).withColumn(
            "_period", period_number(events.time, days)
        ),
        [key, "_period"],
        array(F.min(events.time), F.max(events.time)),
    )
    time = col(probes.time)
    own_period = period_number(probes.time, days)
    # Both lookups read the same columns of the summary, which lets them share one computation of it.
    looked_up = (
        probes.rows.withColumns(
            {"_own_period": own_period, "_next_period": own_period + 1}
        )
        .join(periods.toDF(key, "_own_period", "_own"), [key, "_own_period"], "left")
        .join(periods.toDF(key, "_next_period", "_next"), [key, "_next_period"], "left")
    )
    found = (array_max("_own") > time) | (array_min("_next") <= add_days(time, days))
    return looked_up.select(
        *probes.rows.columns, coalesce(found, lit(False)).alias(name)
    )


def join_latest_event(
    probes: TimedFrame, events: TimedFrame, key: str, name: str
) -> DataFrame:
    """As-of join: add, as a struct, the last event of the key at or before each probe (ties: highest id)."""
    merged = _build_timeline(probes, events, key).last_before(**{name: col("_event")})
    return merged.rows.where("_is_probe").select("_probe.*", name)


def join_next_event(
    probes: TimedFrame, events: TimedFrame, key: str, days: int, name: str
) -> DataFrame:
    """Add, as a struct, the key's first event strictly after each probe and within `days` (ties: lowest id)."""
    merged = _build_timeline(probes, events, key).first_after(_next=col("_event"))
    in_time = col("_next")[events.time] <= add_days(col("_time"), days)
    return merged.rows.where("_is_probe").select(
        "_probe.*", when(in_time, col("_next")).alias(name)
    )


def count_prior_events(
    probes: TimedFrame, events: TimedFrame, key: str, name: str
) -> DataFrame:
    """Add the number of the key's events at or before each probe."""
    merged = _build_timeline(probes, events, key).sum_before(
        **{name: (~col("_is_probe")).cast("int")}
    )
    return merged.rows.where("_is_probe").select("_probe.*", name)


def _build_timeline(probes: TimedFrame, events: TimedFrame, key: str) -> OrderedGroups:
    """Both sides on one time line per key, with events ahead of probes at the same time."""

    def on_time_line(side: TimedFrame, rows: DataFrame, payload: str) -> DataFrame:
        return rows.select(
            key,
            col(side.time).alias("_time"),
            lit(payload == "_probe").alias("_is_probe"),
            col(side.id).alias("_id"),
            struct(*rows.columns).alias(payload),
        )

    placed_events = events.rows.where(all_not_null(key, events.time))
    line = union_all(
        [
            on_time_line(probes, probes.rows, "_probe"),
            on_time_line(events, placed_events, "_event"),
        ]
    )
    return OrderedGroups.of(line, [key], ["_time", "_is_probe", "_id"])


def count_overlaps(intervals: TimedFrame, end: str, key: str, name: str) -> DataFrame:
    """For each non-empty interval [time, end), the number of others of its key that it overlaps.

    That is those which start before it ends, less those which end by its start, less itself. Returns
    the id, key, start and end columns and the count.
    """
    bounds = [
        make_struct(_time=col(intervals.time), _opens=True),
        make_struct(_time=col(end), _opens=False),
    ]
    opens = col("_opens")
    points = intervals.rows.select(intervals.id, key, explode_structs(bounds))
    swept = OrderedGroups.of(
        points, [key], ["_time", "_opens", intervals.id]
    ).sum_before(_started=opens.cast("int"), _ended=(~opens).cast("int"))
    return swept.rows.groupBy(intervals.id).agg(
        F.min(key).alias(key),
        F.min("_time").alias(intervals.time),
        F.max("_time").alias(end),
        (F.sum(when(opens, -col("_ended")).otherwise(col("_started"))) - 1).alias(name),
    )


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_days: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's intervals into sessions that are more than `gap_days` days apart.

    Returns the keys, `session_no` from 1, `start`, `end` and the sums. Intervals that start within
    one period of `gap_days` days always share a session, so they are merged by an aggregate first,
    and the window sees at most one row per key and period.
    """
    span = [F.min(start).alias(start), F.max(end).alias(end)]
    periods = rows.groupBy(*keys, period_number(start, gap_days).alias("_period")).agg(
        *span, *(F.sum(value).alias(name) for name, value in sums.items())
    )
    in_order = Window.partitionBy(*keys).orderBy("_period")
    latest_end = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = coalesce(col(start) > add_days(latest_end, gap_days), lit(True))
    return (
        periods.withColumn("_opens", opens)
        .withColumn("session_no", count_if("_opens").over(in_order).cast("int"))
        .groupBy(*keys, "session_no")
        .agg(*span, *(F.sum(name).alias(name) for name in sums))
    )
