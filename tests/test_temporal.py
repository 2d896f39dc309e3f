"""Tests for temporal operators against brute-force results, using timestamps at and adjacent to every boundary."""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import create_df, collect_sorted_rows, sort_rows
from wardstar.operators import temporal
from wardstar.operators.temporal import TimedFrame

SCHEMA = "id bigint, key int, time timestamp_ntz"
INTERVAL_SCHEMA = f"{SCHEMA}, end timestamp_ntz"
HORIZON = timedelta(days=3)


def near_midnight(day, microseconds):
    """Return a timestamp offset from the Unix epoch, where time bucket indices change sign."""
    return datetime(1970, 1, 1) + timedelta(days=day, microseconds=microseconds)


def random_points(seed, count):
    choice = random.Random(seed).choice

    def random_timestamp():
        return choice(
            [near_midnight(choice(range(-15, 15)), choice([-1, 0, 1]))] * 19 + [None]
        )

    return [
        (i, choice([0] * 6 + [choice(range(1, 25))] * 12 + [None]), random_timestamp())
        for i in range(count)
    ]


PROBES = random_points(1, 300)
EVENTS = random_points(2, 300)


def matching_events(probe, events=EVENTS):
    """Return sorted (time, id) pairs for events with the probe's join key. Null keys and timestamps never match."""
    if None in probe:
        return []
    return sorted(
        (time, i) for i, key, time in events if key == probe[1] and time is not None
    )


def create_timed(session, rows):
    return TimedFrame(create_df(session, SCHEMA, rows), "time", "id")


def assert_exists_within(session, probes, events, days):
    flagged_df = temporal.exists_within(
        create_timed(session, probes),
        create_timed(session, events),
        "key",
        days,
        "found",
    )
    assert collect_sorted_rows(flagged_df, "id", "found") == [
        (
            p[0],
            any(
                p[2] < time <= p[2] + timedelta(days)
                for time, _ in matching_events(p, events)
            ),
        )
        for p in probes
    ]


def test_flag_event_within(strained):
    assert_exists_within(strained, PROBES, EVENTS, HORIZON.days)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    days=st.integers(1, 9),
    points=st.lists(
        st.tuples(st.integers(0, 3), st.integers(-20, 20), st.integers(-1, 1)),
        min_size=15,
        max_size=40,
    ),
)
def test_flag_event_within_any_horizon(spark, days, points):
    rows = [
        (i, key, near_midnight(day, offset))
        for i, (key, day, offset) in enumerate(points)
    ]
    assert_exists_within(spark, rows, rows, days)


def test_join_next_event(strained):
    joined_df = temporal.join_next_event(
        create_timed(strained, PROBES),
        create_timed(strained, EVENTS),
        "key",
        HORIZON.days,
        "event",
    )
    expected = [
        (
            p[0],
            next(
                (i for time, i in matching_events(p) if p[2] < time <= p[2] + HORIZON),
                None,
            ),
        )
        for p in PROBES
    ]
    assert collect_sorted_rows(joined_df, "id", "event.id") == expected


def test_join_latest_event(strained):
    joined_df = temporal.join_latest_event(
        create_timed(strained, PROBES), create_timed(strained, EVENTS), "key", "event"
    )
    expected = [
        (
            p[0],
            next((i for time, i in reversed(matching_events(p)) if time <= p[2]), None),
        )
        for p in PROBES
    ]
    assert collect_sorted_rows(joined_df, "id", "event.id") == expected


def test_count_prior_events(strained):
    counts_df = temporal.count_prior_events(
        create_timed(strained, PROBES), create_timed(strained, EVENTS), "key", "events"
    )
    assert collect_sorted_rows(counts_df, "id", "events") == [
        (p[0], sum(time <= p[2] for time, _ in matching_events(p))) for p in PROBES
    ]


@pytest.fixture(scope="module")
def intervals():
    return [
        (*point, point[2] + timedelta([1, 1, 2, 9][point[0] % 4]))
        for point in PROBES
        if None not in point
    ]


def test_count_overlaps(strained, intervals):
    counts_df = temporal.count_overlaps(
        TimedFrame(create_df(strained, INTERVAL_SCHEMA, intervals), "time", "id"),
        "end",
        "key",
        "n",
    )
    assert collect_sorted_rows(counts_df) == [
        (
            *a,
            sum(
                a is not b and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
                for b in intervals
            ),
        )
        for a in intervals
    ]


def test_sessionize(strained, intervals):
    expected = {}
    for _, key, start, end in sorted(intervals, key=lambda interval: interval[2]):
        sessions = expected.setdefault(key, [])
        if not sessions or start > sessions[-1][3] + HORIZON:
            sessions.append([key, len(sessions) + 1, start, end, 0])
        sessions[-1][3:] = max(sessions[-1][3], end), sessions[-1][4] + 1

    intervals_df = create_df(strained, INTERVAL_SCHEMA, intervals)
    actual = temporal.sessionize(
        intervals_df, ["key"], "time", "end", HORIZON.days, {"size": lit(1)}
    )
    assert collect_sorted_rows(actual) == sort_rows(
        session for sessions in expected.values() for session in sessions
    )
