"""Tests for column expressions where a naive Spark implementation would return a different result."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_rows
from wardstar.functions import clinical, dates, numbers, rows


def values(spark, schema, inputs, expression):
    return [
        value for (value,) in collect_rows(create_df(spark, schema, inputs), expression)
    ]


def test_percent_avoids_floating_point_rounding_errors(spark):
    cases = [
        (23, 160),
        (10**14, 3 * 10**14),
        *((part, total) for total in range(1, 81) for part in range(total + 1)),
    ]
    expected = [
        (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for part, total in cases
    ]
    actual = values(
        spark,
        "a bigint, b bigint",
        [*cases, (0, 0)],
        numbers.percent(col("a"), col("b")),
    )
    assert actual == [*expected, None]
    assert actual[0] == Decimal("14.38")


def test_money_overflow_raises_even_without_ansi_mode(strained):
    checked_cast = numbers.cast_money_checked("a")
    assert values(
        strained, "a decimal(22,2)", [("-9999999999.99",), (None,)], checked_cast
    ) == [-numbers.MAX_MONEY, None]
    with pytest.raises(Exception, match="a does not fit"):
        values(strained, "a decimal(22,2)", [("10000000000.00",)], checked_cast)


def test_age_counts_completed_years(spark):
    cases = {
        ("2000-02-29", "2018-02-28"): (17, "0-17"),
        ("2000-02-29", "2018-03-01"): (18, "18-34"),
        ("1961-03-01", "2026-02-28"): (64, "50-64"),
        ("1961-02-28", "2026-02-28"): (65, "65+"),
        ("2061-01-01", "2026-02-28"): (0, "0-17"),
        (None, "2026-02-28"): (None, "Unknown"),
    }
    age = clinical.age_years("born", "day")
    assert collect_rows(
        create_df(spark, "born date, day date", cases), age, clinical.age_group(age)
    ) == list(cases.values())


def test_length_of_stay_counts_midnights_and_is_null_without_discharge(spark):
    discharge_times = ["2024-01-01 23:59", "2024-01-02 00:00", "2023-12-25 00:00", None]
    stays = [("2024-01-01 23:00", discharge_time) for discharge_time in discharge_times]
    schema = "encounter_date timestamp_ntz, discharge_date timestamp_ntz"
    assert values(spark, schema, stays, clinical.length_of_stay_days()) == [
        0,
        1,
        0,
        None,
    ]


def test_weeks_start_on_monday(spark):
    days_df = create_df(spark, "day date", [("2023-01-01",), ("2023-01-02",)])
    expected = [(7, date(2022, 12, 26)), (1, date(2023, 1, 2))]
    assert (
        collect_rows(days_df, dates.iso_weekday("day"), dates.week_start("day"))
        == expected
    )


def test_date_keys_round_trip_and_unknown_key_maps_to_null(spark):
    keys_df = create_df(spark, "key int", [(20240229,), (-1,), (None,)])
    day = dates.date_from_key("key")
    assert collect_rows(
        keys_df, day, dates.month_from_key("key"), dates.date_key(day)
    ) == [
        (date(2024, 2, 29), date(2024, 2, 1), 20240229),
        (None, None, None),
        (None, None, None),
    ]


def test_add_days_ignores_daylight_saving(strained):
    actual = values(
        strained,
        "at timestamp_ntz",
        [("2025-02-07 02:30",)],
        dates.add_days(col("at"), 30),
    )
    assert actual == [datetime(2025, 3, 9, 2, 30)]


def test_null_condition_does_not_match(spark):
    conditions = {"positive": col("n") > 0, "large": col("n") > 9}
    inputs = [(10,), (0,), (None,)]
    assert values(spark, "n int", inputs, rows.first_match(conditions, "other")) == [
        "positive",
        "other",
        "other",
    ]
    assert values(spark, "n int", inputs, rows.explode_matches(conditions)) == [
        "positive",
        "large",
    ]
