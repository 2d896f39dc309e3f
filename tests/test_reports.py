"""Tests for the standard reports against hand-computed results for a small clinic dataset, including row order."""

import re
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests import hospitals
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_sorted_rows,
)
from wardstar.plans.report_suite import report_suite_run, report_timing_comparison
from wardstar.quality import checks, reconcile
from wardstar.reports import code_pairs, joins, readmissions, revenue, stays, volume
from wardstar.sources.hospital import BILLING, SOURCE_TABLES
from wardstar.sources.readers import Export, DataFrameSource
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import LoadOptions

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_monthly_encounters(spark, clinic_export, clinic_warehouse):
    source_only_row = (JANUARY, "Oncology", "Outpatient", 1, 1)
    expected = [
        (JANUARY, "Cardiology", "ER", 1, 1),
        (JANUARY, "Cardiology", "Inpatient", 4, 3),
        (JANUARY, "Oncology", "Inpatient", 1, 1),
        source_only_row,
        (FEBRUARY, "Cardiology", "Outpatient", 1, 1),
        (FEBRUARY, "Oncology", "Outpatient", 1, 1),
    ]
    assert (
        collect_rows(volume.monthly_encounters_source(spark, clinic_export)) == expected
    )
    assert collect_rows(
        volume.monthly_encounters_star(spark, clinic_warehouse.location)
    ) == [(2024, row[0].month, *row) for row in expected if row != source_only_row]


def test_top_pairs(spark, clinic_export, clinic_warehouse):
    expected = [("I10", "99213", 3, 2), ("I10", "93000", 2, 1), ("E11", "99213", 1, 1)]
    assert collect_rows(code_pairs.top_pairs_source(spark, clinic_export)) == expected
    assert (
        collect_rows(code_pairs.top_pairs_star(spark, clinic_warehouse, top=2))
        == expected[:2]
    )


def test_readmission_rate(spark, clinic_export, clinic_warehouse):
    expected_by_timestamp = [
        ("Cardiology", 3, 2, Decimal("66.67")),
        ("Oncology", 1, 0, 0),
    ]
    expected_by_date = [("Oncology", 1, 1, 100), ("Cardiology", 3, 1, Decimal("33.33"))]
    assert (
        collect_rows(readmissions.readmission_rate_source(spark, clinic_export))
        == expected_by_timestamp
    )
    assert (
        collect_rows(readmissions.readmission_rate_star(spark, clinic_warehouse))
        == expected_by_date
    )
    mismatches_df = reconcile.reconcile_readmissions(
        spark, clinic_export, clinic_warehouse
    )
    assert collect_sorted_rows(mismatches_df) == [
        (1, "Cardiology", True, False),
        (3, "Oncology", False, True),
    ]


def test_monthly_revenue(spark, clinic_export, clinic_warehouse):
    by_claim_month = [
        (JANUARY, "Oncology", None, 1),
        (JANUARY, "Cardiology", 80, 1),
        (FEBRUARY, "Cardiology", 40, 1),
    ]
    assert (
        collect_rows(revenue.monthly_revenue_source(spark, clinic_export))
        == by_claim_month
    )
    by_encounter_month = collect_rows(
        revenue.monthly_revenue_star(spark, clinic_warehouse)
    )
    assert by_encounter_month[:2] == [
        (JANUARY, "Cardiology", 120, 2),
        (JANUARY, "Oncology", 0, 1),
    ]
    assert sorted(by_encounter_month[2:]) == [
        (FEBRUARY, "Cardiology", 0, 0),
        (FEBRUARY, "Oncology", 0, 0),
    ]


@pytest.mark.parametrize(
    "job", [volume.monthly_encounters_source, code_pairs.top_pairs_source]
)
def test_sorts_nulls_last_and_strings_by_code_point(spark, messy_export, job):
    assert collect_rows(job(spark, messy_export)) == run_reference_sql(
        job, messy_export
    )


@pytest.mark.parametrize(
    "job",
    [
        volume.department_slice,
        volume.weekly_procedure_volume,
        volume.utilization_by_age_group,
        code_pairs.top_pairs_by_specialty,
        revenue.revenue_calendar_rollup,
        revenue.revenue_by_diagnosis,
        stays.length_of_stay_summary,
    ],
)
def test_star_reports_require_only_loaded_warehouse(
    spark, clinic_export, clinic_warehouse, job
):
    assert_same_rows(
        job(spark, clinic_warehouse.location).collect(),
        run_reference_sql(job, clinic_export),
    )


@pytest.fixture(scope="module")
def bare_warehouse(spark, messy_export):
    return stage_load(
        spark, messy_export, LoadOptions(measures=(), bridges=(), keep_unknown=True)
    ).publish()


def test_report_raises_when_required_measures_are_missing(spark, bare_warehouse):
    with pytest.raises(LookupError, match="without billing"):
        revenue.monthly_revenue_star(spark, bare_warehouse)


def test_unknown_patient_is_never_flagged_as_readmitted(bare_warehouse):
    flags = collect_sorted_rows(
        readmissions.flag_fact_readmissions(bare_warehouse).where("patient_key = -1"),
        "readmitted",
    )
    assert set(flags) == {(False,)}


def test_star_reports_prune_partitions_by_date_range(spark, clinic_warehouse):
    def get_scanned_months(df):
        return set(re.findall(r"encounter_month=(\d+)", " ".join(df.inputFiles())))

    volume_df = volume.monthly_encounters_star(
        spark, clinic_warehouse, first_day=date(2024, 2, 5)
    )
    assert collect_rows(volume_df) == [
        (2024, 2, FEBRUARY, "Cardiology", "Outpatient", 1, 1)
    ]
    revenue_df = revenue.monthly_revenue_star(
        spark, clinic_warehouse, last_day=date(2024, 1, 31)
    )
    assert collect_rows(revenue_df) == [
        (JANUARY, "Cardiology", 120, 2),
        (JANUARY, "Oncology", 0, 1),
    ]
    pairs_df = code_pairs.top_pairs_star(spark, clinic_warehouse, first_day=FEBRUARY)
    assert collect_rows(pairs_df) == []
    assert list(map(get_scanned_months, (volume_df, revenue_df, pairs_df))) == [
        {"202402"},
        {"202401"},
        set(),
    ]

    day = date(2024, 1, 10)
    rates_df = readmissions.readmission_rate_star(
        spark, clinic_warehouse, first_day=day, last_day=day
    )
    assert collect_rows(rates_df) == [("Cardiology", 1, 1, 100)]


@pytest.fixture
def skewed_claims(strained, clinic_export):
    """Return the clinic source with 30,000 claims, a third of which belong to the first encounter."""
    encounter_id_expr = "if(id % 3 = 0, 1, id + 100) AS encounter_id"
    claim_date_expr = "date'2024-01-31' + int(id % 2) AS claim_date"
    claims_df = strained.range(30_000).selectExpr(
        "id AS billing_id", encounter_id_expr, claim_date_expr, "1.5 AS allowed_amount"
    )
    return DataFrameSource(
        strained, {BILLING.name: claims_df}, fallback=Export(strained, clinic_export)
    )


def test_monthly_revenue_pre_aggregates_skewed_claims_before_join(
    strained, skewed_claims, monkeypatch
):
    join_spy = Mock(wraps=joins.claims_by_specialty)
    monkeypatch.setattr(joins, "claims_by_specialty", join_spy)
    expected = [(month, "Cardiology", 7500, 5000) for month in (JANUARY, FEBRUARY)]
    assert (
        collect_rows(revenue.monthly_revenue_source(strained, skewed_claims))
        == expected
    )
    assert join_spy.call_args.args[0].where("encounter_id = 1").count() == 2


@pytest.mark.parametrize(
    "report",
    [
        revenue.monthly_revenue_trend,
        revenue.claim_status_summary,
        revenue.claim_lag_triangle,
        reconcile.reconcile_monthly_revenue,
    ],
)
def test_other_claim_reports_pre_aggregate_before_join(
    strained, skewed_claims, monkeypatch, report
):
    dataframe_class = type(strained.range(0))
    left_inputs = []
    original_join = dataframe_class.join

    def recording_join(left, right, on=None, how=None):
        if on == "encounter_id":
            left_inputs.append(left)
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_class, "join", recording_join)
    report(strained, skewed_claims)
    assert 0 < max(df.where("encounter_id = 1").count() for df in left_inputs) <= 5


def test_timing_comparison(spark, clinic_export):
    timings = report_timing_comparison(spark, clinic_export).collect()
    assert [(row.source_rows, row.star_rows) for row in timings] == [
        (6, 5),
        (3, 3),
        (2, 2),
        (3, 4),
    ]
    assert all(
        row.speedup == pytest.approx(row.source_seconds / row.star_seconds)
        for row in timings
    )


def test_table_profile(strained, messy_export):
    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return f"{value:.2f}" if isinstance(value, Decimal) else str(value)

    expected = []
    for table in SOURCE_TABLES:
        for name, column in zip(
            table.columns, zip(*hospitals.make_messy_hospital_tables()[table])
        ):
            distinct_values = {value for value in column if value is not None}
            min_max = (
                (format_value(min(distinct_values)), format_value(max(distinct_values)))
                if distinct_values
                else (None, None)
            )
            expected.append(
                (
                    table.name,
                    name,
                    len(column),
                    column.count(None),
                    len(distinct_values),
                    *min_max,
                )
            )
    assert_same_rows(checks.table_profile(strained, messy_export).collect(), expected)
