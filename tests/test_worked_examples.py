"""Test additional reports on the clinic dataset against results calculated by hand from their specifications."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import hospitals
from tests.support import assert_same_rows, collect_sorted_rows, write_export
from wardstar.jobs import JOBS
from wardstar.sources import hospital

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))

# Appended to the clinic dataset, where encounter 1 has claims for 80 and 40 and encounter 3 has a pending claim.
EXTRA_ROWS = {
    hospital.BILLING: [
        (4, 3, "10.00", "30.01", "2024-04-10", "Paid"),
        # This claim's encounter is not loaded into the warehouse.
        (5, 9, "20.00", "20.00", "2024-01-14", "Paid"),
    ],
    hospital.BILLING_FEED: [
        (1, 2, 1, "50.00", "45.00", "2024-03-02", "Paid", "2024-05-01 00:00")
    ],
    hospital.PROVIDER_CHANGES: [(1, 1, "A", "One", "MD", 2, None, "2024-01-20 10:00")],
    hospital.ENCOUNTER_PROCEDURES: [(4, 5, 1, "2024-01-09"), (5, 5, 2, "2024-01-13")],
}

EXPECTED = {
    "claim_lag_triangle": [
        (JANUARY, 0, 3, 100, 100, 100 / 175.01),
        (JANUARY, 2, 1, 45, 145, 145 / 175.01),
        (JANUARY, 3, 1, Decimal("30.01"), Decimal("175.01"), 1.0),
    ],
    "monthly_revenue_trend": [
        ("Cardiology", JANUARY, 80, None, None, 80, None),
        ("Cardiology", FEBRUARY, 40, 80, None, 120, -50.0),
        ("Cardiology", MARCH, 0, 40, None, 120, -100.0),
        ("Cardiology", APRIL, 0, 0, None, 120, None),
        ("Oncology", JANUARY, 20, None, None, 20, None),
        ("Oncology", FEBRUARY, 0, 20, None, 20, -100.0),
        ("Oncology", MARCH, 0, 0, None, 20, None),
        ("Oncology", APRIL, Decimal("30.01"), 0, None, Decimal("50.01"), None),
    ],
    "claim_status_summary": [
        ("Cardiology", "Paid", 2, 150, 125, 100),
        ("Oncology", "Paid", 2, 30, Decimal("50.01"), Decimal("66.67")),
        ("Oncology", "Pending", 1, 70, 0, Decimal("33.33")),
    ],
    "revenue_by_diagnosis": [
        ("E11", 1, Decimal("15.01")),
        ("I10", 2, 135),
        (None, 6, 0),
    ],
    "revenue_calendar_rollup": [
        ("month", JANUARY, "Cardiology", 5, 3, 2, 120),
        ("month", JANUARY, "Oncology", 1, 1, 2, Decimal("30.01")),
        ("month", JANUARY, None, 6, 4, 4, Decimal("150.01")),
        ("month", FEBRUARY, "Cardiology", 1, 1, 0, 0),
        ("month", FEBRUARY, "Oncology", 1, 1, 0, 0),
        ("month", FEBRUARY, None, 2, 2, 0, 0),
        *(
            (*period, *metrics)
            for period in [("quarter", JANUARY), ("year", JANUARY), ("all", None)]
            for metrics in [
                ("Cardiology", 6, 3, 2, 120),
                ("Oncology", 2, 1, 2, Decimal("30.01")),
                (None, 8, 4, 4, Decimal("150.01")),
            ]
        ),
    ],
    "reconcile_monthly_revenue": [
        (JANUARY, "Cardiology", 80, 0, 0, 40, 120),
        (FEBRUARY, "Cardiology", 40, 0, 40, 0, 0),
        (JANUARY, "Oncology", 20, 20, 0, Decimal("30.01"), Decimal("30.01")),
        (APRIL, "Oncology", Decimal("30.01"), 0, Decimal("30.01"), 0, 0),
    ],
    "length_of_stay_summary": [
        ("Cardiology", 2024, 3, 1, 7 / 3, 2, 4, 4),
        ("Oncology", 2024, 1, 0, 4.0, 4, 4, 4),
    ],
    # The two pediatric stays have an expected rate of 0.5. The other two are each the only stay in their age group.
    "readmission_observed_expected": [
        ("Cardiology", 3, 2, 1.5, 2 / 1.5),
        ("Oncology", 1, 0, 0.5, 0.0),
    ],
    "readmission_rate_by_diagnosis": [
        ("E11", 1, 0, 0),
        ("I10", 1, 1, 100),
        (None, 2, 1, 50),
    ],
    "provider_scorecard": [
        (1, 1, 6, 3, 3, 2, 120, 1),
        (2, 2, 3, 2, 1, 0, Decimal("50.01"), 1),
        (3, None, 1, 1, 0, 0, 0, 1),
    ],
    "patient_summary": [
        (1, 2, 1, datetime(2024, 1, 1, 10), datetime(2024, 1, 5, 18), "ER", 4, 1, 120),
        (
            2,
            2,
            1,
            datetime(2024, 1, 1, 10),
            datetime(2024, 2, 4, 18),
            "Outpatient",
            4,
            2,
            Decimal("30.01"),
        ),
        (
            3,
            2,
            1,
            datetime(2024, 1, 10, 10),
            datetime(2024, 2, 11, 10),
            "Outpatient",
            2,
            0,
            0,
        ),
        (
            4,
            2,
            1,
            datetime(2024, 1, 20, 10),
            datetime(2024, 1, 25, 10),
            "Inpatient",
            1,
            0,
            0,
        ),
        (
            5,
            1,
            1,
            datetime(2024, 1, 15, 10),
            datetime(2024, 1, 15, 10),
            "Outpatient",
            0,
            0,
            20,
        ),
        (6, 1, 1, datetime(2024, 1, 15, 10), datetime(2024, 1, 15, 10), "ER", 0, 0, 0),
    ],
    # Boundary case: the provider change takes effect exactly when encounter 7 starts.
    "encounter_provider_as_of": [
        *((encounter_id, 1, "roster", 1, 1, False) for encounter_id in (1, 2, 5)),
        *((encounter_id, 1, "change", 2, None, True) for encounter_id in (6, 7, 8)),
        *((encounter_id, 2, "roster", 2, 1, False) for encounter_id in (3, 4, 9)),
        (10, 3, "roster", None, 1, False),
    ],
    "check_dates_and_amounts": [
        ("allowed_above_claim", 4, 3),
        ("claim_before_encounter", 5, 9),
        ("discharge_before_start", 6, 6),
        ("procedure_after_discharge", 5, 5),
        ("procedure_before_encounter", 4, 5),
    ],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(
        write_export(
            tmp_path_factory.mktemp("examples"), hospitals.make_clinic_tables()
        ),
        EXTRA_ROWS,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, export, name):
    assert_same_rows(JOBS[name](spark, export).collect(), EXPECTED[name])


def test_department_daily_census(spark, export):
    # Two four-night stays, one two-night stay, one open stay from the 20th, and one single-night stay on the 25th.
    occupied_beds = [2] * 4 + [0] * 5 + [1] * 2 + [0] * 8 + [1] * 5 + [2] + [1] * 17
    admissions = {0: 2, 9: 1, 19: 1, 24: 1}
    expected = [
        (
            1,
            date.fromordinal(JANUARY.toordinal() + day),
            admissions.get(day, 0),
            occupied,
            day >= 19,
            10.0 * occupied,
        )
        for day, occupied in enumerate(occupied_beds)
    ]
    assert_same_rows(JOBS["department_daily_census"](spark, export).collect(), expected)


def test_diagnosis_pair_lift(spark, tmp_path):
    # Of ten encounters, five have A and B and three have only A. Four also have C, which is below the minimum support.
    baskets = [[1, 2, 3]] + [[1, 3, 4]] * 4 + [[2, 2]] * 3 + [[5]] * 2
    links = [
        (encounter_id, code_id)
        for encounter_id, basket in enumerate(baskets)
        for code_id in basket
    ]
    tables = {
        hospital.DIAGNOSIS_CODES: [
            (code_id, code, None) for code_id, code in enumerate("AABCD", 1)
        ],
        hospital.ENCOUNTER_DIAGNOSES: [
            (link_id, *link, None) for link_id, link in enumerate(links)
        ],
    }
    assert collect_sorted_rows(
        JOBS["diagnosis_pair_lift"](spark, write_export(tmp_path, tables))
    ) == [("A", "B", 5, 8, 5, 1.25)]
