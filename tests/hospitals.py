"""Test data for two small hospitals. All people, medical record numbers and claims are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from wardstar.sources import hospital


def make_clinic_tables():
    """Return source tables with ten encounters, no constraint violations and results that can be checked by hand."""
    birth_dates = [
        "2008-02-29",
        "2008-02-28",
        "1991-02-28",
        "1976-02-28",
        "1961-02-28",
        None,
    ]
    return {
        hospital.SPECIALTIES: [(1, "Cardiology", "CARD"), (2, "Oncology", "ONC")],
        hospital.DEPARTMENTS: [(1, "Main", 1, 10)],
        hospital.DIAGNOSIS_CODES: [
            (1, "I10", None),
            (2, "I10", None),
            (3, "E11", None),
        ],
        hospital.PROCEDURE_CODES: [(1, "99213", None), (2, "93000", None)],
        hospital.PATIENTS: [
            (i, "Pat", f"Ient{i}", dob, "F", f"MRN{i}")
            for i, dob in enumerate(birth_dates, 1)
        ],
        hospital.PROVIDERS: [
            (1, "A", "One", "MD", 1, 1),
            (2, "B", "Two", "DO", 2, 1),
            (3, "C", "Six", "NP", None, 1),
        ],
        hospital.ENCOUNTERS: [
            (1, 1, 1, "Inpatient", "2024-01-01 10:00", "2024-01-05 10:00", 1),
            # Return visit on the discharge date; only detected when comparing timestamps.
            (2, 1, 1, "ER", "2024-01-05 18:00", "2024-01-05 20:00", 1),
            (3, 2, 2, "Inpatient", "2024-01-01 10:00", "2024-01-05 10:00", 1),
            # Return visit late on day 30; only within the window when counting calendar days.
            (4, 2, 2, "Outpatient", "2024-02-04 18:00", "2024-02-04 19:00", 1),
            (5, 3, 1, "Inpatient", "2024-01-10 10:00", "2024-01-12 10:00", 1),
            # Return visit after exactly 30 days, with a discharge time earlier than its start time.
            (6, 3, 1, "Outpatient", "2024-02-11 10:00", "2024-02-10 10:00", 1),
            (7, 4, 1, "Inpatient", "2024-01-20 10:00", None, 1),
            (8, 4, 1, "Inpatient", "2024-01-25 10:00", "2024-01-26 10:00", 1),
            # These two are not loaded: 9 has no department, and the provider of 10 has no specialty.
            (9, 5, 2, "Outpatient", "2024-01-15 10:00", "2024-01-15 11:00", None),
            (10, 6, 3, "ER", "2024-01-15 10:00", "2024-01-15 12:00", 1),
        ],
        hospital.ENCOUNTER_DIAGNOSES: [
            (1, 1, 1, 1),
            (2, 1, 2, 2),
            (3, 3, 1, 2),
            (4, 3, 3, 1),
        ],
        hospital.ENCOUNTER_PROCEDURES: [
            (1, 1, 1, "2024-01-02"),
            (2, 1, 2, None),
            (3, 3, 1, "2024-01-02"),
        ],
        hospital.BILLING: [
            (1, 1, "100.00", "80.00", "2024-01-20", "Paid"),
            (2, 1, "50.00", "40.00", "2024-02-02", "Denied"),
            (3, 3, "70.00", None, "2024-01-21", "Pending"),
        ],
        hospital.BILLING_FEED: [],
        hospital.PROVIDER_CHANGES: [],
    }


def make_messy_hospital_tables(seed=7):
    """Generate random low-cardinality tables with many ties, nulls, orphaned keys, duplicates and hot keys."""
    choice = random.Random(seed).choice

    def random_fk(max_id):
        """Return a foreign key that is usually valid, 1 about a third of the time, and sometimes null or orphaned."""
        return choice(
            [1] * 10
            + [choice(range(1, max_id + 1))] * 18
            + [None, max_id + choice([1, 2])]
        )

    def random_timestamp():
        """Return a timestamp on a 15-day grid or 1 microsecond after it. The grid includes a New York DST gap."""
        return datetime(2025, 3, 9, 2, 30) + timedelta(
            days=15 * choice(range(-4, 21)), microseconds=choice([0, 0, 0, 1])
        )

    def random_date():
        return choice(
            [random_timestamp().date()] * 8
            + [date(2025, 12, choice([1, 29, 30, 31])), date(2024, 2, 29), None]
        )

    def random_amount():
        return choice(
            [
                Decimal(cents) / 100
                for cents in (0, 1, 1000, 1000, -333, 12345, 99999999)
            ]
            + [None]
        )

    def random_name():
        return choice(["Ann", "ann ", " ANN", "Émile", "émile", "Bo", "", None])

    def random_claim():
        status = choice(
            ["Paid", "Paid", "Denied", "Adjusted", "Pending", "paid", "", None]
        )
        return random_fk(400), random_amount(), random_amount(), random_date(), status

    def random_provider():
        return (
            choice(["Al", None]),
            "Example",
            choice(["MD", "md"]),
            random_fk(6),
            choice([1, 2, None]),
        )

    def random_encounter():
        start = choice(
            [random_timestamp()] * 17
            + [datetime(2025, 12, choice([1, 29, 30, 31]))] * 2
            + [None]
        )
        end = choice(
            [
                (start or random_timestamp())
                + timedelta(days=choice([0, 1, 15, 15, 45, -15]))
            ]
            * 9
            + [None]
        )
        encounter_type = choice(
            ["Inpatient"] * 8
            + ["Outpatient"] * 4
            + ["ER", "ER", "inpatient", "Unknown", "", None]
        )
        return random_fk(60), random_fk(40), encounter_type, start, end, random_fk(5)

    def random_patient(patient_id):
        dob = choice(
            [
                date(2008, 2, 29),
                date(2008, 2, 28),
                date(1961, 3, 1),
                date(1900, 1, 1),
                date(2061, 1, 1),
                None,
            ]
        )
        mrn = choice(
            [f"M{patient_id}"] * 6
            + [f"M{patient_id + 1}", f" m{patient_id - 1}", "M" * 21, "", None]
        )
        return (
            random_name(),
            choice(["Lee", "LEE", "😀" * 100]),
            dob,
            choice(["F", "M", "f", None]),
            mrn,
        )

    def with_duplicates(rows):
        return rows + [choice(rows) for _ in range(len(rows) // 5)]

    specialties = ["Heart", "Heart", "heart", "Ünder", "Zone", None]
    codes = ["A1", "A1", "a1", "A1 ", "B2", "C3", "😀", "Ａ", None]
    return {
        hospital.SPECIALTIES: [
            (i, name, None) for i, name in enumerate(specialties, 1)
        ],
        hospital.DEPARTMENTS: [
            (1, "A", -1, 3),
            (2, "A", 2, 0),
            (3, "B", None, None),
            (4, "", 1, 7),
            (5, None, 1, 5),
        ],
        hospital.DIAGNOSIS_CODES: [
            (i, code, 'a "quote",\nand a line') for i, code in enumerate(codes, 1)
        ],
        hospital.PROCEDURE_CODES: [
            (i, code, "back\\slash") for i, code in enumerate(codes, 1)
        ],
        hospital.PATIENTS: [(i, *random_patient(i)) for i in range(1, 61)],
        hospital.PROVIDERS: [(1, "On", "Duty", None, 1, 1)]
        + [(i, *random_provider()) for i in range(2, 41)],
        hospital.ENCOUNTERS: [
            (1, 1, 1, "Inpatient", random_timestamp(), random_timestamp(), 1),
            *((i, *random_encounter()) for i in range(2, 401)),
        ],
        hospital.ENCOUNTER_DIAGNOSES: [
            (2**40 - i, random_fk(400), random_fk(9), choice([1, 2, None]))
            for i in range(1500)
        ],
        hospital.ENCOUNTER_PROCEDURES: [
            (i - 50, random_fk(400), random_fk(9), random_date()) for i in range(900)
        ],
        hospital.BILLING: [(i, *random_claim()) for i in range(1, 601)],
        hospital.BILLING_FEED: with_duplicates(
            [
                (i, random_fk(700) or 1, *random_claim(), random_timestamp())
                for i in range(200)
            ]
            + [(200, 2, *random_claim()[:-1], "Paid" + " " * 47, random_timestamp())]
        ),
        hospital.PROVIDER_CHANGES: with_duplicates(
            [
                (i, random_fk(41) or 1, *random_provider(), random_timestamp())
                for i in range(250)
            ]
        ),
    }
