"""Tests that approximate aggregations stay within their documented error bounds."""

import random

import pytest

from tests.support import collect_sorted_rows, sql_rows, write_export
from wardstar.analytics import code_patterns, sketches
from wardstar.warehouse.schema import BRIDGES


@pytest.fixture(params=["larger_export", "messy_export"])
def export(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_close(estimated_rows, exact_rows):
    """Assert that the distinct count in the last column is within tolerance and all other columns match exactly."""
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert (
        len(estimated_rows) == len(exact_counts)
        and estimated_counts.keys() == exact_counts.keys()
    )
    assert all(
        abs(estimated_counts[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def test_approx_unique_patients_within_error_bound(spark, export):
    exact_sql = """
        SELECT specialty_name, level, date_trunc(nullif(level, 'all'), encounter_date)::DATE,
               count(*), count(DISTINCT patient_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS level FROM $attributed_encounters)
        WHERE encounter_date IS NOT NULL
        GROUP BY ALL
    """
    assert_distinct_counts_close(
        collect_sorted_rows(sketches.approx_unique_patients(spark, export)),
        sql_rows(export, exact_sql),
    )


def test_approx_active_patients_within_error_bound(spark, export):
    exact_sql = """
        SELECT department_id, day, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, encounter_date::DATE + unnest(range(30))::INT AS day, max(encounter_date) OVER () AS latest
              FROM encounters
              WHERE patient_id IS NOT NULL AND department_id IS NOT NULL)
        WHERE day <= latest
        GROUP BY ALL
    """
    assert_distinct_counts_close(
        collect_sorted_rows(sketches.approx_active_patients(spark, export)),
        sql_rows(export, exact_sql),
    )


def test_approx_claim_quantiles_within_error_bound(spark, export):
    exact_sql = """
        SELECT specialty_name, encounter_type, list(claim_amount ORDER BY claim_amount)
        FROM billing JOIN $attributed_encounters USING (encounter_id)
        WHERE claim_amount IS NOT NULL
        GROUP BY ALL
    """
    amounts_by_group = {row[:2]: row[2] for row in sql_rows(export, exact_sql)}
    estimates = collect_sorted_rows(sketches.approx_claim_quantiles(spark, export))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        n = len(amounts)
        assert row[2:5] == (n, amounts[0], amounts[-1]) and list(row[5:]) == sorted(
            row[5:]
        )
        for estimate, q in zip(row[5:], (0.5, 0.9, 0.99)):
            assert estimate in [
                amount
                for rank, amount in enumerate(amounts, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]


@pytest.mark.parametrize("counters", [8_192, 256])
def test_approx_frequent_pairs_within_error_bound_at_any_sketch_size(
    spark, export, monkeypatch, counters
):
    monkeypatch.setattr(code_patterns, "COUNTERS", counters)
    assert_frequent_pairs_within_error_bound(spark, export)


def test_approx_frequent_pairs_within_error_bound_with_hundreds_of_pairs_per_encounter(
    spark, tmp_path
):
    rng, codes = random.Random(3), range(1, 1201)
    tables = {}
    for bridge in BRIDGES:
        sampled_codes = rng.choices(codes, [code**-0.5 for code in codes], k=3000 * 16)
        tables[bridge.dimension.source] = [(code, f"C{code}", None) for code in codes]
        tables[bridge.links] = [
            (link_id, link_id % 3000, code, None)
            for link_id, code in enumerate(sampled_codes)
        ]
    assert_frequent_pairs_within_error_bound(spark, write_export(tmp_path, tables))


def assert_frequent_pairs_within_error_bound(spark, export):
    exact_sql = """
        SELECT icd10_code, cpt_code, count(DISTINCT encounter_id)
        FROM (encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id))
        JOIN (encounter_procedures JOIN procedure_codes USING (procedure_id)) USING (encounter_id)
        WHERE icd10_code IS NOT NULL AND cpt_code IS NOT NULL
        GROUP BY GROUPING SETS ((icd10_code, cpt_code), ())
    """
    exact_counts = {row[:2]: row[2] for row in sql_rows(export, exact_sql)}
    n = exact_counts.pop((None, None))
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            code_patterns.approx_frequent_pairs(spark, export)
        )
    }
    assert {
        pair for pair, count in exact_counts.items() if count * 500 >= n
    } <= estimates.keys()
    for pair, (estimate, total) in estimates.items():
        assert (
            total == n
            and exact_counts[pair] >= n / 1000
            and abs(estimate - exact_counts[pair]) <= n / 1000
        )
