"""Evaluate the models on held-out data and check that they score every row of messy input."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import assert_same_rows, create_df, collect_sorted_rows, sql_rows
from wardstar.models.forecast import encounter_volume_forecast
from wardstar.models.outcomes import (
    claim_denial_model,
    length_of_stay_model,
    readmission_risk_model,
)
from wardstar.models.segments import fill_empty_segments, patient_segments
from wardstar.models.training import ConvergenceError
from wardstar.session import run_concurrently
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import Export, DataFrameSource

# Reference SQL for each model's output columns, excluding the last one (the prediction).
FIXED_COLUMNS = {
    readmission_risk_model: """
        SELECT encounter_id,
               if(discharge_date < '2025-07-01', 'train', if(discharge_date < '2025-12-01', 'test', 'recent')),
               readmitted
        FROM $flagged_stays
    """,
    length_of_stay_model: """
        SELECT encounter_id, if(discharge_date IS NULL, 'open', if(encounter_date < '2025-07-01', 'train', 'test')),
               if(discharge_date IS NULL, NULL, greatest(discharge_date::DATE - encounter_date::DATE, 0))
        FROM encounters
        WHERE encounter_type = 'Inpatient' AND encounter_date IS NOT NULL
    """,
    claim_denial_model: """
        SELECT billing_id,
               if(denied IS NULL OR claim_date IS NULL, 'other', if(claim_date < '2025-07-01', 'train', 'test')), denied
        FROM (SELECT *, if(claim_status IN ('Denied', 'Paid', 'Adjusted'), claim_status = 'Denied', NULL) AS denied
              FROM billing)
    """,
    encounter_volume_forecast: """
        SELECT department_id, day, count(*) FILTER (encounter_date::DATE = day)
        FROM (SELECT department_id, DATE '2025-12-04' + unnest(range(28))::INT AS day FROM departments)
        LEFT JOIN encounters USING (department_id)
        GROUP BY ALL
    """,
    patient_segments: """
        SELECT patient_id, count(*) FILTER (encounter_type = 'Outpatient'),
               count(*) FILTER (encounter_type = 'Inpatient'), count(*) FILTER (encounter_type = 'ER')
        FROM patients LEFT JOIN encounters USING (patient_id)
        GROUP BY ALL
    """,
}


def run_models(spark, source, models=tuple(FIXED_COLUMNS)):
    tasks = [
        partial(lambda model: collect_sorted_rows(model(spark, source)), model)
        for model in models
    ]
    return dict(zip(models, run_concurrently(spark, tasks)))


@pytest.fixture(scope="module")
def realistic(spark, larger_export):
    return run_models(spark, larger_export)


@pytest.fixture(scope="module")
def hostile(spark, messy_export):
    return run_models(spark, messy_export)


def roc_auc(rows):
    scores = {
        label: np.array([row[3] for row in rows if row[1:3] == ("test", label)])
        for label in (True, False)
    }
    return (np.sign(scores[True][:, None] - scores[False]).mean() + 1) / 2


@pytest.mark.parametrize("model", FIXED_COLUMNS)
def test_every_row_is_labelled_and_scored(
    realistic, hostile, larger_export, messy_export, model
):
    for rows, export in (
        (realistic[model], larger_export),
        (hostile[model], messy_export),
    ):
        assert_same_rows(
            [row[:-1] for row in rows], sql_rows(export, FIXED_COLUMNS[model])
        )
        assert all(0 <= row[-1] < np.inf for row in rows)


def test_readmission_model_meets_holdout_auc_threshold(realistic):
    assert roc_auc(realistic[readmission_risk_model]) >= 0.62


def test_denial_model_meets_holdout_auc_threshold(realistic):
    assert roc_auc(realistic[claim_denial_model]) >= 0.63


def test_length_of_stay_model_beats_median_baseline(realistic):
    rows = realistic[length_of_stay_model]
    median = np.median([row[2] for row in rows if row[1] == "train"])
    actual, predicted = np.array([row[2:] for row in rows if row[1] == "test"]).T
    assert np.abs(actual - predicted).mean() <= 0.95 * np.abs(actual - median).mean()


@pytest.mark.parametrize("scale, limit", [("sf0.01", 1.02), ("sf0.1", 0.85)])
def test_forecast_error_relative_to_department_mean_baseline(
    spark, larger_export, scale, limit
):
    export = larger_export.replace("sf0.01", scale)
    daily_means_sql = """
        SELECT department_id, count(*) / (DATE '2025-12-04' - min(min(encounter_date::DATE)) OVER ())
        FROM encounters JOIN departments USING (department_id)
        WHERE encounter_date < '2025-12-04'
        GROUP BY department_id
    """
    daily_means = dict(sql_rows(export, daily_means_sql))
    rows = collect_sorted_rows(encounter_volume_forecast(spark, export))
    baseline_error = sum(
        (actual - daily_means.get(department, 0)) ** 2
        for department, _, actual, _ in rows
    )
    assert (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
        <= limit * baseline_error
    )


def test_segments_have_low_variance_and_identical_points_share_a_segment(realistic):
    rows = np.array(realistic[patient_segments])
    points = np.log1p(rows[:, 1:4])
    labels = rows[:, 4]
    assert set(labels) == set(range(5))
    assert len(np.unique(rows[:, 1:], axis=0)) == len(np.unique(points, axis=0))
    within_cluster_sse = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(5)
    )
    assert within_cluster_sse <= 0.35 * points.var(axis=0).sum() * len(points)


def test_patients_without_encounters_form_one_segment(spark, clinic_export):
    source = DataFrameSource(
        spark,
        {ENCOUNTERS.name: ENCOUNTERS.empty(spark)},
        fallback=Export(spark, clinic_export),
    )
    assert collect_sorted_rows(patient_segments(spark, source), "segment") == [(0,)] * 6


def test_fill_empty_segments_does_not_empty_other_segments(spark):
    schema = "outpatient_count bigint, inpatient_count bigint, er_count bigint, count bigint, segment int"
    points_df = create_df(
        spark,
        schema,
        [(0, 0, 0, 9, 0), (1, 0, 0, 5, 0), (2, 0, 0, 3, 0), (9, 9, 9, 7, 2)],
    )
    segment_col = fill_empty_segments(points_df, [1, 3, 4])
    assert collect_sorted_rows(points_df, "outpatient_count", segment_col) == [
        (0, 0),
        (1, 1),
        (2, 3),
        (9, 2),
    ]


def test_future_outcomes_do_not_leak_into_predictions(spark, messy_export, hostile):
    source = Export(spark, messy_export)
    is_holdout_claim = expr("claim_date >= '2025-07-01'")
    is_holdout_stay = expr("encounter_date >= '2025-07-01'")
    claims_df = source.read(BILLING).withColumns(
        {
            "claim_status": when(is_holdout_claim, "Denied").otherwise(
                col("claim_status")
            ),
            "allowed_amount": lit(0),
        }
    )
    stays_df = source.read(ENCOUNTERS).withColumn(
        "discharge_date", when(~is_holdout_stay, col("discharge_date"))
    )
    overrides_by_model = {
        claim_denial_model: {BILLING.name: claims_df},
        length_of_stay_model: {ENCOUNTERS.name: stays_df},
        encounter_volume_forecast: {
            ENCOUNTERS.name: source.read(ENCOUNTERS).where(
                "encounter_date < '2025-12-04'"
            )
        },
    }
    for model, overrides in overrides_by_model.items():
        predictions = [
            row[-1]
            for row in collect_sorted_rows(
                model(spark, DataFrameSource(spark, overrides, fallback=source))
            )
        ]
        assert predictions == pytest.approx(
            [row[-1] for row in hostile[model]], rel=1e-4
        )


def test_post_discharge_encounters_do_not_leak_into_readmission_risk(
    spark, larger_export
):
    full_source = Export(spark, larger_export)
    # This cutoff keeps the readmissions of all training stays but drops those of some later stays.
    truncated_df = full_source.read(ENCOUNTERS).where(
        "least(encounter_date, discharge_date) < '2025-09-01'"
    )
    discharged_ids = {
        row[0]
        for row in collect_sorted_rows(
            truncated_df.where("discharge_date < '2025-09-01'"), "encounter_id"
        )
    }
    sources = (
        DataFrameSource(spark, {ENCOUNTERS.name: truncated_df}, fallback=full_source),
        full_source,
    )
    risk_dfs = run_concurrently(
        spark, [partial(readmission_risk_model, spark, source) for source in sources]
    )
    truncated_rows, full_rows = (
        [row for row in collect_sorted_rows(df) if row[0] in discharged_ids]
        for df in risk_dfs
    )
    assert [row[2] for row in truncated_rows] != [row[2] for row in full_rows]
    assert [row[-1] for row in truncated_rows] == pytest.approx(
        [row[-1] for row in full_rows], rel=1e-4
    )


def test_warns_when_fit_does_not_converge(spark, messy_export):
    with pytest.warns(ConvergenceError, match="after 2 iterations"):
        claim_denial_model(spark, messy_export, max_iterations=2)


def test_models_handle_small_datasets(spark, clinic_export):
    for model, rows in run_models(spark, clinic_export).items():
        assert_same_rows(
            [row[:-1] for row in rows], sql_rows(clinic_export, FIXED_COLUMNS[model])
        )
        assert all(0 <= row[-1] < np.inf for row in rows)
