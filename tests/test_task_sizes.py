"""Tests that memory-intensive stages scale their task count with row count, regardless of the shuffle partition setting."""

import pytest

from tests.support import assert_same_rows, run_reference_sql, collect_rows
from wardstar.jobs import JOBS
from wardstar.operators.sizing import ROWS_PER_TASK_SETTING
from wardstar.operators.skew import HOT_KEY_ROWS_SETTING
from wardstar.plans.report_suite import REPORTS
from wardstar.sources.hospital import ENCOUNTER_DIAGNOSES, ENCOUNTERS
from wardstar.sources.readers import open_source
from wardstar.warehouse.options import BRIDGES_ONLY
from wardstar.warehouse.schema import BRIDGE_DIAGNOSES
from wardstar.warehouse.star import open_star

TASKS = 40


@pytest.fixture
def most_tasks(spark, messy_export):
    """Return a function that runs a job, verifies its output and returns the task count of its largest stage.

    The rows-per-task limit is set to `fraction` of the given table's row count.
    """

    def run_job(job_name, table=ENCOUNTERS, fraction=1 / TASKS):
        session = spark.newSession()
        sc = spark.sparkContext
        row_count = open_source(spark, messy_export).read(table).count()
        session.conf.set(ROWS_PER_TASK_SETTING, max(int(row_count * fraction), 1))
        session.conf.set(HOT_KEY_ROWS_SETTING, "2")
        sc.setLocalProperty("spark.jobGroup.id", job_name)
        try:
            assert_same_rows(
                collect_rows(JOBS[job_name](session, messy_export)),
                run_reference_sql(JOBS[job_name], messy_export),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = (
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_name)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    return run_job


def test_diagnosis_pair_lift_limits_rows_per_task(most_tasks):
    assert most_tasks("diagnosis_pair_lift", ENCOUNTER_DIAGNOSES, 2 / TASKS) >= TASKS


def test_rollup_task_count_accounts_for_eightfold_row_expansion(most_tasks):
    assert most_tasks("revenue_calendar_rollup", fraction=8 / TASKS) >= TASKS


def test_top_pairs_by_specialty_limits_rows_per_task(most_tasks):
    assert most_tasks("top_pairs_by_specialty") >= TASKS


def test_primary_key_check_limits_rows_per_task(most_tasks):
    assert most_tasks("check_primary_keys", ENCOUNTER_DIAGNOSES) >= TASKS


def test_top_pairs_source_limits_rows_per_task(most_tasks):
    assert most_tasks("top_pairs_source", ENCOUNTER_DIAGNOSES) >= TASKS


def test_revenue_by_diagnosis_limits_rows_per_task(most_tasks):
    assert most_tasks("revenue_by_diagnosis", ENCOUNTER_DIAGNOSES) >= TASKS


def test_code_pair_reconciliation_limits_rows_per_task(most_tasks):
    assert most_tasks("reconcile_code_pairs", ENCOUNTER_DIAGNOSES) >= TASKS


def test_bridge_table_derived_from_source_limits_rows_per_task(spark, messy_export):
    session = spark.newSession()
    row_count = open_source(spark, messy_export).read(ENCOUNTER_DIAGNOSES).count()
    session.conf.set(ROWS_PER_TASK_SETTING, row_count // TASKS)
    assert (
        open_star(session, messy_export, BRIDGES_ONLY)
        .read(BRIDGE_DIAGNOSES)
        .rdd.getNumPartitions()
        >= TASKS
    )


def test_report_suite_top_pairs_limits_rows_per_task(most_tasks):
    (top_pairs_report,) = (report for report in REPORTS if report.name == "top_pairs")
    assert (
        most_tasks(top_pairs_report.source_form.__name__, ENCOUNTER_DIAGNOSES) > TASKS
    )
