"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import lit

from wardstar.jobs import JOBS
from wardstar.operators.relational import later_copies, not_matching
from wardstar.operators.temporal import TimedFrame, exists_within
from wardstar.plans.full_load import monthly_control_totals
from wardstar.reports.readmissions import readmission_rate_source
from wardstar.reports.stays import length_of_stay_summary

READ_ONLY_JOBS = [
    "care_episodes",
    "check_foreign_keys",
    "claim_lag_triangle",
    "department_daily_census",
    "encounter_provider_as_of",
    "monthly_encounters_source",
    "monthly_revenue_source",
    "overlapping_stays",
    "patient_summary",
    "readmission_observed_expected",
    "readmission_stay_flags",
    "reconcile_monthly_encounters",
    "revenue_by_diagnosis",
    "top_pairs_source",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_export, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas",
        plan_of(JOBS[name](spark, sample_export)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_export, plan_of):
    plan = plan_of(readmission_rate_source(spark, sample_export))
    assert "EqualTo(encounter_type,Inpatient)" in plan
    assert "ReadSchema: struct<patient_id:bigint,encounter_date:timestamp_ntz>" in plan
    assert "department_id" not in plan and "first_name" not in plan


def test_star_view_prunes_unused_lookup_joins(spark, sample_export, plan_of):
    assert (
        plan_of(length_of_stay_summary(spark, sample_export)).count(
            "/encounters.parquet"
        )
        == 1
    )


def test_jobs_do_not_force_broadcast_joins(strained, sample_export, plan_of):
    for name in (
        "monthly_encounters_source",
        "readmission_rate_source",
        "monthly_revenue_source",
        "patient_summary",
    ):
        assert "Broadcast" not in plan_of(JOBS[name](strained, sample_export))


def test_control_totals_do_not_shuffle_by_encounter_key(clinic_warehouse, plan_of):
    assert "hashpartitioning(encounter_key" not in plan_of(
        monthly_control_totals(clinic_warehouse)
    )


def _flag_returns(rows):
    timed_frame = TimedFrame(
        rows.withColumn("time", lit("2024-01-01").cast("date")), "time", "id"
    )
    return exists_within(timed_frame, timed_frame, "key", 30, "returned")


@pytest.mark.parametrize(
    "operator",
    [
        _flag_returns,
        lambda rows: later_copies(rows, ["key"], "id"),
        lambda rows: not_matching(rows, rows, "key"),
    ],
    ids=["exists_within", "later_copies", "not_matching"],
)
def test_aqe_skew_join_applies_when_aggregate_is_joined_back(spark, plan_of, operator):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    result_df = operator(
        session.range(30_000, numPartitions=4).selectExpr(
            "id", "if(id % 3 = 0, -1, id div 3) AS key"
        )
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
