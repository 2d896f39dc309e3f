"""Tests that aggregations and joins without an explicit partition count scale their parallelism with row count."""

import pytest

from tests.support import assert_same_rows, run_reference_sql, collect_rows
from wardstar.operators.relational import differences
from wardstar.operators.sizing import ROWS_PER_TASK_SETTING, sized_shuffles
from wardstar.plans import report_suite
from wardstar.quality import reconcile
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.readers import open_source
from wardstar.warehouse import encounters
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import REVENUE_ONLY


@pytest.fixture
def outgrown(spark, messy_export):
    """Return a session with one shuffle partition, where the tables need several tasks and AQE cannot coalesce them."""
    session = spark.newSession()
    session.conf.set(
        ROWS_PER_TASK_SETTING, open_source(spark, messy_export).read(ENCOUNTERS).count()
    )
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def test_session_config_is_respected_and_restored(outgrown):
    original_conf = outgrown.conf.getAll
    with pytest.raises(InterruptedError), sized_shuffles(outgrown.range(100_000)):
        outer_conf = outgrown.conf.getAll
        assert original_conf.items() < outer_conf.items()
        with sized_shuffles(outgrown.range(1)):
            assert outgrown.conf.getAll == outer_conf
        assert outgrown.conf.getAll == outer_conf
        raise InterruptedError
    assert outgrown.conf.getAll == original_conf


def test_code_pair_reconciliation_uses_multiple_partitions(
    outgrown, messy_export, monkeypatch
):
    partition_counts = []

    def recording_differences(*args):
        diff_df = differences(*args)
        partition_counts.append(diff_df.rdd.getNumPartitions())
        return diff_df

    monkeypatch.setattr(reconcile, "differences", recording_differences)
    job = reconcile.reconcile_code_pairs
    assert_same_rows(
        collect_rows(job(outgrown, messy_export)), run_reference_sql(job, messy_export)
    )
    assert min(partition_counts) > 1


def test_load_aggregates_measures_in_multiple_partitions(
    outgrown, messy_export, monkeypatch
):
    partition_counts = []
    original_roll_up = encounters.roll_up

    def recording_roll_up(*args):
        partition_counts.append(original_roll_up(*args).rdd.getNumPartitions())
        return original_roll_up(*args)

    monkeypatch.setattr(encounters, "roll_up", recording_roll_up)
    stage_load(outgrown, messy_export, REVENUE_ONLY)
    assert min(partition_counts) > 1


def test_report_suite_aggregates_source_and_star_queries_in_multiple_partitions(
    outgrown, messy_export, monkeypatch
):
    def source_form(spark, source):
        counts_df = (
            open_source(spark, source).read(ENCOUNTERS).groupBy("encounter_id").count()
        )
        return counts_df.selectExpr("spark_partition_id() AS task").distinct()

    def star_form(spark, source):
        return source_form(spark, source)

    monkeypatch.setattr(
        report_suite,
        "REPORTS",
        [report_suite.Report("tasks", source_form, star_form, "task")],
    )
    monkeypatch.setattr(
        report_suite, "load_warehouse", lambda spark, source, warehouse: source
    )
    assert [
        row.row_count > 1
        for row in report_suite.report_suite_run(outgrown, messy_export).collect()
    ] == [True] * 2
