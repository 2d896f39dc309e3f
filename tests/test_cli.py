"""End-to-end CLI tests, from data generation to a saved report."""

import re
from datetime import date
from pathlib import Path

import pytest

from wardstar.cli import COMMANDS, build_parser, main
from wardstar.jobs import JOBS
from wardstar.sources.store import open_store
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import LoadOptions


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS)


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^- `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(JOBS)


def test_generate_load_and_report(spark, tmp_path, capsys):
    source, warehouse, report = (
        str(tmp_path / name) for name in ("source", "warehouse", "report")
    )
    assert main(["generate", source, "--rows", "70"], spark) == 0
    assert (
        main(
            [
                "load",
                source,
                warehouse,
                "--cutoff",
                "2023-03-01",
                "--load-date",
                "2024-01-01",
            ],
            spark,
        )
        == 0
    )
    assert main(["monthly_encounters_star", warehouse, "--save", report], spark) == 0
    assert spark.read.parquet(report).count() == 59

    assert main(["read_table", warehouse, "dim_encounter_type"], spark) == 0
    assert "Outpatient" in capsys.readouterr().out

    assert (
        main(["encounters_per_month", source, "--months", "2", "--explain"], spark) == 0
    )
    output = capsys.readouterr().out
    assert (
        "2023-02-01" in output
        and "2023-03-01" not in output
        and "Physical Plan" in output
    )


def test_failed_validation_exits_nonzero_and_prints_violations(
    spark, messy_export, tmp_path, capsys
):
    assert main(["load", messy_export, str(tmp_path), "--strict"], spark) == 1
    assert "null_specialty_name (1)" in capsys.readouterr().err


def test_resumed_run_keeps_original_load_date(spark, clinic_export, tmp_path):
    options = LoadOptions(date(2020, 1, 1))
    stage_load(
        spark,
        clinic_export,
        options,
        str(tmp_path),
        run_id="nightly",
        last_stage="dimensions",
    )
    assert (
        main(
            [
                "load",
                clinic_export,
                str(tmp_path),
                "--run-id",
                "nightly",
                "--namespace",
                "resumed",
            ],
            spark,
        )
        == 0
    )
    assert LoadOptions.of(open_store(spark, str(tmp_path))) == options
    assert spark.table("resumed.fact_encounters").count() == 8
