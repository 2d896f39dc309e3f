"""Tests for full load output, validation and failure recovery."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests import hospitals
from tests.support import copy_store, create_df, collect_sorted_rows, write_export
from wardstar.plans.full_load import load_warehouse, warehouse_strict_load
from wardstar.plans.ingest import with_rejection_reason
from wardstar.plans.table_loads import dim_patient, fact_encounters
from wardstar.quality.audits import quarantine_summary
from wardstar.sources import hospital
from wardstar.sources.readers import Export
from wardstar.sources.store import open_store
from wardstar.warehouse import load, schema
from wardstar.warehouse.load import LoadRefused
from wardstar.warehouse.options import FULL_LOAD, REVENUE_ONLY, LoadOptions
from wardstar.warehouse.star import read_date_range

MAX_AMOUNT_CLAIMS = [(i, 5, "9999999999.99", None, None, None) for i in (8, 9)]


def write_clinic_export(export_dir, extra_rows):
    return write_export(
        write_export(export_dir, hospitals.make_clinic_tables()), extra_rows
    )


def test_clinic_load_matches_hand_computed_values(clinic_warehouse):
    read = clinic_warehouse.read
    assert read(schema.DIM_DATE).count() == 42
    age_groups = [
        age_group
        for _, age_group in collect_sorted_rows(
            read(schema.DIM_PATIENT), "patient_id", "age_group"
        )
    ]
    assert age_groups == ["0-17", "18-34", "35-49", "50-64", "65+", "Unknown"]
    facts = sorted(read(schema.FACT_ENCOUNTERS).collect())
    assert [fact.length_of_stay_days for fact in facts] == [4, 0, 4, 0, 2, 0, None, 1]
    assert facts[0][7:] == (20240101, 20240105, 2, 2, 2, 150, 120, 4, True)
    links = [(1, 1, 20240102), (1, 2, None), (3, 1, 20240102)]
    assert collect_sorted_rows(read(schema.BRIDGE_PROCEDURES)) == [
        (*link, 20240101) for link in links
    ]
    quarantined_df = read(hospital.ENCOUNTERS.quarantine)
    assert collect_sorted_rows(quarantined_df, "encounter_id", "reason") == [
        (9, "department"),
        (10, "specialty"),
    ]


def test_read_date_range_prunes_partitions(clinic_warehouse):
    facts_df = read_date_range(
        clinic_warehouse, schema.FACT_ENCOUNTERS, date(2024, 2, 5), date(2025, 1, 1)
    )
    assert collect_sorted_rows(facts_df, "encounter_id") == [(6,)]
    assert all("encounter_month=202402" in path for path in facts_df.inputFiles())


def test_source_claims_reconcile_with_fact_and_quarantine_totals(spark, messy_export):
    warehouse = load.stage_load(spark, messy_export, REVENUE_ONLY).publish()
    claim_aggs = ("count(*)", "sum(claim_amount)", "sum(allowed_amount)")
    fact_aggs = (
        "sum(claim_count)",
        "sum(total_claim_amount)",
        "sum(total_allowed_amount)",
    )
    source_totals = (
        Export(spark, messy_export)
        .read(hospital.BILLING)
        .selectExpr(*claim_aggs)
        .first()
    )
    fact_totals = warehouse.read(schema.FACT_ENCOUNTERS).selectExpr(*fact_aggs).first()
    quarantine_totals = (
        warehouse.read(hospital.BILLING.quarantine).selectExpr(*claim_aggs).first()
    )
    assert list(source_totals) == [
        sum(subtotals) for subtotals in zip(fact_totals, quarantine_totals)
    ]
    assert ("billing", "encounter", quarantine_totals[0]) in collect_sorted_rows(
        quarantine_summary(spark, warehouse)
    )


def test_overlong_name_fails_load_only_with_length_checks(spark, tmp_path):
    export = write_clinic_export(
        tmp_path / "export",
        {hospital.PATIENTS: [(7, "😀" * 100, "x" * 101, None, None, None)]},
    )
    location = str(tmp_path / "warehouse")
    options = LoadOptions(measures=(), bridges=())
    with pytest.raises(LoadRefused) as exc_info:
        load_warehouse(
            spark, export, location, options, check_lengths=True, run_id="lengths"
        )
    assert exc_info.value.violations == {"dim_patient: last_name fits 100": 1}
    assert (
        load_warehouse(spark, export, location, options, run_id="lengths").version == 1
    )


def test_overlong_string_fails_load_before_fact_table_is_written(spark, tmp_path):
    export = write_clinic_export(
        tmp_path / "export",
        {hospital.PROVIDERS: [(77, "x" * 101, None, "y" * 21, None, None)]},
    )
    with pytest.raises(LoadRefused) as exc_info:
        load_warehouse(spark, export, str(tmp_path / "warehouse"), check_lengths=True)
    assert exc_info.value.violations == {
        "dim_provider: first_name fits 100": 1,
        "dim_provider: credential fits 20": 1,
    }
    written_tables = {folder.name for folder in (tmp_path / "warehouse").iterdir()}
    assert (
        schema.DIM_PROVIDER.name in written_tables
        and schema.FACT_ENCOUNTERS.name not in written_tables
    )


def test_interrupted_run_restarts_when_source_changes(spark, tmp_path):
    export = write_export(tmp_path, hospitals.make_clinic_tables())
    partial_load = load.stage_load(
        spark, export, REVENUE_ONLY, run_id="nightly", last_stage="fact"
    )
    write_export(
        export, {hospital.ENCOUNTERS: [(11, 1, 1, "ER", "2024-01-09 20:00", None, 1)]}
    )
    resumed_load = load.stage_load(
        spark, export, REVENUE_ONLY, partial_load.location, run_id="nightly"
    )
    assert resumed_load.read(schema.FACT_ENCOUNTERS).count() == 9


def test_strict_load_reports_all_violations_and_leaves_warehouse_unchanged(
    spark, clinic_warehouse, tmp_path
):
    invalid_rows = {
        hospital.ENCOUNTERS: [(11, 1, 1, None, "2024-01-01 10:00", None, 1)],
        hospital.SPECIALTIES: [(3, None, None)],
        hospital.DEPARTMENTS: [(2, None, None, None)],
        hospital.DIAGNOSIS_CODES: [(4, None, None)],
        hospital.PROCEDURE_CODES: [(3, None, None)],
        hospital.PATIENTS: [(7, None, None, None, None, "MRN1")],
        # Duplicate links on an encounter that is not loaded do not count as violations.
        hospital.ENCOUNTER_DIAGNOSES: [(5, 1, 1, 3), (6, 9, 1, 1), (7, 9, 1, 1)],
        hospital.ENCOUNTER_PROCEDURES: [(4, 1, 1, "2024-01-03")],
        hospital.BILLING: MAX_AMOUNT_CLAIMS,
    }
    original_store = copy_store(clinic_warehouse, tmp_path / "warehouse")
    with pytest.raises(LoadRefused) as exc_info:
        load_warehouse(
            spark,
            write_clinic_export(tmp_path / "export", invalid_rows),
            original_store.location,
            strict=True,
        )
    assert list(exc_info.value.violations.values()) == [1] * 9
    assert open_store(spark, original_store.location).folders == original_store.folders


def test_strict_load_publishes_clean_data(spark, clinic_export, tmp_path):
    result_df = warehouse_strict_load(spark, clinic_export, str(tmp_path))
    assert (
        collect_sorted_rows(result_df, "violations", "published", "visible_fact_rows")
        == [(0, True, 8)] * 9
    )
    assert open_store(spark, str(tmp_path)).version == 2


def test_large_total_is_exact_unless_overflow_check_is_enabled(spark, tmp_path):
    export = write_clinic_export(
        tmp_path / "export", {hospital.BILLING: MAX_AMOUNT_CLAIMS}
    )
    location = str(tmp_path / "warehouse")
    facts_df = load.stage_load(spark, export, REVENUE_ONLY).read(schema.FACT_ENCOUNTERS)
    assert collect_sorted_rows(
        facts_df.where("encounter_id = 5"), "total_claim_amount"
    ) == [(Decimal("19999999999.98"),)]
    with pytest.raises(Exception, match="total_claim_amount does not fit"):
        fact_encounters(spark, export, location)
    assert open_store(spark, location).version == 0


def test_claims_with_overflowing_total_can_be_quarantined(spark, tmp_path):
    options = LoadOptions(bridges=(), quarantine_overflow=True)
    warehouse = load.stage_load(
        spark,
        write_clinic_export(tmp_path, {hospital.BILLING: MAX_AMOUNT_CLAIMS}),
        options,
    )
    assert (5, 0, 0) in collect_sorted_rows(
        warehouse.read(schema.FACT_ENCOUNTERS),
        "encounter_id",
        "claim_count",
        "total_claim_amount",
    )
    quarantined_rows = collect_sorted_rows(
        warehouse.read(hospital.BILLING.quarantine), "billing_id", "reason"
    )
    assert quarantined_rows == [(8, "total_overflow"), (9, "total_overflow")]


def test_dimension_cannot_be_rekeyed_when_fact_table_exists(
    spark, clinic_export, clinic_warehouse
):
    with pytest.raises(ValueError, match="holds a warehouse"):
        dim_patient(spark, clinic_export, clinic_warehouse.location)


def test_validation_detects_primary_key_foreign_key_unique_and_not_null_violations(
    spark, clinic_warehouse, tmp_path
):
    draft = copy_store(clinic_warehouse, tmp_path).edit()
    links = [(1, 1, 9, 20240101), (99, 1, 1, 20240101)]
    draft.append(
        schema.BRIDGE_DIAGNOSES, create_df(spark, schema.BRIDGE_DIAGNOSES.schema, links)
    )
    invalid_specialties_df = draft.read(schema.DIM_SPECIALTY).withColumns(
        {"specialty_name": lit(None), "specialty_id": lit(1)}
    )
    with pytest.raises(LoadRefused) as exc_info:
        load.validate_constraints(
            draft.replace(schema.DIM_SPECIALTY, invalid_specialties_df)
        )
    assert exc_info.value.violations == {
        "bridge_encounter_diagnoses: primary key": 1,
        "bridge_encounter_diagnoses: encounter_key is in fact_encounters": 1,
        "dim_specialty: specialty_id is unique": 1,
        "dim_specialty: specialty_name is required": 2,
    }


def test_crashed_load_is_not_published_and_resumes_after_last_completed_stage(
    spark, clinic_export, clinic_warehouse, tmp_path, monkeypatch
):
    def add_bridges_then_fail(draft, source):
        load.add_bridges(draft, source)
        raise ConnectionError("the cluster went away")

    location = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(load.STAGES, "bridges", add_bridges_then_fail)
        load_warehouse(spark, clinic_export, location, run_id="nightly")
    assert open_store(spark, location).version == 0
    with pytest.raises(ValueError, match="other options"):
        load_warehouse(
            spark,
            clinic_export,
            location,
            LoadOptions(keep_unknown=True),
            run_id="nightly",
        )

    resumed_load = load_warehouse(spark, clinic_export, location, run_id="nightly")
    assert len(list((tmp_path / "fact_encounters").iterdir())) == 1
    for table in FULL_LOAD.star_tables:
        assert collect_sorted_rows(resumed_load.read(table)) == collect_sorted_rows(
            clinic_warehouse.read(table)
        )


def test_ingest_reports_violated_constraint_per_row(spark, clinic_export):
    expected = {
        (1, "Fine", None, "x" * 20, None, 1): None,
        (2, "Twin", None, None, 1, 1): "provider_id is repeated",
        (2, "Other twin", None, None, 1, 1): "provider_id is repeated",
        (None, "Keyless", None, None, 1, 1): "provider_id is null",
        (3, "Wordy", None, "x" * 20 + " ", 1, 1): "credential is too long",
        (4, "Lost", None, None, 1, 7): "department_id is not in departments",
    }
    providers_df = create_df(spark, hospital.PROVIDERS.schema, expected)
    validated_df = with_rejection_reason(
        providers_df, hospital.PROVIDERS, Export(spark, clinic_export)
    )
    assert {row[:-1]: row.reason for row in validated_df.collect()} == expected
