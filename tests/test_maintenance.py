"""Test warehouse maintenance: surrogate key stability, idempotent replays and interactions between jobs."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from tests import hospitals
from tests.support import (
    assert_same_rows,
    copy_store,
    run_reference_sql,
    create_df,
    collect_sorted_rows,
    sql_rows,
    write_export,
)
from wardstar.plans import housekeeping, incremental, late_billing, provider_changes
from wardstar.plans.backfill import backfill_children, backfill_encounters
from wardstar.plans.full_load import load_warehouse
from wardstar.plans.refresh import refresh_warehouse
from wardstar.quality.audits import warehouse_row_counts
from wardstar.quality.reconcile import reconcile_monthly_revenue
from wardstar.reports.revenue import monthly_revenue_by_claim_date
from wardstar.sources import hospital
from wardstar.sources.catalog import register_tables
from wardstar.sources.store import Snapshot
from wardstar.warehouse import claims, schema
from wardstar.warehouse.claims import PENDING_CLAIMS
from wardstar.warehouse.dimensions import get_last_surrogate_key
from wardstar.warehouse.encounters import REVENUE_MEASURES
from wardstar.warehouse.load import stage_load, validate_constraints
from wardstar.warehouse.options import LoadOptions
from wardstar.warehouse.providers import PROVIDER_HISTORY
from wardstar.warehouse.schema import FACT_ENCOUNTERS

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)


@pytest.fixture
def export(tmp_path):
    return write_export(tmp_path / "export", hospitals.make_clinic_tables())


@pytest.fixture
def warehouse(clinic_warehouse, tmp_path):
    return copy_store(clinic_warehouse, tmp_path / "warehouse")


@pytest.fixture(scope="module")
def loaded_january(spark, clinic_export):
    return load_warehouse(spark, clinic_export, options=LoadOptions(cutoff=FEBRUARY))


@pytest.fixture
def january(loaded_january, tmp_path):
    return copy_store(loaded_january, tmp_path / "january")


@pytest.fixture
def fact_reads(monkeypatch):
    """Record the month partitions requested by each read of the encounter fact table, or None for a full scan."""
    reads, original_read = [], Snapshot.read

    def record_read(snapshot, table, partitions=None):
        if table is FACT_ENCOUNTERS:
            reads.append(None if partitions is None else set(partitions))
        return original_read(snapshot, table, partitions)

    monkeypatch.setattr(Snapshot, "read", record_read)
    return reads


def changed_partitions(before, after, table):
    return {
        folder.rpartition("=")[2]
        for folder in set(before.folders[table.name]) ^ set(after.folders[table.name])
    }


def billing_message(message_id, billing_id, encounter_id, allowed_amount, posted_day):
    return (
        message_id,
        billing_id,
        encounter_id,
        "100.00",
        allowed_amount,
        "2024-01-25",
        "Paid",
        datetime(2024, 3, posted_day),
    )


def revenue_by_encounter(snapshot):
    """Map each billed encounter ID to its claim count and total allowed amount."""
    billed_df = snapshot.read(FACT_ENCOUNTERS).where("claim_count > 0")
    return {
        row.encounter_id: (row.claim_count, row.total_allowed_amount)
        for row in billed_df.collect()
    }


def test_incremental_load_adds_dimension_fact_and_bridge_rows_and_preserves_keys(
    spark, export, january
):
    new_rows = {
        hospital.PATIENTS: [(0, "New", "Comer", None, None, None)],
        hospital.ENCOUNTERS: [
            (0, 0, 1, "Day case", "2024-02-20 08:00", "2024-03-09 08:00", 1)
        ],
        hospital.ENCOUNTER_DIAGNOSES: [(9, 0, 3, 1)],
    }
    after = incremental.load_increment(
        spark, write_export(export, new_rows), january.location, FEBRUARY, MARCH
    )
    validate_constraints(after)

    key_columns = ("encounter_key", "encounter_id", "patient_key", "encounter_type_key")
    existing_rows = collect_sorted_rows(january.read(FACT_ENCOUNTERS), *key_columns)
    assert collect_sorted_rows(after.read(FACT_ENCOUNTERS), *key_columns) == [
        *existing_rows,
        (7, 0, 7, 4),
        (8, 4, 2, 3),
        (9, 6, 3, 3),
    ]
    assert (revenue_by_encounter(january)[1], revenue_by_encounter(after)[1]) == (
        (1, 80),
        (2, 120),
    )
    assert (7, 3, 1, 20240220) in collect_sorted_rows(
        after.read(schema.BRIDGE_DIAGNOSES)
    )
    assert collect_sorted_rows(after.read(incremental.LOAD_LOG)) == [
        (FEBRUARY, 3, 1, 9, 3, 120)
    ]
    assert (
        incremental.load_increment(
            spark, export, after.location, FEBRUARY, MARCH
        ).version
        == after.version
    )

    compacted = housekeeping.compact(spark, after.location)
    assert len(compacted.folders["dim_patient"]) == 1
    assert collect_sorted_rows(
        compacted.read(schema.DIM_PATIENT)
    ) == collect_sorted_rows(after.read(schema.DIM_PATIENT))


def test_bridge_rows_for_encounters_after_cutoff_are_not_quarantined(spark, export):
    write_export(export, {hospital.ENCOUNTER_DIAGNOSES: [(8, 4, 1, 1), (9, 404, 1, 1)]})
    staged = stage_load(
        spark,
        export,
        LoadOptions(measures=(), bridges=(schema.DIAGNOSES,), cutoff=FEBRUARY),
    )
    assert collect_sorted_rows(
        staged.read(hospital.ENCOUNTER_DIAGNOSES.quarantine), "encounter_id"
    ) == [(404,)]


def test_incremental_load_rejects_date_gap_and_missing_cutoff(
    spark, export, january, warehouse
):
    with pytest.raises(ValueError, match="gap"):
        incremental.load_increment(spark, export, january.location, MARCH, APRIL)
    with pytest.raises(ValueError, match="without a cutoff"):
        incremental.load_days(spark, export, warehouse.location, MARCH)


def test_billing_feed_reassigns_claims_and_ignores_stale_or_replayed_messages(
    spark, export, warehouse
):
    write_export(
        export,
        {
            hospital.BILLING_FEED: [
                billing_message(1, 1, 2, "75.00", 2),
                billing_message(2, 3, None, "5.00", 2),
            ]
        },
    )
    corrected = late_billing.apply_billing_feed(spark, export, warehouse.location)
    assert revenue_by_encounter(corrected) == {1: (1, 40), 2: (1, 75)}
    unchanged_folders = set(corrected.folders["fact_encounters"]) & set(
        warehouse.folders["fact_encounters"]
    )
    assert [folder.rpartition("=")[2] for folder in unchanged_folders] == ["202402"]

    write_export(export, {hospital.BILLING_FEED: [billing_message(3, 1, 5, "1.00", 1)]})
    replayed = late_billing.apply_billing_feed(spark, export, warehouse.location)
    assert replayed.folders["fact_encounters"] == corrected.folders["fact_encounters"]

    for snapshot in (
        replayed,
        late_billing.rebuild_claim_fact(spark, export, warehouse.location),
    ):
        claims_df = snapshot.read(schema.FACT_CLAIMS)
        assert collect_sorted_rows(
            claims_df, "billing_id", "encounter_key", "allowed_amount"
        ) == [(1, 2, 75), (2, 1, 40)]


def test_pending_claim_is_applied_once_its_encounter_is_loaded(spark, export, january):
    write_export(
        export, {hospital.BILLING_FEED: [billing_message(1, 50, 4, "33.00", 1)]}
    )
    before = late_billing.apply_billing_feed(spark, export, january.location)
    assert collect_sorted_rows(before.read(PENDING_CLAIMS), "billing_id") == [(50,)]

    after = incremental.load_increment(spark, export, january.location, FEBRUARY, MARCH)
    assert revenue_by_encounter(after)[4] == (1, 33)
    assert after.read(PENDING_CLAIMS).isEmpty()


def test_interleaved_incremental_loads_and_feed_batches_match_full_load(
    spark, tmp_path
):
    tables = hospitals.make_messy_hospital_tables(seed=11)
    feed = tables.pop(hospital.BILLING_FEED)
    export = write_export(tmp_path, tables)
    cutoffs = [date(2025, 5, 1), date(2025, 9, 20), date(2026, 6, 1)]
    snapshot = stage_load(spark, export, LoadOptions(cutoff=cutoffs[0])).publish()
    for batch_index, (start, end) in enumerate(zip(cutoffs, cutoffs[1:])):
        write_export(export, {hospital.BILLING_FEED: feed[batch_index::2]})
        late_billing.apply_billing_feed(spark, export, snapshot.location)
        snapshot = incremental.load_increment(
            spark, export, snapshot.location, start, end
        )

    totals = collect_sorted_rows(
        snapshot.read(FACT_ENCOUNTERS), "encounter_id", *REVENUE_MEASURES
    )
    assert_same_rows(totals, sql_rows(export, "FROM $corrected_totals"))
    assert_same_rows(
        warehouse_row_counts(spark, snapshot).collect(),
        run_reference_sql(warehouse_row_counts, export),
    )
    pending_sql = """
        SELECT billing_id FROM $current_claims
        SEMI JOIN billing_feed USING (billing_id) ANTI JOIN $loaded_encounters USING (encounter_id)
    """
    assert_same_rows(
        collect_sorted_rows(snapshot.read(PENDING_CLAIMS), "billing_id"),
        sql_rows(export, pending_sql),
    )
    quarantined_rows = collect_sorted_rows(
        claims.read_quarantined_rows(snapshot, hospital.BILLING), "billing_id"
    )
    assert_same_rows(
        quarantined_rows,
        sql_rows(export, pending_sql.replace("SEMI JOIN", "ANTI JOIN")),
    )
    ((*_, fact_row_count, total_claims, total_allowed),) = collect_sorted_rows(
        snapshot.read(incremental.LOAD_LOG)
    )[-1:]
    assert (fact_row_count, total_claims, total_allowed) == (
        len(totals),
        *(sum(row[i] for row in totals) for i in (1, 3)),
    )


def test_catalog_table_claim_fact_and_reconciliation_reflect_every_update(
    spark, export, january
):
    namespace = register_tables(january, [FACT_ENCOUNTERS])

    def collect_revenue_totals(snapshot):
        total_dfs = [
            spark.table(f"{namespace}.fact_encounters").selectExpr(
                "sum(total_allowed_amount)"
            ),
            monthly_revenue_by_claim_date(spark, snapshot.location).selectExpr(
                "sum(total_allowed_amount)"
            ),
            reconcile_monthly_revenue(spark, export, snapshot).selectExpr(
                "sum(star_amount)", "sum(source_amount)"
            ),
        ]
        return [amount for df in total_dfs for amount in df.first()]

    write_export(
        export, {hospital.BILLING_FEED: [billing_message(1, 1, 1, "75.00", 1)]}
    )
    assert (
        collect_revenue_totals(
            late_billing.apply_billing_feed(spark, export, january.location)
        )
        == [75] * 4
    )
    after = incremental.load_increment(spark, export, january.location, FEBRUARY, MARCH)
    assert collect_revenue_totals(after) == [115] * 4
    write_export(
        export, {hospital.BILLING: [(9, 1, "9.00", "9.00", "2024-01-09", "Paid")]}
    )
    assert collect_revenue_totals(after) == [115, 115, 115, 124]


def test_backfill_loads_quarantined_claims_for_late_arriving_encounter(spark, export):
    write_export(
        export,
        {
            hospital.BILLING: [
                (8, 11, None, "5.00", None, None),
                (9, None, None, "6.00", None, None),
            ]
        },
    )
    before = stage_load(spark, export, LoadOptions(bridges=())).publish()
    assert collect_sorted_rows(
        before.read(hospital.BILLING.quarantine), "billing_id"
    ) == [(8,), (9,)]
    write_export(
        export, {hospital.ENCOUNTERS: [(11, 1, 1, "ER", "2024-01-09 20:00", None, 1)]}
    )
    after = backfill_encounters(spark, export, before.location)
    assert revenue_by_encounter(after)[11] == (1, 5) and collect_sorted_rows(
        after.read(hospital.BILLING.quarantine), "billing_id"
    ) == [(9,)]


def test_incremental_load_and_load_log_read_only_affected_fact_partitions(
    spark, export, fact_reads
):
    before = stage_load(
        spark, export, LoadOptions(measures=(), cutoff=FEBRUARY)
    ).publish()
    fact_reads.clear()
    after = incremental.load_increment(spark, export, before.location, FEBRUARY, MARCH)
    assert fact_reads and all(months == {202402} for months in fact_reads)
    assert collect_sorted_rows(after.read(incremental.LOAD_LOG)) == [
        (FEBRUARY, 2, 0, 8, 0, 0)
    ]


def test_claim_batch_looks_up_billing_and_fact_table_once(
    spark, export, warehouse, fact_reads, monkeypatch
):
    lookup_spy = Mock(wraps=claims.within_span)
    monkeypatch.setattr(claims, "within_span", lookup_spy)
    write_export(
        export,
        {
            hospital.BILLING_FEED: [
                billing_message(1, 1, 1, "75.00", 1),
                billing_message(2, 50, 2, "5.00", 1),
            ]
        },
    )
    after = late_billing.apply_billing_feed(spark, export, warehouse.location)
    assert fact_reads == [None, {202401}]
    assert (
        sum(
            "billing.parquet" in str(call.args[0].inputFiles())
            for call in lookup_spy.call_args_list
        )
        == 1
    )
    assert revenue_by_encounter(after) == {1: (2, 115), 2: (1, 5), 3: (1, 0)}


def test_revenue_summary_applies_each_claim_version_once(spark, export):
    location = late_billing.store_revenue_summary(spark, export).location

    def refresh_summary(*messages):
        write_export(export, {hospital.BILLING_FEED: messages})
        return collect_sorted_rows(
            late_billing.refresh_revenue_summary(spark, export, location).read(
                late_billing.REVENUE_SUMMARY
            )
        )

    month = date(2024, 1, 1)
    assert refresh_summary(billing_message(1, 2, 1, "10.00", 1)) == [
        (month, "Cardiology", 2, 90),
        (month, "Oncology", 1, 0),
    ]
    expected_after_reassignment = [
        (month, "Cardiology", 1, 80),
        (month, "Oncology", 2, 7),
    ]
    assert (
        refresh_summary(billing_message(2, 2, 3, "7.00", 1))
        == refresh_summary()
        == expected_after_reassignment
    )


def test_backfill_loads_late_arriving_bridge_row(spark, export, warehouse):
    write_export(export, {hospital.ENCOUNTER_PROCEDURES: [(9, 4, 2, "2024-05-01")]})
    after = backfill_children(spark, export, warehouse.location)
    validate_constraints(after)
    assert (4, 4, 1) in collect_sorted_rows(
        after.read(FACT_ENCOUNTERS), "encounter_key", "encounter_id", "procedure_count"
    )
    existing_rows = collect_sorted_rows(warehouse.read(schema.BRIDGE_PROCEDURES))
    assert collect_sorted_rows(after.read(schema.BRIDGE_PROCEDURES)) == [
        *existing_rows,
        (4, 2, 20240501, 20240204),
    ]


def test_backfill_loads_late_and_quarantined_encounters_but_not_deleted_ones(
    spark, export
):
    write_export(export, {hospital.ENCOUNTER_DIAGNOSES: [(8, 9, 1, 1), (9, 10, 3, 1)]})
    location = (
        stage_load(spark, export, LoadOptions(measures=(), bridges=(schema.DIAGNOSES,)))
        .publish()
        .location
    )
    housekeeping.delete_encounters(
        spark, location, create_df(spark, "encounter_id bigint", [(8,)])
    )
    late_rows = {
        hospital.ENCOUNTERS: [(11, 1, 1, "ER", "2023-12-24 20:00", None, 1)],
        hospital.PROVIDER_CHANGES: [(1, 3, "C", "Six", "NP", 2, 1, "2024-05-01 00:00")],
    }
    provider_changes.apply_provider_changes(
        spark, write_export(export, late_rows), location
    )
    after = backfill_encounters(spark, export, location)
    validate_constraints(after)

    assert collect_sorted_rows(
        after.read(FACT_ENCOUNTERS), "encounter_key", "encounter_id"
    )[6:] == [(7, 7), (9, 10), (10, 11)]
    assert (9, 3, 1, 20240115) in collect_sorted_rows(
        after.read(schema.BRIDGE_DIAGNOSES)
    )
    for table in (hospital.ENCOUNTERS, hospital.ENCOUNTER_DIAGNOSES):
        assert collect_sorted_rows(after.read(table.quarantine), "encounter_id") == [
            (9,)
        ]


def test_backdated_change_turns_noop_change_into_new_version(spark, export, warehouse):
    def record_change(*change):
        write_export(export, {hospital.PROVIDER_CHANGES: [change]})
        history_df = provider_changes.record_provider_history(
            spark, export, warehouse.location
        ).read(PROVIDER_HISTORY)
        return collect_sorted_rows(
            history_df.where("provider_id = 1"),
            "version_no",
            "provider_key",
            "credential",
            "valid_to",
        )

    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    assert record_change(1, 1, "A", "One", "MD", 1, 1, june) == [(1, 1, "MD", None)]
    expected = [(1, 1, "MD", may), (2, 4, None, june), (3, 5, "MD", None)]
    assert record_change(2, 1, "A", "One", None, 1, 1, may) == expected
    assert record_change(2, 1, "A", "One", None, 1, 1, may) == expected


def test_single_provider_change_rewrites_one_history_bucket(spark, export):
    before = provider_changes.record_provider_history(spark, export)
    write_export(
        export,
        {
            hospital.PROVIDER_CHANGES: [
                (1, 1, "A", "New", "MD", 1, 1, "2024-05-01 00:00")
            ]
        },
    )
    after = provider_changes.record_provider_history(spark, export, before.location)
    assert (
        len(changed_partitions(before, after, PROVIDER_HISTORY))
        == 1
        < len(after.partitions(PROVIDER_HISTORY))
    )


def test_older_change_in_later_batch_does_not_overwrite_newer_values(
    spark, warehouse, tmp_path
):
    for change_id, (name, month) in enumerate([("June", 6), ("January", 1)]):
        change = (change_id, 1, "A", name, "MD", 1, 1, datetime(2024, month, 1))
        batch_export = write_export(
            tmp_path / name, {hospital.PROVIDER_CHANGES: [change]}
        )
        after = provider_changes.apply_provider_changes(
            spark, batch_export, warehouse.location
        )
    assert collect_sorted_rows(
        after.read(schema.DIM_PROVIDER), "provider_id", "last_name"
    )[0] == (1, "June")


def test_key_repair_updates_only_unknown_keys_and_is_idempotent(spark, export):
    changes = [
        (1, 3, "C", "Six", "NP", 2, 1, "2024-05-01 00:00"),
        (2, 1, "A", "One", "MD", 2, 1, "2024-05-01 00:00"),
    ]
    write_export(
        export,
        {
            hospital.PROVIDER_CHANGES: changes,
            hospital.BILLING: [(9, 10, None, None, None, None)],
        },
    )
    before = load_warehouse(
        spark, export, options=LoadOptions(bridges=(), keep_unknown=True)
    )
    repaired = provider_changes.apply_provider_changes(spark, export, before.location)
    validate_constraints(repaired)

    columns = ("encounter_id", "specialty_key")
    old_keys, new_keys = (
        dict(collect_sorted_rows(snapshot.read(FACT_ENCOUNTERS), *columns))
        for snapshot in (before, repaired)
    )
    assert old_keys[10] == schema.UNKNOWN_KEY and new_keys == {**old_keys, 10: 2}
    assert collect_sorted_rows(
        repaired.read(schema.FACT_CLAIMS), "billing_id", "specialty_key"
    ) == [(1, 1), (2, 1), (3, 2), (9, 2)]
    replayed = provider_changes.apply_provider_changes(spark, export, before.location)
    assert replayed.folders["fact_encounters"] == repaired.folders["fact_encounters"]
    assert collect_sorted_rows(
        replayed.read(schema.DIM_PROVIDER)
    ) == collect_sorted_rows(repaired.read(schema.DIM_PROVIDER))


def test_refresh_age_groups_updates_only_age_columns(spark, warehouse):
    after = housekeeping.refresh_age_groups(spark, warehouse.location, date(2026, 3, 1))
    old_rows, new_rows = (
        collect_sorted_rows(snapshot.read(schema.DIM_PATIENT))
        for snapshot in (warehouse, after)
    )
    assert new_rows == [(*old_rows[0][:-2], 18, "18-34"), *old_rows[1:]]


def test_delete_encounters_cascades_to_bridges_and_preserves_last_surrogate_key(
    spark, warehouse
):
    delete_ids_df = create_df(
        spark, "encounter_id bigint", [(1,), (8,), (8,), (404,), (None,)]
    )
    after = housekeeping.delete_encounters(spark, warehouse.location, delete_ids_df)
    assert (
        collect_sorted_rows(after.read(FACT_ENCOUNTERS))
        == collect_sorted_rows(warehouse.read(FACT_ENCOUNTERS))[1:-1]
    )
    for bridge in schema.BRIDGES:
        assert set(collect_sorted_rows(after.read(bridge.table), "encounter_key")) == {
            (3,)
        }
    assert get_last_surrogate_key(after, FACT_ENCOUNTERS) == 8


def test_delete_encounters_rewrites_only_affected_partitions(spark, export):
    write_export(export, {hospital.ENCOUNTER_DIAGNOSES: [(8, 4, 1, 1), (9, 6, 1, 1)]})
    write_export(export, {hospital.ENCOUNTER_PROCEDURES: [(9, 4, 1, None)]})
    before = stage_load(spark, export, LoadOptions(measures=())).publish()
    after = housekeeping.delete_encounters(
        spark, before.location, create_df(spark, "encounter_id bigint", [(4,)])
    )
    for table in (FACT_ENCOUNTERS, schema.BRIDGE_DIAGNOSES, schema.BRIDGE_PROCEDURES):
        assert changed_partitions(before, after, table) == {"202402"}
    assert collect_sorted_rows(
        after.read(schema.BRIDGE_DIAGNOSES, [202402]), "encounter_key"
    ) == [(6,)]


def test_refresh_publishes_one_version_and_is_idempotent(spark, export, january):
    changes = [
        (1, 2, "B", "New", "DO", 1, 1, "2024-02-01 00:00"),
        (2, 1, "A", "Later", "MD", 2, 1, "2024-04-01 00:00"),
    ]
    write_export(
        export,
        {
            hospital.PROVIDER_CHANGES: changes,
            hospital.BILLING_FEED: [billing_message(1, 50, 4, "33.00", 1)],
        },
    )
    refreshed, replayed = (
        refresh_warehouse(spark, export, january.location, APRIL) for _ in range(2)
    )
    assert refreshed.version == january.version + 1 and revenue_by_encounter(
        refreshed
    ) == {1: (2, 120), 3: (1, 0), 4: (1, 33)}
    assert {(3, 2), (4, 1), (6, 1)} <= set(
        collect_sorted_rows(
            refreshed.read(FACT_ENCOUNTERS), "encounter_id", "specialty_key"
        )
    )
    assert all(
        collect_sorted_rows(refreshed.read(table))
        == collect_sorted_rows(replayed.read(table))
        for table in refreshed.tables.values()
    )


def test_storage_reclaim_retains_only_published_rows(spark, export):
    write_export(
        export, {hospital.BILLING_FEED: [billing_message(1, 1, 1, "75.00", 1)]}
    )
    inventory = collect_sorted_rows(
        housekeeping.warehouse_storage_reclaim(spark, export)
    )
    assert [row[1:4] for row in inventory] == [(4, 4, None), (3, 3, None), (8, 8, 115)]
    assert all(reclaimed > 0 for *_, reclaimed in inventory)
