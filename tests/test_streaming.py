"""Tests that streams match batch results regardless of micro-batch boundaries, input order, restarts and replays."""

import random
from functools import partial

import pytest

from tests import hospitals
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    sql_rows,
    write_export,
)
from wardstar.session import run_concurrently
from wardstar.sources.hospital import (
    BILLING,
    BILLING_FEED,
    ENCOUNTERS,
    PROVIDER_CHANGES,
)
from wardstar.sources.readers import Export
from wardstar.sources.store import open_store
from wardstar.streaming import claims, encounters, loads
from wardstar.streaming.sink import run_stream

STREAMED_TABLES = {
    loads.stream_fact_append: [ENCOUNTERS],
    loads.stream_late_billing_upsert: [BILLING_FEED],
    loads.stream_encounters_and_claims: [ENCOUNTERS, BILLING, BILLING_FEED],
    loads.stream_provider_history: [PROVIDER_CHANGES],
    claims.stream_claim_intake: [BILLING_FEED],
    claims.stream_unbilled_encounters: [ENCOUNTERS, BILLING],
    encounters.stream_monthly_encounters: [ENCOUNTERS],
    encounters.stream_readmission_alerts: [ENCOUNTERS],
}


def delete_last_checkpoint_commit(location):
    """Simulate a crash after a micro-batch is published but before Spark commits it to the checkpoint."""
    (commits_dir,) = location.glob("_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_interrupted(spark, job, folder):
    """Stream a third of the shuffled rows, simulate a crash, then restart with the rest as two more micro-batches."""
    tables = hospitals.make_messy_hospital_tables()
    shuffled_tables = {
        table: random.Random(5).sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[job]
    }
    static_tables = {
        table: rows for table, rows in tables.items() if table not in shuffled_tables
    }
    export = Export(
        spark, write_export(folder / "export", static_tables), files_per_batch=1
    )
    location = folder / "store"

    def write_batch(batch_index):
        write_export(
            export.folder,
            {table: rows[batch_index::3] for table, rows in shuffled_tables.items()},
        )

    write_batch(0)
    job(spark, export, str(location))
    delete_last_checkpoint_commit(location)
    write_batch(1)
    write_batch(2)
    return collect_sorted_rows(job(spark, export, str(location)))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    runs = [
        partial(run_interrupted, spark, job, tmp_path_factory.mktemp(job.__name__))
        for job in STREAMED_TABLES
    ]
    return dict(zip(STREAMED_TABLES, run_concurrently(spark, runs)))


@pytest.mark.parametrize(
    "job",
    [
        loads.stream_late_billing_upsert,
        loads.stream_encounters_and_claims,
        loads.stream_provider_history,
        claims.stream_claim_intake,
        claims.stream_unbilled_encounters,
        encounters.stream_monthly_encounters,
    ],
)
def test_interrupted_stream_matches_reference_sql(results, messy_export, job):
    assert_same_rows(results[job], run_reference_sql(job, messy_export))


def test_streamed_facts_get_unique_consecutive_surrogate_keys(results, messy_export):
    actual = results[loads.stream_fact_append]
    expected = run_reference_sql(loads.stream_fact_append, messy_export)
    assert_same_rows([row[1:] for row in actual], [row[1:] for row in expected])
    assert [row[0] for row in actual] == list(range(1, len(expected) + 1))


def test_each_readmitted_stay_gets_one_alert_with_valid_return_encounter(
    results, messy_export
):
    alerts = results[encounters.stream_readmission_alerts]
    readmitted_sql = "SELECT encounter_id, patient_id, discharge_date FROM $flagged_stays WHERE readmitted"
    assert_same_rows(
        [alert[:3] for alert in alerts], sql_rows(messy_export, readmitted_sql)
    )
    readmission_pairs = set(
        sql_rows(messy_export, "SELECT encounter_id, return_id FROM $stay_returns")
    )
    assert {(alert[0], alert[3]) for alert in alerts} <= readmission_pairs


def test_encounter_and_billing_streams_can_write_to_same_warehouse_concurrently(
    spark, messy_export, tmp_path
):
    tables = hospitals.make_messy_hospital_tables()
    location = str(tmp_path / "store")
    encounter_rows = tables.pop(ENCOUNTERS)
    export = write_export(
        tmp_path / "export", {**tables, ENCOUNTERS: encounter_rows[::2]}
    )
    loads.stream_fact_append(spark, export, location)
    write_export(export, {ENCOUNTERS: encounter_rows[1::2]})
    streams = (loads.stream_fact_append, loads.stream_late_billing_upsert)
    run_concurrently(
        spark, [partial(stream, spark, export, location) for stream in streams]
    )
    totals = collect_sorted_rows(
        loads.stream_late_billing_upsert(spark, export, location)
    )
    assert_same_rows(
        totals, run_reference_sql(loads.stream_late_billing_upsert, messy_export)
    )


def test_state_store_is_disk_backed_without_changing_session_config(
    spark, clinic_export, tmp_path
):
    claims.stream_unbilled_encounters(spark, clinic_export, str(tmp_path))
    assert list(tmp_path.glob("_checkpoints/*/state/0/0/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def append(draft, batch):
    draft.append(BILLING, batch)


def test_batch_is_retried_after_write_conflict(spark, clinic_export):
    def append_with_write_conflict(draft, batch):
        append(draft, batch)
        if not draft.has(ENCOUNTERS):
            open_store(spark, draft.location).edit().create(ENCOUNTERS).publish()

    stream = Export(spark, clinic_export).stream(BILLING)
    store = run_stream(
        stream, open_store(spark), "claims", append_with_write_conflict, None
    )
    assert (
        store.version == 2
        and store.has(ENCOUNTERS)
        and store.read(BILLING).count() == 3
    )


def test_batch_failing_after_write_is_not_published_and_applies_exactly_once_on_restart(
    spark, clinic_export, tmp_path
):
    def append_and_fail(draft, batch):
        append(draft, batch)
        raise ConnectionError("the cluster went away")

    stream = Export(spark, clinic_export).stream(BILLING)
    store = open_store(spark, str(tmp_path))
    with pytest.raises(Exception, match="the cluster went away"):
        run_stream(stream, store, "claims", append_and_fail, None)
    assert not open_store(spark, str(tmp_path)).has(BILLING)
    assert run_stream(stream, store, "claims", append, None).read(BILLING).count() == 3


def test_stream_reprocesses_input_after_full_reload(spark, clinic_export, tmp_path):
    stream = Export(spark, clinic_export).stream(BILLING)
    initial_store = run_stream(
        stream, open_store(spark, str(tmp_path)), "claims", append, None
    )
    assert (
        run_stream(stream, initial_store, "claims", append, None).version
        == initial_store.version
    )
    assert (
        run_stream(stream, initial_store.start_over().publish(), "claims", append, None)
        .read(BILLING)
        .count()
        == 3
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    pending_rows = hospitals.make_clinic_tables()[BILLING]
    export = Export(
        spark, write_export(tmp_path / "export", {BILLING: [pending_rows.pop()]})
    )

    def append_and_write_next_file(draft, batch):
        append(draft, batch)
        write_export(export.folder, {BILLING: [pending_rows.pop()]})

    store = open_store(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="pop from empty list"):
        run_stream(
            export.stream(BILLING),
            store,
            "claims",
            append_and_write_next_file,
            every="100 milliseconds",
        )
    assert collect_sorted_rows(
        open_store(spark, store.location).read(BILLING), "billing_id"
    ) == [(2,), (3,)]


def test_missing_export_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Export(spark, str(tmp_path / "mistyped")).stream(BILLING)
