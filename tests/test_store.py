"""Tests for store publishing, partitioning, source readers and catalog registration."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import copy_store, create_df, collect_sorted_rows
from wardstar.session import run_concurrently
from wardstar.sources import catalog, hospital
from wardstar.sources.catalog import register_tables
from wardstar.sources.files import create_scratch_folder, scratch_scope
from wardstar.sources.readers import FORMAT_OPTIONS, Export, CatalogSource, open_source
from wardstar.sources.store import Draft, open_store
from wardstar.sources.table import Field, Partitioning, Table

NOTES = Table(
    "notes",
    "It's a note.",
    (Field("id", "bigint"), Field("text", "string"), Field("n", "int", default="0")),
)
VISITS = Table(
    "visits",
    "Visits by month.",
    (Field("id", "bigint"), Field("day", "date"), Field("text", "string")),
    partitioning=Partitioning.by_month("month", "day"),
)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def store(spark, tmp_path):
    visits_df = create_df(
        spark,
        VISITS.schema,
        [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, FEBRUARY, "c"), (4, None, "d")],
    )
    draft = open_store(spark, str(tmp_path / "a store")).edit()
    return draft.replace(NOTES, spark.range(2)).replace(VISITS, visits_df).publish()


def test_conform_matches_columns_by_name_and_defaults_only_missing_columns(spark):
    assert collect_sorted_rows(
        NOTES.conform(create_df(spark, "other int, id int", [(5, 1)]))
    ) == [(1, None, 0)]
    assert collect_sorted_rows(
        NOTES.conform(create_df(spark, "n int, text string, id int", [(None, "x", 1)]))
    ) == [(1, "x", None)]
    with pytest.raises(ValueError, match="needs a value for id"):
        NOTES.conform(create_df(spark, "text string", []))


def test_draft_is_isolated_until_published_and_old_versions_stay_readable(spark, store):
    draft = store.edit().replace(NOTES, spark.range(5)).clear(VISITS)
    assert open_store(spark, store.location).folders == store.folders
    draft.publish()
    latest_store = open_source(spark, store.location)
    assert (latest_store.read(NOTES).count(), latest_store.read(VISITS).count()) == (
        5,
        0,
    )
    assert (store.read(NOTES).count(), store.read(VISITS).count()) == (2, 4)


def test_second_concurrent_writer_fails_to_publish(spark, store):
    first_draft = store.edit().clear(NOTES)
    second_draft = store.edit().clear(VISITS)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert open_store(spark, store.location).folders == first_draft.folders


@pytest.mark.parametrize("broadcast_keys", [2, 3], ids=["shuffled", "broadcast"])
def test_merge_rewrites_only_affected_partitions(
    spark, store, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("wardstar.sources.store.MAX_BROADCAST_KEYS", broadcast_keys)
    changes = [
        (2, FEBRUARY, "new", False),
        (3, FEBRUARY, None, True),
        (5, FEBRUARY, "e", False),
    ]
    changes = create_df(spark, f"{VISITS.schema}, gone boolean", changes)
    merged = store.edit().merge(VISITS, changes, delete_when="gone").publish()
    assert collect_sorted_rows(merged.read(VISITS), "id", "text") == [
        (1, "a"),
        (2, "new"),
        (4, "d"),
        (5, "e"),
    ]
    assert [folder.rpartition("/")[2] for folder in merged.unused_folders()] == [
        "month=202402"
    ]


@pytest.mark.parametrize("blocks", [0, 100], ids=["scattered", "compact"])
def test_large_merge_shuffles_existing_rows_only_when_keys_are_scattered(
    strained, store, monkeypatch, capsys, blocks
):
    monkeypatch.setattr("wardstar.sources.store.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        "wardstar.operators.relational.MAX_BROADCAST_BLOCKS", blocks, raising=False
    )
    original_write = Draft._write
    monkeypatch.setattr(
        Draft,
        "_write",
        lambda draft, table, df: df.explain() or original_write(draft, table, df),
    )
    changes = create_df(
        strained, VISITS.schema, [(2, FEBRUARY, "new"), (5, FEBRUARY, "e")]
    )
    merged = open_store(strained, store.location).edit().merge(VISITS, changes)
    assert ("hashpartitioning(id" in capsys.readouterr().out) == (blocks == 0)
    assert collect_sorted_rows(merged.read(VISITS), "id", "text") == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
        (4, "d"),
        (5, "e"),
    ]


def test_compaction_preserves_rows(spark, store):
    visit_df = create_df(spark, VISITS.schema, [(5, JANUARY, "e")])
    draft = store.edit().append(NOTES, spark.range(2, 4)).append(VISITS, visit_df)
    rows_before = [collect_sorted_rows(draft.read(table)) for table in (NOTES, VISITS)]
    draft.compact(NOTES).compact(VISITS)
    assert [
        collect_sorted_rows(draft.read(table)) for table in (NOTES, VISITS)
    ] == rows_before
    assert len(draft.folders["notes"]) == 1 and draft.partitions(VISITS) == {
        0: 1,
        202401: 1,
        202402: 1,
    }


def test_cleanup_preserves_retained_versions_open_drafts_and_files_from_other_runs(
    spark, store, tmp_path
):
    merged = (
        store.edit()
        .merge(VISITS, create_df(spark, VISITS.schema, [(5, JANUARY, "e")]))
        .publish()
    )
    open_draft = merged.edit().replace(NOTES, spark.range(7))
    assert (
        not +merged.remove_own_unused_folders(keep_versions=2)
        and store.read(VISITS).count() == 4
    )

    other_run_store = copy_store(merged, tmp_path / "copy")
    assert (
        not +other_run_store.remove_own_unused_folders(keep_versions=1)
        and len(other_run_store.unused_folders()) == 2
    )

    assert list(+merged.remove_own_unused_folders(keep_versions=1)) == ["visits"]
    assert not +merged.remove_own_unused_folders(keep_versions=1)
    assert (
        spark.read.parquet(merged.root.uri("visits")).count()
        == merged.read(VISITS).count()
        == 5
    )
    assert open_draft.publish().read(NOTES).count() == 7


def test_catalog_exposes_single_version_with_comments_and_statistics(spark, store):
    namespace = register_tables(store, [NOTES, VISITS])
    updated_store = (
        store.edit()
        .merge(VISITS, create_df(spark, VISITS.schema, [(5, JANUARY, "e")]))
        .publish()
    )
    updated_store.edit().append(
        VISITS, create_df(spark, VISITS.schema, [(6, JANUARY, "unpublished")])
    )
    assert register_tables(updated_store, [NOTES, VISITS]) == namespace

    assert collect_sorted_rows(
        CatalogSource(spark, namespace).read(VISITS)
    ) == collect_sorted_rows(updated_store.read(VISITS))
    version, (notes_entry, _) = spark.table(f"{namespace}.current_version").first()
    details = dict(
        collect_sorted_rows(
            spark.sql(f"DESCRIBE EXTENDED {namespace}.{notes_entry}"),
            "col_name",
            "data_type",
        )
    )
    assert details["Comment"] == NOTES.comment and details["Statistics"].endswith(
        " 2 rows"
    )
    assert spark.catalog.getTable(f"{namespace}.notes").description == NOTES.comment
    assert version == 2 and spark.sql(f"SHOW TABLES IN {namespace}").count() == 5
    assert store.read(VISITS).count() == 4


@pytest.mark.parametrize(
    "step, calls",
    [("_add_entry", 1), ("_set_view", 1), ("_set_view", 2), ("_set_view", 3)],
)
def test_catalog_version_switch_is_atomic_when_any_step_fails(
    spark, store, monkeypatch, step, calls
):
    namespace = register_tables(store, [NOTES, VISITS])
    original_step = getattr(catalog, step)
    allowed_calls = iter(range(calls))

    def fail_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise ConnectionError("the catalog went away")
        original_step(*args)

    def count_visible_rows():
        return [
            spark.table(f"{namespace}.{table.name}").count()
            for table in (NOTES, VISITS)
        ]

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalog, step, fail_after_allowed_calls)
        store.start_over().replace(NOTES, spark.range(5)).clear(VISITS).publish()
    assert count_visible_rows() == ([5, 0] if calls > 1 else [2, 4])
    open_store(spark, store.location).edit().append(NOTES, spark.range(1)).publish()
    assert count_visible_rows() == [6, 0]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
@pytest.mark.parametrize(
    "table",
    [hospital.DIAGNOSIS_CODES, hospital.BILLING_FEED, hospital.ENCOUNTER_PROCEDURES],
)
def test_non_parquet_exports_round_trip_losslessly(
    strained, messy_export, tmp_path, table, file_format
):
    df = Export(strained, messy_export).read(table)
    lossless_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    writer = df.write.options(**FORMAT_OPTIONS[file_format], **lossless_options)
    writer.save(str(tmp_path / f"{table.name}.{file_format}"), file_format)
    assert collect_sorted_rows(
        Export(strained, str(tmp_path), file_format).read(table)
    ) == collect_sorted_rows(df)


def test_read_fails_on_malformed_record(spark, tmp_path):
    # The id is deliberately corrupted for this test.
    (tmp_path / "specialties.csv").write_text(
        "specialty_id,specialty_name,specialty_code\none,Heart,H\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        Export(spark, str(tmp_path), "csv").read(hospital.SPECIALTIES).collect()


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    folder = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.is_dir() and folder.parent == Path(
        checkpoint_dir.removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def create_folder():
        return Path(create_scratch_folder(spark, "test").removeprefix("file:"))

    existing_folder = create_folder()
    with scratch_scope():
        scoped_folders = [create_folder(), *run_concurrently(spark, [create_folder])]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert (
        existing_folder.is_dir()
        and create_folder().is_dir()
        and not any(folder.exists() for folder in scoped_folders)
    )
