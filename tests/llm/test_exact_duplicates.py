from pathlib import Path

from pyspark.sql.functions import length

from tests.llm.texts import EDGE_CASE_TEXTS, document_rows
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_sorted_rows,
    write_export,
)
from wardstar.llm.corpus import DOCUMENTS
from wardstar.llm.exact_duplicates import LEDGER, duplicate_groups, ingest_documents
from wardstar.llm.jobs import exact_duplicate_groups
from wardstar.sources.readers import Export
from wardstar.sources.store import open_store


def write_documents(directory, rows):
    return write_export(directory, {DOCUMENTS: document_rows(rows)})


def test_deduplication_state_persists_across_runs(spark, tmp_path):
    corpus_dir = tmp_path / "with space"
    state_path = str(tmp_path / "state")

    def ingest_and_verify(rows):
        corpus = write_documents(corpus_dir, rows)
        groups_df = exact_duplicate_groups(spark, corpus, state_path)
        assert_same_rows(
            collect_rows(groups_df), run_reference_sql(exact_duplicate_groups, corpus)
        )

    ingest_and_verify(
        [
            *enumerate(EDGE_CASE_TEXTS, 500),
            (600, "Same"),
            (600, "Same"),
            (None, "Same"),
            (None, "alone"),
        ]
    )
    ingest_and_verify(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (7, "same"),
            (8, "Same "),
            *((n, "one") for n in range(1000, 1400)),
        ]
    )
    assert set(
        collect_rows(
            open_store(spark, state_path).read(LEDGER).where("doc_id >= 1000"),
            "original_id",
        )
    ) == {(503,)}
    assert list(Path(state_path).glob("_checkpoints/*/state/0/0/*.changelog"))


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    for rows in ([(1, "aa"), (2, "bb"), (3, "c")], [(4, "bb"), (5, "aa"), (6, "cc")]):
        corpus = write_documents(tmp_path, rows)
    stream_df = Export(spark, corpus, files_per_batch=1).stream(DOCUMENTS)
    groups_df = duplicate_groups(
        ingest_documents(stream_df, digest=lambda text: length(text).cast("string"))
    )
    expected = [(1, 5, 2), (2, 4, 2), (3, 3, 1), (4, 4, 2), (5, 5, 2), (6, 6, 1)]
    assert collect_sorted_rows(groups_df, "doc_id", "keep_id", "group_size") == expected
