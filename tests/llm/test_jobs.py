"""Contract tests that apply to every job, regardless of its algorithm."""

from functools import partial

import pytest
from pyspark.sql.functions import concat, expr

from tests.llm.texts import create_documents_df, prose
from tests.support import write_export
from wardstar.llm import jobs
from wardstar.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wardstar.session import run_concurrently

JOBS = [
    jobs.near_duplicates,
    jobs.exact_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.personal_data_spans,
    jobs.source_mix,
    jobs.text_probabilities,
    jobs.archived_pages,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.page_texts,
]
ITEM = prose(5000, 30)


def run_all(spark, corpus):
    def run_job(job):
        return sorted(job(spark, corpus).collect())

    return dict(
        zip(JOBS, run_concurrently(spark, [partial(run_job, job) for job in JOBS]))
    )


@pytest.fixture(scope="module")
def on_broken_bytes(spark, tmp_path_factory):
    """Return each job's results on synthetic, deliberately corrupted texts that end in an invalid UTF-8 byte."""
    corpus = write_export(
        tmp_path_factory.mktemp("broken"),
        {LABELS: [(0, 1), (1, 0)], BENCHMARK: [(1, ITEM, None)]},
    )
    texts = [
        prose(0),
        f"{prose(1)} {ITEM}",
        "Write to ann@example.com",
        "Write to ann@example.com",
    ]
    corrupted_text = concat("text", expr("string(unhex(concat('20F', doc_id + 5)))"))
    docs_df = create_documents_df(
        spark, [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    ).withColumn("text", corrupted_text)
    docs_df.write.parquet(f"{corpus}/documents.parquet")
    docs_df.selectExpr(
        "doc_id AS page_id", "text AS url", "text AS html"
    ).write.parquet(f"{corpus}/pages.parquet")
    return run_all(spark, corpus)


@pytest.mark.parametrize("job", JOBS)
def test_invalid_utf8_does_not_drop_rows(on_broken_bytes, job):
    assert [row[0] for row in on_broken_bytes[job]] == [0, 1, 2, 3]


def test_invalid_utf8_causes_no_missed_matches_or_false_duplicates(on_broken_bytes):
    def column_values(job, column):
        return [row[column] for row in on_broken_bytes[job]]

    assert column_values(jobs.benchmark_contamination, "contaminated") == [
        False,
        True,
        False,
        False,
    ]
    assert column_values(jobs.personal_data_spans, "n_email") == [0, 0, 1, 1]
    assert column_values(jobs.page_texts, "text")[-1] == "Write to ann@example.com �"
    assert (
        column_values(jobs.exact_duplicate_groups, "kept")
        == column_values(jobs.archived_pages, "intact")
        == [True] * 4
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    corpus = write_export(
        tmp_path,
        {DOCUMENTS: [], PAGES: [], LABELS: [(1, 1)], BENCHMARK: [(1, ITEM, None)]},
    )
    assert run_all(spark, corpus) == dict.fromkeys(JOBS, [])
