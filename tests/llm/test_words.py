import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, words_of
from tests.support import collect_rows, collect_sorted_rows
from wardstar.llm.frames import sample_documents, sum_over_rows, exclude_documents
from wardstar.llm.words import (
    TEXT_BATCH_BYTES,
    iter_text_batches,
    text_sha256,
    iter_word_hashes,
    word_count,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00\x1c \t\n ", max_size=40), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes_per_text = [
        hashes.tolist() for _, hashes in iter_word_hashes(pa.array(texts, pa.string()))
    ]
    assert [len(hashes) for hashes in hashes_per_text] == [
        len(words_of(text)) for text in texts
    ]
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_per_text)
        for pair in zip(words_of(text), hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_batches_preserve_order_and_do_not_split_texts():
    texts = ["a" * (TEXT_BATCH_BYTES // 3), None, "b" * (2 * TEXT_BATCH_BYTES), "c"]
    batches = list(iter_text_batches(pa.array(texts)))
    assert len(batches) == 2
    assert [text.decode() for batch in batches for text in batch] == [
        text or "" for text in texts
    ]


def test_word_count_matches_reference_tokenizer(spark):
    counts_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count()
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(words_of(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_arrays_are_summed_over_all_partitions(spark):
    def accumulate(acc, batch):
        np.add.at(acc.ravel(), batch["id"].to_numpy() % acc.size, 1)

    assert (
        sum_over_rows(spark.range(9000, numPartitions=4), (3, 1000), accumulate) == 3
    ).all()


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (3, "e")]
    )
    sampled_rows = collect_rows(
        sample_documents(docs_df, docs_df.select("doc_id"), 9, seed=0), "doc_id", "text"
    )
    assert sorted(sampled_rows) == [(1, "b"), (2, "d"), (3, "e")]
    duplicate_ids_df = spark.range(3000).selectExpr("id div 3 AS doc_id")
    assert sample_documents(
        duplicate_ids_df, duplicate_ids_df, 50, seed=0
    ).count() in range(20, 51)


@pytest.mark.parametrize("limit, broadcast", [(1000, True), (100, False)])
def test_exclusion_list_is_broadcast_only_below_size_limit(
    strained, monkeypatch, limit, broadcast
):
    monkeypatch.setattr("wardstar.llm.frames.MAX_BROADCAST_BYTES", limit)
    docs_df = create_documents_df(
        strained, [(1, "a"), (1, "b"), (None, "b"), (None, None)]
    )
    filtered_df = exclude_documents(
        docs_df, docs_df.where("text = 'b'").withColumn("text_sha256", text_sha256())
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (1, "a"),
        (None, None),
    ]
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast
