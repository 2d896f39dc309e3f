from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, collect_sorted_rows
from wardstar.llm.contamination import (
    SearchConfig,
    find_benchmark_matches,
    common_subsequence_weight,
    build_benchmark_indexes,
)
from wardstar.llm.corpus import BENCHMARK, DOCUMENTS, read
from wardstar.llm.jobs import benchmark_contamination
from wardstar.llm.latent_index import (
    PADDING,
    Passages,
    fit_latent_space,
    iter_passage_batches,
    to_term_ids,
)

# Synthetic benchmark items, and documents contaminated with them.
ITEMS = [prose(1000 + i, 12 + 2 * i) for i in range(30)]
QUESTION = "which river runs from glacier lake through granite valley past harbour town"
REWORDED = (
    "name the river that flows from glacier lake by way of granite valley to the coast"
)


def embed_passage(passage, seed):
    return f"{prose(seed, seed % 50 + 1)} {passage} {prose(-seed, 40)}"


TEXTS = {
    **{i: embed_passage(item, i) for i, item in enumerate(ITEMS)},
    **{
        100
        + i: embed_passage(
            replace_random_words(item, len(item.split()) // 4, i), i + 30
        )
        for i, item in enumerate(ITEMS)
    },
    **{200 + i: prose(200 + i, 300) for i in range(60)},
    **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    400: embed_passage(f"{REWORDED}? The Silver Tarn.", 1),
    401: embed_passage(f"{REWORDED}? Nobody knows.", 1),
    402: prose(402, 20_000)
    + " "
    + ITEMS[0].upper().replace(" ", " | ")
    + " "
    + ITEMS[1],
}


@pytest.fixture(scope="module")
def search(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*TEXTS.items(), (0, TEXTS[0]), (None, TEXTS[0])])
    )
    items = [(item_id, item, None) for item_id, item in enumerate(ITEMS)]
    items += [
        items[0],
        (50, QUESTION, "Silver Tarn"),
        (51, None, None),
        (52, "one", None),
        (None, prose(7777), None),
    ]
    benchmark_df = create_df(spark, BENCHMARK.schema, items)
    indexes = list(
        build_benchmark_indexes(
            docs_df, benchmark_df, SearchConfig(rank=64, block_bytes=8000)
        )
    )
    return indexes, collect_sorted_rows(
        find_benchmark_matches(docs_df, indexes), "doc_id", "item_id"
    )


def matched_items_by_doc(search_result):
    return {
        key: [item_id for doc_id, item_id in search_result[1] if doc_id == key]
        for key in [*TEXTS, None]
    }


def test_finds_leaked_items_across_index_blocks_without_false_positives(search):
    matches = matched_items_by_doc(search)
    assert (
        len(search[0]) == 2
        and matches[0] == [0, 0]
        and matches[None] == [0]
        and matches[402] == [0, 1]
    )
    assert all(matches[doc_id] == [doc_id] for doc_id in range(1, 30))
    assert not any(matches[doc_id] for doc_id in TEXTS if 200 <= doc_id < 400)


def test_loose_paraphrase_matches_only_when_answer_is_present(search):
    assert (matched_items_by_doc(search)[400], matched_items_by_doc(search)[401]) == (
        [50],
        [],
    )


def test_long_verbatim_ngram_matches_regardless_of_overlap_ratio(spark, search):
    words = ITEMS[29].split()
    leaks = [
        embed_passage(" ".join(words[start : start + 13]), start)
        for start in range(len(words) - 12)
    ]
    too_short = [
        embed_passage(" ".join(words[:12]), 1),
        " ".join(words[:7]),
        " ".join(words[7:14]),
    ]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(leaks + too_short)), search[0]
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (doc_id, 29) for doc_id in range(len(leaks))
    ]


def test_short_and_unsegmented_items_match_when_quoted_in_full(spark):
    # Synthetic questions, followed by texts that quote them and by near misses.
    items = [
        (1, "Who named the Silver Tarn?", "Orla"),
        (2, "哪条河从冰川湖流过花岗岩山谷到达港口小镇？", None),
        (3, "Is it so?", None),
    ]
    leaks = [
        embed_passage("“WHO named the silver-tarn” Orla", 1),
        "请问哪条河从冰川湖流过花岗岩山谷到达港口小镇呢。",
        "is it so",
    ]
    clean_texts = [
        "Who named the Silver Tarnish?",
        "哪条河从冰川湖流过花岗岩山谷到达大海？",
        embed_passage("is it so", 2),
        "Who named",
        "the Silver Tarn",
    ]
    docs_df = create_documents_df(spark, enumerate([*leaks, *clean_texts, None], 1))
    matches_df = find_benchmark_matches(
        docs_df,
        build_benchmark_indexes(docs_df, create_df(spark, BENCHMARK.schema, items)),
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "overlap", "answer_found"
    ) == [(n, n, 1, True) for n in (1, 2, 3)]


def test_single_pass_and_multi_pass_searches_return_same_matches(spark, search):
    docs_df = create_documents_df(spark, TEXTS.items())
    single_pass_df = find_benchmark_matches(docs_df, search[0])
    multi_pass_df = find_benchmark_matches(docs_df, search[0], pass_bytes=1)
    assert collect_sorted_rows(single_pass_df) == collect_sorted_rows(multi_pass_df)
    assert [
        len({file.rpartition("/")[0] for file in df.inputFiles()})
        for df in (single_pass_df, multi_pass_df)
    ] == [1, 2]


def test_finds_excerpts_at_any_offset_of_long_item(spark):
    words = prose(9000, 20_000).split()
    excerpts = [
        " ".join(words[start:][:50]) for start in (0, 7, 4321, 10_000, 15_555, 19_950)
    ]
    leaks = [
        *(embed_passage(excerpt, seed) for seed, excerpt in enumerate(excerpts)),
        replace_random_words(" ".join(words), 2000),
    ]
    docs_df = create_documents_df(
        spark, enumerate([*leaks, *(prose(seed, 300) for seed in range(60))])
    )
    benchmark_df = create_df(spark, BENCHMARK.schema, [(1, " ".join(words), None)])
    matches_df = find_benchmark_matches(
        docs_df, build_benchmark_indexes(docs_df, benchmark_df)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (doc_id, 1) for doc_id in range(len(leaks))
    ]


def test_recall_against_brute_force_alignment(search):
    doc_ids = [doc_id for doc_id in TEXTS if doc_id < 300]
    ((_, passages),) = iter_passage_batches(
        pa.array([TEXTS[doc_id] for doc_id in doc_ids])
    )
    expected = {
        (doc_id, item_id)
        for index in search[0]
        for item_idx, item_id in enumerate(index.item_ids)
        for text_idx, doc_id in enumerate(doc_ids)
        if index.check(item_idx, passages.words_of(text_idx))
    }
    actual = {
        (doc_id, item_id)
        for doc_id in doc_ids
        for item_id in matched_items_by_doc(search)[doc_id]
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) >= 55


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=8),
    st.lists(st.integers(1, 4), max_size=8),
)
def test_common_subsequence_weight_is_maximal(left, right):
    @cache
    def max_weight(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            max_weight(i + 1, j),
            max_weight(i, j + 1),
            max_weight(i + 1, j + 1) + left[i] * (left[i] == right[j]),
        )

    assert common_subsequence_weight(
        np.array(left), np.array(left, float), np.array(right)
    ) == max_weight(0, 0)


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [prose(seed % 6, 20) + f" own{seed}" for seed in range(40)]
    passages = Passages.of([text.encode() for text in texts])
    vocabulary = np.unique(to_term_ids(passages.words))
    idf = (np.arange(PADDING + 1) < PADDING).astype(np.float32)
    weighted_df = create_documents_df(spark, enumerate(texts)).select(
        "text", lit(1.0).alias("weight")
    )
    basis = fit_latent_space(
        weighted_df, idf, vocabulary, rank=6, power_iterations=1, seed=0
    ).vectors[1:]
    matrix = (passages.terms()[:, :, None] == vocabulary).sum(axis=1)
    assert (
        np.square(matrix @ basis).sum()
        > 0.99 * np.square(np.linalg.svd(matrix, compute_uv=False)[:6]).sum()
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_export):
    items = [
        text for (text,) in collect_rows(read(spark, sample_export, BENCHMARK), "text")
    ]
    docs = collect_rows(read(spark, sample_export, DOCUMENTS), "doc_id", "text")
    flags = dict(
        collect_rows(
            benchmark_contamination(spark, sample_export), "doc_id", "contaminated"
        )
    )
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in docs
    } and any(flags.values())
