from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, run_reference_sql, collect_rows
from wardstar.llm.jobs import near_duplicates
from wardstar.llm.near_duplicates import SimilarityConfig, near_duplicate_groups

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(rows, threshold_percent):
    tokenised = [words_of(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenised
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), root, row[0] == root)
        for row, shingles, root in zip(rows, shingle_sets, min_ids)
    ]


def test_groups_match_brute_force_when_large_groups_span_many_blocks(spark):
    base_text = prose(0)
    chain = [prose(1, 200)]
    boundary_words = prose(2, 24).split()
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 2, step))
    texts = (
        [replace_random_words(base_text, seed % 5, seed) for seed in range(200)]
        + chain
        + [prose(seed) for seed in range(3, 30)]
    )
    texts += [" ".join(boundary_words[:length]) for length in (24, 21, 18)] + [
        base_text.upper(),
        "One Two",
        "one\ttwo",
        "one",
    ]
    rows = [
        (i * 7919 % 1009, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    rows += [
        rows[3],
        (rows[4][0], prose(99)),
        (None, base_text),
        (None, prose(98)),
        (-(2**62), chain[20]),
    ]

    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)),
        SimilarityConfig(85),
        block_shingles=4000,
    )
    assert_same_rows(collect_rows(groups_df, *COLUMNS), brute_force_groups(rows, 85))


def test_sample_groups_match_reference_sql(spark, sample_export):
    groups = collect_rows(near_duplicates(spark, sample_export))
    assert_same_rows(groups, run_reference_sql(near_duplicates, sample_export))
    assert not all(kept for *_, kept in groups)


def test_signature_collisions_are_binomial_and_exceed_match_threshold():
    config = SimilarityConfig(85)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (2000, 40), np.uint64)
    collisions = np.array(
        [
            np.equal(*config.signatures([union[:37], union[3:]])).sum()
            for union in unions
        ]
    )
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.5)
    assert collisions.std() == pytest.approx((128 * 0.85 * 0.15) ** 0.5, abs=0.3)
    assert 64 < config.min_collisions < collisions.min()


def test_rejects_threshold_too_low_for_signatures():
    assert SimilarityConfig(100).min_collisions == 128
    with pytest.raises(ValueError):
        SimilarityConfig(5)
