import re
from collections import Counter

import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, collect_rows, collect_sorted_rows
from wardstar.llm.corpus import DOCUMENTS
from wardstar.llm.jobs import source_mix
from wardstar.llm.mixing import allocate_word_budget, build_mixture
from wardstar.sources.readers import DataFrameSource

SOURCES = (
    ["web"] * 150 + ["Books"] * 30 + ["éditions"] * 2 + ["code"] * 12 + [None] * 20
)
ROWS = [
    (doc_id, prose(doc_id, 5 + doc_id % 40), None, source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [(900 + i, text, None, "web") for i, text in enumerate(EDGE_CASE_TEXTS[:5])]
ROWS += [ROWS[0], ROWS[160], (None, prose(1), None, "web"), (950, None, None, "silent")]


def reference_targets(sizes, weights):
    """Allocate the word budget by weight, capping each source at three epochs and redistributing the excess."""
    capped = set()
    while True:
        words_per_weight = (
            sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        ) / sum(weights[s] for s in sizes.keys() - capped)
        over_cap = {
            source
            for source in sizes
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], words_per_weight * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_each_source_meets_its_word_budget_regardless_of_partitioning(spark):
    result_df = source_mix(
        spark,
        DataFrameSource(spark, {DOCUMENTS.name: create_documents_df(spark, ROWS)}),
    )
    mix_rows = collect_sorted_rows(result_df)
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words_of(text))
    weights = dict(
        zip(["Books", "code", "silent", "web", "éditions", None], [1, 2, 3] * 2)
    )

    assert len(mix_rows) == len(ROWS)
    for source, expected in reference_targets(sizes, weights).items():
        source_rows = [row[1:5] for row in mix_rows if row[5] == source]
        assert all(
            (size, target) == (sizes[source], pytest.approx(expected))
            for _, size, target, _ in source_rows
        )
        assert abs(sum(allocated for *_, allocated in source_rows) - expected) <= 0.5
        epochs = [allocated / size for size, *_, allocated in source_rows if size] or [
            0
        ]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    assert (
        collect_sorted_rows(
            source_mix(
                other_session,
                DataFrameSource(
                    other_session,
                    {DOCUMENTS.name: create_documents_df(other_session, ROWS[::-1])},
                ),
            )
        )
        == mix_rows
    )


def test_mixture_repeats_documents_and_truncates_last_at_word_boundary(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    docs_df = create_documents_df(
        spark,
        [(1, "a  b\nc d", None, "small"), (2, long_text, None, "large"), (3, "e")],
    )
    weights_df = create_df(
        spark, "source string, weight bigint", [("small", 11), ("large", 29_995)]
    )
    mixture_df = build_mixture(
        allocate_word_budget(with_conflicting_columns(docs_df), weights_df)
    )
    assert collect_sorted_rows(mixture_df, "doc_id", "epoch", "n_words", "text") == [
        (1, 1, 4, "a  b\nc d"),
        (1, 2, 4, "a  b\nc d"),
        (1, 3, 3, "a  b\nc"),
        (2, 1, 29_995, long_text[: 5 * 29_995 - 1]),
    ]
    assert set(collect_rows(mixture_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }
