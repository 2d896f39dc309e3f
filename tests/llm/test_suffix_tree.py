import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows
from wardstar.llm.corpus import DOCUMENTS, read
from wardstar.llm.jobs import text_probabilities
from wardstar.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_texts
from wardstar.sources.files import Folder

END = None
PHRASES = [
    "red fox runs far",
    "old fox sleeps",
    "Red fox runs far",
    "old dog runs home",
    "and",
    "or",
    "so",
]
TRAINING_TEXTS = [
    " ".join(random.Random(seed).choices(PHRASES, k=seed % 9)) for seed in range(300)
]
TRAINING_TEXTS += [f"and rare{seed % 30} so" for seed in range(40)] + [None]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model that evaluates one context at a time."""

    def __init__(self, texts):
        self.successors = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for length in range(len(history) + 1):
                    self.successors[history[len(history) - length :]][token] += 1
        self.tokens = self.successors[()]
        self.total = self.tokens.total()

    @staticmethod
    def steps(text):
        tokens = (END, *words_of(text), END)
        return [(tokens[max(i - 3, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    def probability(self, context, token):
        if not context:
            return (self.tokens[token] + 0.1) / (
                self.total + 0.1 * (len(self.tokens) + 1)
            )
        total = self.successors[context].total()
        backoff_prob = self.probability(context[1:], token)
        frequent_counts = {
            word: count
            for word, count in self.successors[context].items()
            if count >= 3
        }
        classes = [
            (count, self.probability(context[1:], word))
            for word, count in frequent_counts.items()
        ]
        classes.append(
            (
                total - sum(frequent_counts.values()),
                1 - sum(prob for _, prob in classes),
            )
        )
        divergence = sum(
            count * math.log(count / (total * prob)) for count, prob in classes if count
        )
        if not frequent_counts or divergence <= 0.5 * math.log(self.total) * len(
            frequent_counts
        ):
            return backoff_prob
        count = (
            frequent_counts.get(token) or classes[-1][0] * backoff_prob / classes[-1][1]
        )
        return (count + len(classes) * backoff_prob) / (total + len(classes))

    def root_figures(self, text):
        tokens = [token for _, token in self.steps(text)]
        base_score = sum(math.log10(self.probability((), token)) for token in tokens)
        return len(tokens), sum(token in self.tokens for token in tokens), base_score

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*step))
            for step, count in Counter(self.steps(text)).items()
        )


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(
        with_conflicting_columns(create_documents_df(spark, enumerate(TRAINING_TEXTS)))
    )


def test_scores_match_reference_on_typical_and_edge_case_rows(spark, tree):
    rows = [
        *enumerate(
            [*TRAINING_TEXTS[::9], *EDGE_CASE_TEXTS, "old fox runs home unseen far"]
        ),
        (None, "so"),
        (None, "so"),
    ]
    scores_df = score_texts(
        tree, with_conflicting_columns(create_documents_df(spark, rows))
    )
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert_same_rows(
        collect_rows(scores_df),
        [
            (doc_id, *reference.root_figures(text), reference.score(text))
            for doc_id, text in rows
        ],
    )


def test_probabilities_sum_to_one_and_uninformative_contexts_are_pruned(tree):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    for context in [
        (END,),
        ("fox",),
        ("old", "fox"),
        ("and", "red", "fox"),
        ("so", "or"),
    ]:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.tokens, "unknown"]
        ) == pytest.approx(1)
    assert (
        reference.probability(("old", "fox"), "sleeps")
        > 0.95
        > 0.5
        > reference.probability(("fox",), "sleeps")
    )
    assert 4 <= tree.levels[2].retained.count() < tree.levels[1].sequences.count() / 4


def test_learns_phrase_seen_three_times_among_millions_of_tokens(spark):
    phrase = "amber heron wades"
    text = when(col("id") < 3, phrase).otherwise("so " * 1000)
    tree = fit_suffix_tree(spark.range(3200).select(text.alias("text")))
    (row,) = score_texts(tree, create_documents_df(spark, [(1, phrase)])).collect()
    assert tree.train_tokens > 3_000_000 and row.score - row.base_score > 15


def test_scores_are_independent_of_broadcast_share_and_filter_size(spark, monkeypatch):
    monkeypatch.setattr("wardstar.llm.suffix_tree._MAX_FILTER_CELLS", 1)
    tree = fit_suffix_tree(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        SuffixTreeConfig(head_share=0.02),
    )
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    rows = list(enumerate([*TRAINING_TEXTS[::9], None, "old fox runs home unseen far"]))
    scores_df = score_texts(tree, create_documents_df(spark, rows))
    assert_same_rows(
        collect_rows(scores_df),
        [
            (doc_id, *reference.root_figures(text), reference.score(text))
            for doc_id, text in rows
        ],
    )


def test_scores_are_independent_of_batch_and_bucket_size(spark, monkeypatch):
    monkeypatch.setattr("wardstar.llm.suffix_tree._WAVE_BYTES", 600)
    monkeypatch.setattr("wardstar.llm.packed.BUCKET_KEYS", 40)
    tree = fit_suffix_tree(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        SuffixTreeConfig(head_share=0.02),
    )
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    rows = [
        *enumerate([*TRAINING_TEXTS[::8], None, "old fox runs home unseen far"]),
        *[(None, "and rare3 so")] * 2,
    ]
    scores_df = score_texts(tree, create_documents_df(spark, rows))
    assert_same_rows(
        collect_rows(scores_df),
        [
            (doc_id, *reference.root_figures(text), reference.score(text))
            for doc_id, text in rows
        ],
    )


def test_many_tail_buckets_do_not_cause_row_explosion(spark, monkeypatch):
    texts = [
        " ".join(f"w{n}" for n in random.Random(seed).sample(range(400), 40))
        for seed in range(200)
    ]
    docs_df = create_documents_df(spark, enumerate(texts)).coalesce(1)
    tree = fit_suffix_tree(docs_df, SuffixTreeConfig(max_context=0, head_share=1))
    output_row_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs_df).mapInArrow

    def counting_map_in_arrow(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                output_row_count.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", counting_map_in_arrow)
    monkeypatch.setattr("wardstar.llm.packed.BUCKET_KEYS", 40)
    monkeypatch.setattr(
        "wardstar.llm.suffix_tree._RETURNED_AT_ONCE", 100, raising=False
    )
    scores_df = score_texts(tree, docs_df).drop("score")
    reference = ReferenceSuffixTree(texts)
    assert_same_rows(
        collect_rows(scores_df),
        [(doc_id, *reference.root_figures(text)) for doc_id, text in enumerate(texts)],
    )
    assert 0 < output_row_count.value <= len(texts)


def test_only_tree_and_scores_remain_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "wardstar.sources.files.Folder", lambda session, _: Folder(session, tmp_path)
    )
    docs_df = create_documents_df(spark, enumerate(TRAINING_TEXTS))
    scores_df = score_texts(
        fit_suffix_tree(docs_df, SuffixTreeConfig(max_context=1, head_share=0.02)),
        docs_df,
    )
    remaining_datasets = sorted(
        folder.name.split("-")[1] for folder in tmp_path.iterdir()
    )
    assert remaining_datasets == [
        "retained",
        "scores",
        "sequences",
        "vocabulary",
    ] and scores_df.count() == len(TRAINING_TEXTS)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    tree = fit_suffix_tree(create_documents_df(spark, []))
    assert collect_rows(
        score_texts(tree, create_documents_df(spark, [(1, "a b")]))
    ) == [(1, 3, 0, 0, 0)]
    assert score_texts(tree, create_documents_df(spark, [])).collect() == []


def test_training_on_sample_excludes_held_out_split(spark, sample_export):
    texts = dict(collect_rows(read(spark, sample_export, DOCUMENTS), "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceSuffixTree(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scores = text_probabilities(spark, sample_export).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids and len(
        scores
    ) == len(texts)
    for row in scores:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.root_figures(texts[row.doc_id])
        )
        assert row.train_tokens == reference.total
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
