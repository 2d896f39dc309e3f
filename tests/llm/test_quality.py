from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from wardstar.llm.corpus import LABELS, read
from wardstar.llm.jobs import quality_scores
from wardstar.llm.quality import QualityModel, fit_quality_model, quality_score
from wardstar.sources.readers import Export, DataFrameSource


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = QualityModel(
        None, None, 0.3, rng.normal(size=9), rng.normal(0, 0.5, (9, 4))
    )
    indices = np.array([0, 2, 3, 7])
    values = rng.normal(size=4)
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(zip(indices, values), 2)
    )
    expected = 1 / (1 + np.exp(-(0.3 + model.weights[indices] @ values + pairwise_sum)))
    assert model.probability(indices, values) == pytest.approx(expected)


def test_model_learns_nonlinear_feature_interaction(spark):
    rows = [
        (n, ("recipe", "invoice")[n % 2], None, ("blog", "shop")[n // 2 % 2])
        for n in range(80)
    ]
    labels = {doc_id: int(doc_id % 4 in (0, 3)) for doc_id in range(80)}
    docs_df = create_documents_df(spark, rows)
    metadata = [col("source")]
    model = fit_quality_model(
        docs_df, create_df(spark, LABELS.schema, labels.items()), metadata
    )
    scores = collect_rows(
        docs_df.select("doc_id", quality_score(model, "text", metadata))
    )
    assert {doc_id: round(score) for doc_id, score in scores} == labels


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, larger_export
):
    labels_df = read(spark, larger_export, LABELS)
    scores = sorted(collect_rows(quality_scores(spark, larger_export)))
    true_labels = dict(collect_rows(labels_df))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert outcomes.count((1, 1)) >= 0.97 * sum(label for label, _ in outcomes)
    assert outcomes.count((0, 0)) >= 0.85 * sum(1 - label for label, _ in outcomes) > 0

    held_out_ids = [doc_id for doc_id, held_out, *_ in scores if held_out]
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(col("doc_id").isin(held_out_ids).cast("int") - col("quality"))
    )
    corpus = DataFrameSource(
        spark,
        {LABELS.name: flipped_labels_df.repartition(3)},
        Export(spark, larger_export),
    )
    assert sorted(collect_rows(quality_scores(spark, corpus))) == scores


def test_edge_case_rows_get_valid_probabilities(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, prose(1)),
        (10, prose(1)),
        (None, prose(2)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    labels_df = create_df(
        spark,
        LABELS.schema,
        [(0, 0), (1, 0), (5, 0), (10, 1), (10, 1), (3, None), (None, 1), (99, 1)],
    )
    scores = collect_rows(
        docs_df.select("doc_id", quality_score(fit_quality_model(docs_df, labels_df)))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] < 0.3 < dict(scores)[10]


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(create_documents_df(spark, []), LABELS.empty(spark))
    assert collect_rows(
        create_documents_df(spark, [(1, "a"), (2, None)]).select(quality_score(model))
    ) == [(0.5,), (0.5,)]
    assert create_documents_df(spark, []).select(quality_score(model)).collect() == []
