import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows
from wardstar.llm.corpus import DOCUMENTS, held_out, read
from wardstar.llm.jobs import document_languages
from wardstar.llm.language import fit_language_model, identify_language
from wardstar.sources.readers import DataFrameSource

# Syllables for each synthetic language.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung eit ach zu ö ver ge".split(),
    "cc": "ли на ко ст ве ор ду".split(),
}


def text_in(language, seed, n_words=60):
    return prose(seed, n_words, LANGUAGES[language])


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 3
    rows = [
        (doc_id, text_in(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, text_in("aa", 0), "aa"),
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, "unlabelled", None),
    ]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows)), max_training_rows=70
    )


def test_training_sample_keeps_rare_languages_and_drops_those_without_letters(model):
    assert model.languages == tuple(LANGUAGES)
    for language in LANGUAGES:
        assert {
            model.identify(text_in(language, seed, 8))[0] for seed in range(1000, 1020)
        } == {language}


def test_regularisation_produces_sparse_weights(model):
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.8 * np.count_nonzero(model.idf < model.idf.max()) * len(LANGUAGES)
    )


def test_prediction_uses_full_text(model):
    assert model.identify(text_in("aa", 1, 5) + " " + text_in("bb", 2, 3000))[0] == "bb"


def test_handles_edge_case_texts(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, "12 + 3 😀"]))
    )
    predictions = dict(collect_rows(docs_df.select("doc_id", identify_language(model))))
    assert [
        doc_id
        for doc_id, prediction in sorted(predictions.items())
        if prediction == ("und", 0)
    ] == [0, 1, 2, 6]
    assert all(
        predictions[doc_id].language in LANGUAGES
        and 0 < predictions[doc_id].probability <= 1
        for doc_id in (3, 4, 5)
    )


def test_handles_empty_training_set(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_language_model(empty_df)
    assert model.identify("some text") == ("und", 0)
    assert empty_df.select(identify_language(model)).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_export):
    docs_df = read(spark, larger_export, DOCUMENTS)
    masked_df = docs_df.withColumn(
        "lang", when(held_out(5), "hidden").otherwise(col("lang"))
    )
    predictions_df = (
        document_languages(spark, DataFrameSource(spark, {DOCUMENTS.name: masked_df}))
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(score)"
    ).first()
    assert accuracy > 0.97 and confidence == pytest.approx(accuracy, abs=0.02)
