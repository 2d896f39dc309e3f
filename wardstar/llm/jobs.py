"""Jobs that apply each operator to the full tables of a corpus folder, returning one result row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from wardstar.llm import (
    contamination,
    exact_duplicates,
    language,
    mixing,
    personal_data,
    quality,
    suffix_tree,
    warc,
)
from wardstar.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, held_out, read
from wardstar.llm.html_text import main_text
from wardstar.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from wardstar.llm.words import text_sha256
from wardstar.operators.relational import join_null_safe
from wardstar.sources.files import create_scratch_folder
from wardstar.sources.readers import Export, Source, open_file_source

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model to the labels and return its score column, using log2-bucketed length as metadata."""
    metadata = [floor(log2(coalesce("n_chars", length("text"))))]
    return quality.quality_score(
        quality.fit_quality_model(docs, labels, metadata), "text", metadata
    )


def quality_scores(spark: SparkSession, corpus: Source) -> DataFrame:
    """Score every document from 0 to 1 with a model trained on the labels of 80% of the documents."""
    docs = read(spark, corpus, DOCUMENTS)
    score = fit_and_score_quality(docs, read(spark, corpus, LABELS).where(~held_out(5)))
    scored = docs.select("doc_id", held_out(5).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def page_texts(spark: SparkSession, corpus: Source) -> DataFrame:
    """Extract each page's main text, with boilerplate removed, and its length in code points."""
    texts = read(spark, corpus, PAGES).select(
        "page_id", "url", main_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def archived_pages(
    spark: SparkSession, corpus: Source, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in `folder`, deduplicating payloads, then read back and list the pages."""
    folder = folder or create_scratch_folder(spark, "archives")
    warc.write_archives(warc.build_page_chunks(read(spark, corpus, PAGES)), folder)
    return warc.list_pages(warc.read_chunks(spark, folder)).drop("record_id")


def personal_data_spans(spark: SparkSession, corpus: Source) -> DataFrame:
    """Sanitise every document, and report its entity counts by kind and all spans as `kind:start:end`.

    `base_sha256` hashes only the entity spans, which do not depend on the rest of the corpus.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    entity_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.TERM_KIND
    )
    return personal_data.sanitise(read(spark, corpus, DOCUMENTS)).select(
        "doc_id",
        *map(count_spans, personal_data.ENTITY_TYPES),
        sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitised_text",
    )


def near_duplicates(
    spark: SparkSession, corpus: Source, percent: int = 85
) -> DataFrame:
    """Group documents whose five-word shingles are at least `percent` similar, keeping each group's smallest id."""
    return near_duplicate_groups(
        read(spark, corpus, DOCUMENTS), SimilarityConfig(percent)
    ).drop("text_sha256")


def benchmark_contamination(spark: SparkSession, corpus: Source) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matched items and the best match's metrics."""
    docs = read(spark, corpus, DOCUMENTS)
    indexes = contamination.build_benchmark_indexes(
        docs, read(spark, corpus, BENCHMARK)
    )
    matches_by_doc = (
        contamination.find_benchmark_matches(docs, indexes)
        .distinct()
        .groupBy("doc_id", "text_sha256")
    )
    match_summary = matches_by_doc.agg(
        count("*").alias("n_items"),
        sort_array(collect_list("item_id")).cast("array<string>").alias("items"),
        F.max(struct("overlap", "cosine", "answer_found")).alias("best"),
    )
    doc_keys = docs.select("doc_id", text_sha256().alias("text_sha256"))
    return join_null_safe(doc_keys, match_summary, doc_keys.columns, "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        concat_ws(",", "items").alias("items"),
        zeroifnull("best.overlap").alias("overlap"),
        "best.cosine",
        "best.answer_found",
    )


def source_mix(spark: SparkSession, corpus: Source) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mixture, cycling source weights through 1, 2, 3."""
    docs = read(spark, corpus, DOCUMENTS)
    allocation = mixing.allocate_word_budget(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return allocation.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "doc.source"
    )


def document_languages(spark: SparkSession, corpus: Source) -> DataFrame:
    """Predict every document's language and its probability with a model trained on 80% of the documents."""
    docs = read(spark, corpus, DOCUMENTS)
    prediction = language.identify_language(
        language.fit_language_model(docs.where(~held_out(5)))
    )
    scored = docs.select(
        "doc_id", held_out(5).alias("held_out"), prediction.alias("answer")
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "answer.language AS lang_pred",
        "answer.probability AS score",
    )


def exact_duplicate_groups(
    spark: SparkSession, corpus: str | Export, location: str | None = None
) -> DataFrame:
    """Group documents with identical text, keeping each group's largest id.

    If a state `location` is given, later calls are incremental and read only new files.
    """
    store = exact_duplicates.ingest_documents(
        open_file_source(spark, corpus).stream(DOCUMENTS), location
    )
    return (
        exact_duplicates.duplicate_groups(store)
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def text_probabilities(spark: SparkSession, corpus: Source) -> DataFrame:
    """Compute every document's log10 probability under a suffix tree trained on 90% of the documents."""
    docs = read(spark, corpus, DOCUMENTS)
    tree = suffix_tree.fit_suffix_tree(docs.where(~held_out(10)))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_texts(tree, docs).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
