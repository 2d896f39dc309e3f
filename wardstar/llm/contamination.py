"""Detect verbatim and paraphrased benchmark contamination in documents.

Every document passage is compared with the benchmark passages by cosine similarity in a latent semantic
space. The window around each candidate is then aligned with the item by word-level longest common
subsequence (LCS) and searched for the item's answer. Words are IDF-weighted, so a few shared stop words
do not trigger a match. A long exact n-gram is a match on its own and is looked up at every word offset,
regardless of cosine similarity. Short items are matched as exact phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from wardstar.llm.frames import sample_documents, exclude_documents
from wardstar.llm.latent_index import (
    PADDING,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    iter_passage_batches,
    to_term_ids,
)
from wardstar.llm.word_runs import NGramIndex
from wardstar.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    sanitize_utf8,
    iter_text_batches,
    text_sha256,
)
from wardstar.operators.relational import union_all
from wardstar.sources.files import materialize

MATCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_sha256", pa.string()),
        ("item_id", pa.int64()),
        ("overlap", pa.float64()),
        ("answer_found", pa.bool_()),
        ("cosine", pa.float64()),
        ("word_offset", pa.int64()),
    ]
)

# Approximate number of passage pairs per cosine similarity batch.
_COSINE_BATCH_SIZE = 1 << 19

_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and indexing parameters.

    An item matches if the LCS covers `min_overlap` of its IDF weight, or `min_overlap_with_answer` when its
    answer is nearby. If an item has no answer, its last `closing_words` words are used instead. Long items
    are scored on a window of `aligned_words` around each candidate passage, so an excerpt from any position
    also matches. So does any exact n-gram of `run_words` words, regardless of the item's length.

    An item with fewer than `min_item_words` words must appear in full, ignoring case and punctuation. One with
    fewer than `min_quoted_characters` characters can occur by chance, so it must equal the entire text, and
    never matches if it is a single word. In scripts without spaces, each character counts as a word here.

    The benchmark is indexed in blocks of about `block_bytes` of text. Each block's latent space is fitted on
    its items and at most `max_fitted_documents` documents. The vocabulary is the items' terms plus the
    `common_terms` most frequent terms in the corpus.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.4
    closing_words: int = 3
    min_item_words: int = 8
    min_quoted_characters: int = 16
    aligned_words: int = 6 * STRIDE
    run_words: int = 13
    rank: int = 192
    power_iterations: int = 1
    common_terms: int = 4096
    max_fitted_documents: int = 1000
    block_bytes: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index over one block of benchmark items, with unit-length passage embeddings and word n-grams."""

    search: SearchConfig
    idf: np.ndarray
    space: LatentSpace
    item_ids: list[int | None]
    items: Passages
    answers: list[np.ndarray]
    directions: np.ndarray
    runs: NGramIndex

    @property
    def nbytes(self) -> int:
        arrays = (
            self.space.column,
            self.space.vectors,
            self.items.words,
            self.items.steps,
            self.directions,
        )
        return sum(array.nbytes for array in arrays) + self.runs.nbytes

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, item passage, cosine) for similar pairs with enough term overlap."""
        batch_size = max(_COSINE_BATCH_SIZE // len(self.directions), 1)
        # Lower the threshold for items shorter than a passage, as even an exact quote has a lower cosine.
        fill_ratio = np.minimum(
            np.diff(self.items.text_starts)[self.items.text] / (2 * STRIDE), 1
        )
        thresholds = (self.search.min_cosine * np.sqrt(fill_ratio)).astype(np.float32)
        for start in range(0, len(passages.text), batch_size):
            cosines = (
                self.space.directions(passages, slice(start, start + batch_size))
                @ self.directions.T
            )
            pairs = np.flatnonzero(cosines >= thresholds)
            doc_passages, item_passages = np.divmod(pairs, len(self.directions))
            item_terms = self.items.terms(item_passages)
            is_shared = np.zeros((len(pairs), 2 * STRIDE), bool)
            for terms in passages.terms(start + doc_passages).T:
                is_shared |= item_terms == terms[:, None]
            weights = self.idf[item_terms]
            # Document and item passages may be misaligned by half a stride, losing a quarter of the overlap.
            mask = (weights * is_shared).sum(
                axis=1
            ) >= 0.75 * self.search.min_overlap_with_answer * weights.sum(axis=1)
            yield from zip(
                start + doc_passages[mask],
                item_passages[mask],
                cosines.ravel()[pairs[mask]].tolist(),
            )

    def check(
        self, item: int, words: np.ndarray, item_span: slice = slice(None)
    ) -> tuple[float, bool] | None:
        """Return (overlap, answer_found) if `words` match the given span of the item, otherwise None."""
        overlap, answer_found = self._evidence(item, words, item_span)
        threshold = (
            self.search.min_overlap_with_answer
            if answer_found
            else self.search.min_overlap
        )
        return (overlap, answer_found) if overlap >= threshold else None

    def matches(self, passages: Passages) -> Iterator[tuple[int, dict]]:
        """Yield (document index, match) with the best match for each document and item it contains."""
        best = {}
        for doc_passage, item_passage, cosine in self.candidates(passages):
            doc, item = passages.text[doc_passage], self.items.text[item_passage]
            best_overlap = best[doc, item]["overlap"] if (doc, item) in best else 0
            if best_overlap == 1:
                continue
            result = self.check(
                item, *self._aligned(passages, doc_passage, item_passage)
            )
            if result and result[0] > best_overlap:
                best[doc, item] = _make_match(
                    self.item_ids[item],
                    *result,
                    round(cosine, 3),
                    passages.start[doc_passage],
                )
        for doc, offset, item, start in self.runs.find(
            passages.words, passages.text_starts
        ):
            if (doc, item) not in best:
                doc_passage = _find_passage_index(passages, doc, offset)
                item_passage = _find_passage_index(self.items, item, start)
                cosine = float(
                    self.space.directions(
                        passages, slice(doc_passage, doc_passage + 1)
                    )[0]
                    @ self.directions[item_passage]
                )
                result = self._evidence(
                    item, *self._aligned(passages, doc_passage, item_passage)
                )
                best[doc, item] = _make_match(
                    self.item_ids[item],
                    *result,
                    round(cosine, 3),
                    passages.start[doc_passage],
                )
        return ((doc, match) for (doc, _), match in best.items())

    def _evidence(
        self, item: int, words: np.ndarray, item_span: slice
    ) -> tuple[float, bool]:
        item_words = self.items.words_of(item)[item_span]
        weights = self.idf[to_term_ids(item_words)].astype(float)
        overlap = round(
            common_subsequence_weight(item_words, weights, words) / weights.sum(), 6
        )
        return overlap, self.answers[item].tobytes() in words.tobytes()

    def _aligned(
        self, passages: Passages, doc_passage: int, item_passage: int
    ) -> tuple[np.ndarray, slice]:
        """Return the words around a document passage and the item span to align them with."""
        span = self._aligned_part(item_passage)
        length = span.stop - span.start
        start = (
            passages.start[doc_passage] - self.items.start[item_passage] + span.start
        )
        margin = (
            2 * STRIDE + length // 2 + len(self.answers[self.items.text[item_passage]])
        )
        return (
            passages.words_of(passages.text[doc_passage])[
                max(start - margin, 0) : start + length + margin
            ],
            span,
        )

    def _aligned_part(self, item_passage: int) -> slice:
        """Return the span of item words centred on a passage, clamped to the item's bounds."""
        word_count = len(self.items.words_of(self.items.text[item_passage]))
        length = min(word_count, self.search.aligned_words)
        start = min(
            max(self.items.start[item_passage] + STRIDE - length // 2, 0),
            word_count - length,
        )
        return slice(start, start + length)


@dataclass(frozen=True)
class ShortItemIndex:
    """Exact phrase index over a block's short items. Items that are not `distinctive` must equal the entire text."""

    item_ids: list[int | None]
    items: Passages
    answers: Passages
    distinctive: np.ndarray
    openings: list[NGramIndex]

    @property
    def nbytes(self) -> int:
        arrays = (
            self.items.words,
            self.items.steps,
            self.answers.words,
            self.answers.steps,
        )
        return sum(component.nbytes for component in (*arrays, *self.openings))

    def matches(self, passages: Passages) -> Iterator[tuple[int, dict]]:
        """Yield each item's first occurrence per document. Texts must have been through `_normalize_word_boundaries`."""
        first_matches = {}
        for prefix_index in self.openings:
            for doc, offset, item, _ in prefix_index.find(
                passages.words, passages.text_starts
            ):
                doc_words = passages.words_of(doc)
                item_words = self.items.words_of(item)
                if (doc, item) in first_matches or not (
                    self.distinctive[item] or len(doc_words) == len(item_words)
                ):
                    continue
                if np.array_equal(
                    doc_words[offset : offset + len(item_words)], item_words
                ):
                    answer = self.answers.words_of(item)
                    margin = 2 * STRIDE + len(answer)
                    context = doc_words[
                        max(offset - margin, 0) : offset + len(item_words) + margin
                    ].tobytes()
                    first_matches[doc, item] = _make_match(
                        self.item_ids[item],
                        1.0,
                        answer.tobytes() in context,
                        None,
                        offset,
                    )
        return ((doc, match) for (doc, _), match in first_matches.items())


Index = BenchmarkIndex | ShortItemIndex


def build_benchmark_indexes(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> Iterator[Index]:
    """Index benchmark items (`item_id`, `text`, optional `answer`) block by block to search `docs` (`doc_id`, `text`).

    IDF weights are computed over all documents. Items are deduplicated, and null texts are ignored.
    """
    text = sanitize_utf8().alias("text")
    answer = (
        sanitize_utf8(col("answer").cast("string"))
        if "answer" in benchmark.columns
        else lit("")
    )
    items = benchmark.select(
        col("item_id").cast("long"), text, answer.alias("answer")
    ).distinct()
    (total_bytes,) = items.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_blocks = math.ceil(total_bytes / config.block_bytes)

    docs = docs.select("doc_id", text)
    idf = compute_idf(docs)
    sample = sample_documents(
        docs, docs.select("doc_id"), config.max_fitted_documents, config.seed
    )
    sample = materialize(
        sample.select("text").coalesce(math.ceil(config.max_fitted_documents / 256)),
        "fitted",
    )
    tables = (
        items.where(pmod(xxhash64("text"), num_blocks) == block).toArrow()
        for block in range(num_blocks)
    )
    return (
        index
        for table in tables
        for index in _index_block(table, sample, idf, config)
        if index
    )


def find_benchmark_matches(
    docs: DataFrame, indexes: Iterable[Index], pass_bytes: int = 1 << 26
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and item found anywhere in its text. Null texts never match.

    Documents are identified by `doc_id` and `text_sha256`, so ids may be null or duplicated. Each match has
    `item_id`, `overlap`, `answer_found`, and the `cosine` and `word_offset` of the matching passage. `cosine`
    is null for short items.

    Each pass over the documents searches as many indexes as fit in `pass_bytes`, which limits the broadcast size.
    """
    hashed_docs = docs.select(
        col("doc_id").cast("long"),
        text_sha256().alias("text_sha256"),
        sanitize_utf8().alias("text"),
    )
    match_dfs = [
        materialize(_search_indexes(hashed_docs, batch), "matches")
        for batch in _batch_indexes(indexes, pass_bytes)
    ]
    return (
        union_all(match_dfs)
        if match_dfs
        else docs.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        docs,
        find_benchmark_matches(docs, build_benchmark_indexes(docs, benchmark, config)),
    )


def common_subsequence_weight(
    words: np.ndarray, weights: np.ndarray, other_words: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of `words` and `other_words`."""
    best = np.zeros(len(other_words) + 1)
    gains = (words[:, None] == other_words) * weights[:, None]
    for gain in gains[gains.any(axis=1)]:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gain))
    return best[-1]


def _make_match(
    item_id: int | None,
    overlap: float,
    answer_found: bool,
    cosine: float | None,
    word_offset: int,
) -> dict:
    return dict(
        item_id=item_id,
        overlap=overlap,
        answer_found=answer_found,
        cosine=cosine,
        word_offset=word_offset,
    )


def _find_passage_index(passages: Passages, text_index: int, word_offset: int) -> int:
    """Return the index of the text's last passage that starts at or before `word_offset`."""
    start, end = np.searchsorted(passages.text, [text_index, text_index + 1])
    return min(start + word_offset // STRIDE, end - 1)


def _batch_indexes(indexes: Iterable[Index], pass_bytes: int) -> Iterator[list[Index]]:
    batch = []
    for index in indexes:
        if batch and sum(other.nbytes for other in batch) + index.nbytes > pass_bytes:
            yield batch
            batch = []
        batch.append(index)
    if batch:
        yield batch


def _search_indexes(docs: DataFrame, indexes: Sequence[Index]) -> DataFrame:
    latent_indexes = [index for index in indexes if isinstance(index, BenchmarkIndex)]
    short_indexes = [index for index in indexes if isinstance(index, ShortItemIndex)]

    def search_texts(
        batch: pa.RecordBatch, texts: pa.Array, target_indexes: Sequence[Index]
    ) -> Iterator[pa.RecordBatch]:
        for row_offset, passages in iter_passage_batches(texts):
            doc_keys = batch.select(["doc_id", "text_sha256"]).slice(row_offset)
            matches = (
                match for index in target_indexes for match in index.matches(passages)
            )
            records = [
                doc_keys.slice(doc, 1).to_pylist()[0] | match for doc, match in matches
            ]
            yield pa.RecordBatch.from_pylist(records, MATCH_SCHEMA)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if latent_indexes:
                yield from search_texts(batch, batch["text"], latent_indexes)
            if short_indexes:
                yield from search_texts(
                    batch, _normalize_word_boundaries(batch["text"]), short_indexes
                )

    return docs.mapInArrow(search_batches, from_arrow_schema(MATCH_SCHEMA))


def _build_passages(texts: pa.ChunkedArray) -> Passages:
    return Passages.of(
        [text for batch in iter_text_batches(pc.utf8_lower(texts)) for text in batch]
    )


def _normalize_word_boundaries(
    texts: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    """Replace non-ASCII separators with spaces, and add spaces around each character of unspaced scripts."""
    texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    return pc.replace_substring_regex(texts, _UNSPACED_CHARACTER, r" \0 ")


def _index_block(
    table: pa.Table, sample: DataFrame, idf: np.ndarray, config: SearchConfig
) -> Iterator[Index | None]:
    is_long = np.diff(_build_passages(table["text"]).text_starts) >= max(
        config.min_item_words, 1
    )
    yield _index_long_items(table.filter(is_long).sort_by("text"), sample, idf, config)
    yield _index_short_items(table.filter(~is_long).sort_by("text"), config)


def _index_short_items(table: pa.Table, config: SearchConfig) -> ShortItemIndex | None:
    if not len(table):
        return None
    texts = _normalize_word_boundaries(table["text"])
    items = _build_passages(texts)
    answers = _build_passages(_normalize_word_boundaries(table["answer"]))
    word_counts = np.diff(items.text_starts)
    normalized = (
        b" ".join(text.translate(PUNCTUATION_SPLIT_TABLE).split())
        for batch in iter_text_batches(texts)
        for text in batch
    )
    char_counts = np.array([len(text.decode()) for text in normalized])
    is_distinctive = (char_counts >= config.min_quoted_characters) | (
        word_counts >= config.min_item_words
    )
    prefix_lengths = np.minimum(word_counts, config.run_words) * (
        is_distinctive | (word_counts > 1)
    )
    prefix_indexes = [
        NGramIndex.of(
            {
                item: items.words_of(item)[:length]
                for item in np.flatnonzero(prefix_lengths == length)
            },
            length,
        )
        for length in np.unique(prefix_lengths[prefix_lengths > 0]).tolist()
    ]
    return (
        ShortItemIndex(
            table["item_id"].to_pylist(), items, answers, is_distinctive, prefix_indexes
        )
        if prefix_indexes
        else None
    )


def _index_long_items(
    table: pa.Table, sample: DataFrame, idf: np.ndarray, config: SearchConfig
) -> BenchmarkIndex | None:
    if not len(table):
        return None
    items = _build_passages(table["text"])
    raw_answers = _build_passages(table["answer"])
    answers = [
        (
            raw_answers.words_of(item)
            if len(raw_answers.words_of(item))
            else items.words_of(item)[-config.closing_words :]
        )
        for item in range(len(table))
    ]

    # Give the items the same total weight as the documents, since the latent space must discriminate between items.
    item_texts = sample.sparkSession.createDataFrame(table.select(["text"])).coalesce(1)
    texts = item_texts.withColumn("weight", lit(1 / len(table)))
    texts = texts.union(
        sample.withColumn("weight", lit(1 / config.max_fitted_documents))
    )
    vocabulary = np.union1d(
        to_term_ids(items.words),
        np.argsort(idf[:PADDING], kind="stable")[: config.common_terms],
    )
    space = fit_latent_space(
        texts, idf, vocabulary, config.rank, config.power_iterations, config.seed
    )
    ngram_index = NGramIndex.of(
        {item: items.words_of(item) for item in range(len(table))}, config.run_words
    )
    item_ids = table["item_id"].to_pylist()
    return BenchmarkIndex(
        config,
        idf,
        space,
        item_ids,
        items,
        answers,
        space.directions(items),
        ngram_index,
    )
