"""A latent semantic index of passages: TF-IDF vectors, reduced by a distributed randomised SVD.

A passage is a sliding window of `2 * STRIDE` words, advancing by `STRIDE` words. Case and
ASCII punctuation are ignored. The passage-by-term matrix is never materialised: each task multiplies its own
passages by a thin basis matrix, and only those products are summed (Halko et al., "Finding Structure with
Randomness", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardstar.llm.frames import sum_over_rows
from wardstar.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    hash_words,
    positions_in_runs,
    iter_text_batches,
)

STRIDE = 12
TERM_BITS = 18

# Words are hashed to term ids. One extra term id, with zero weight, pads the end of each text.
PADDING = 1 << TERM_BITS

_OVERSAMPLING = 16


@dataclass(frozen=True)
class Passages:
    """A batch of texts split into steps of `STRIDE` terms. Each passage spans two consecutive steps."""

    words: np.ndarray
    text_starts: np.ndarray
    steps: np.ndarray
    first_step: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Passages:
        words, counts = hash_words(texts, PUNCTUATION_SPLIT_TABLE)
        n_passages = np.where(counts > 0, np.maximum((counts - 1) // STRIDE, 1), 0)
        first_steps = np.cumsum(n_passages + 1) - n_passages - 1
        text_starts = np.append(0, np.cumsum(counts))
        terms = np.full((n_passages.sum() + len(texts)) * STRIDE, PADDING, np.int32)
        terms[
            np.arange(len(words))
            + np.repeat(first_steps * STRIDE - text_starts[:-1], counts)
        ] = to_term_ids(words)
        text_idx = np.repeat(np.arange(len(texts)), n_passages)
        pos = positions_in_runs(n_passages)
        return cls(
            words,
            text_starts,
            terms.reshape(-1, STRIDE),
            first_steps[text_idx] + pos,
            text_idx,
            pos * STRIDE,
        )

    def terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term ids per selected passage."""
        return np.hstack(
            [
                self.steps[self.first_step[selection]],
                self.steps[self.first_step[selection] + 1],
            ]
        )

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.words[self.text_starts[text_idx] : self.text_starts[text_idx + 1]]


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings. Each occurrence of a term adds `vectors[column[term]]` to a passage. Column 0 adds nothing."""

    column: np.ndarray
    vectors: np.ndarray

    def project(self, passages: Passages, selection: slice = slice(None)) -> np.ndarray:
        """Return the passage vectors. Each step is summed once and reused by both passages that contain it."""
        first_steps = passages.first_step[selection]
        min_step = first_steps.min(initial=len(passages.steps))
        columns = self.column[
            passages.steps[min_step : first_steps.max(initial=0) + 2].T
        ]
        step_sums = self.vectors.take(columns[0], axis=0)
        for indices in columns[1:]:
            step_sums += self.vectors.take(indices, axis=0)
        return step_sums[first_steps - min_step] + step_sums[first_steps - min_step + 1]

    def directions(
        self, passages: Passages, selection: slice = slice(None)
    ) -> np.ndarray:
        """Return L2-normalised passage vectors, so that dot products are cosine similarities."""
        vectors = self.project(passages, selection)
        return (
            vectors
            / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-20))[
                :, None
            ]
        )


def iter_passage_batches(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, Passages]]:
    """Yield `(offset, passages)` for each batch of texts, where `offset` is the index of the batch's first text."""
    offset = 0
    for text_batch in iter_text_batches(pc.utf8_lower(texts)):
        yield offset, Passages.of(text_batch)
        offset += len(text_batch)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - TERM_BITS)).view(np.int64)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the inverse document frequency of every term over all rows of the `text` column."""

    def update_frequencies(doc_frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
        doc_frequencies[PADDING] += len(batch)
        for text_batch in iter_text_batches(pc.utf8_lower(batch["text"])):
            words, counts = hash_words(text_batch, PUNCTUATION_SPLIT_TABLE)
            for terms in np.split(to_term_ids(words), np.cumsum(counts)[:-1]):
                # NumPy increments a repeated index only once, so each term counts once per document.
                doc_frequencies[terms] += 1

    doc_frequencies = sum_over_rows(
        texts.select("text"), (PADDING + 1,), update_frequencies
    )
    idf = np.log((2 + doc_frequencies[PADDING]) / (1 + doc_frequencies))
    idf[PADDING] = 0
    return idf.astype(np.float32)


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    power_iterations: int,
    seed: int,
) -> LatentSpace:
    """Compute the top right singular vectors of the TF-IDF passage matrix of (`text`, `weight`) over `vocabulary`.

    A text's weight is divided among its passages, so long texts do not outweigh short ones.
    """
    term_to_column = np.zeros(PADDING + 1, np.int32)
    term_to_column[vocabulary] = np.arange(1, len(vocabulary) + 1)
    column_idf = np.append(0, idf[vocabulary])[:, None]

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        space = LatentSpace(term_to_column, (basis * column_idf).astype(np.float32))

        def accumulate_product(product: np.ndarray, batch: pa.RecordBatch) -> None:
            for offset, passages in iter_passage_batches(batch["text"]):
                terms = passages.terms()
                projected = space.project(passages)
                squared_norms = np.bincount(
                    passages.text, np.square(idf[terms]).sum(axis=1)
                )
                scale = (
                    batch["weight"].to_numpy()[offset + passages.text]
                    / squared_norms[passages.text]
                )
                columns = term_to_column[terms]
                passage_indices = np.nonzero(columns)[0]
                columns = columns[columns > 0].astype(np.intp)
                for product_row, values in zip(
                    product, np.ascontiguousarray(projected.T) * scale
                ):
                    product_row += np.bincount(
                        columns, values[passage_indices], len(product_row)
                    )

        return sum_over_rows(texts, basis.T.shape, accumulate_product).T * column_idf

    basis = np.random.default_rng(seed).normal(
        size=(len(column_idf), rank + _OVERSAMPLING)
    )
    for _ in range(power_iterations):
        basis = np.linalg.qr(multiply_by_gram(basis))[0]
    _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return LatentSpace(
        term_to_column,
        (basis @ eigenvectors[:, ::-1][:, :rank] * column_idf).astype(np.float32),
    )
