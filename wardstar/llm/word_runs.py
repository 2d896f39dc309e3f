"""Exact multi-pattern search for word n-grams using 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardstar.llm.words import positions_in_runs

_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_BITS = 18


@dataclass(frozen=True)
class NGramIndex:
    """N-grams of `length` words, sorted by hash, each with its source text id (`owner`) and word offset (`start`)."""

    length: int
    hashes: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, word_hashes_by_id: dict[int, np.ndarray], length: int) -> NGramIndex:
        """Index the distinct n-grams of each text, given a mapping from text id to word hashes."""
        unique_ngrams = [
            np.unique(_ngram_hashes(word_hashes, length), return_index=True)
            for word_hashes in word_hashes_by_id.values()
        ]
        hashes, start = map(np.concatenate, zip(*unique_ngrams))
        owner = np.repeat(
            list(word_hashes_by_id), [len(ngrams) for ngrams, _ in unique_ngrams]
        )
        sort_order = np.argsort(hashes, kind="stable")
        occupied = np.zeros(1 << _BUCKET_BITS, bool)
        occupied[_bucket_ids(hashes)] = True
        return cls(
            length, hashes[sort_order], owner[sort_order], start[sort_order], occupied
        )

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self.hashes, self.owner, self.start, self.occupied)
        )

    def find(self, word_hashes: np.ndarray, text_starts: np.ndarray) -> list[list[int]]:
        """Return (text index, word offset, owner, start) for every n-gram match that lies within a single text."""
        hashes = _ngram_hashes(word_hashes, self.length)
        positions = np.flatnonzero(self.occupied[_bucket_ids(hashes)])
        first_idx = np.searchsorted(self.hashes, hashes[positions])
        match_counts = (
            np.searchsorted(self.hashes, hashes[positions], "right") - first_idx
        )
        positions = np.repeat(positions, match_counts)
        ngram_idx = np.repeat(first_idx, match_counts) + positions_in_runs(match_counts)
        text_idx = np.searchsorted(text_starts, positions, "right") - 1
        matches = np.column_stack(
            [
                text_idx,
                positions - text_starts[text_idx],
                self.owner[ngram_idx],
                self.start[ngram_idx],
            ]
        )
        return matches[positions + self.length <= text_starts[text_idx + 1]].tolist()


def _ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(_HASH_BASE)
    return hashes


def _bucket_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
