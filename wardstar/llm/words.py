"""Word tokenization and hashing, as Spark column expressions and as NumPy helpers that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count, sha2

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation tables that lowercase A-Z and map word delimiters to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
TEXT_BATCH_BYTES = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def text_sha256(text: Column | str = "text") -> Column:
    """Return the lowercase hexadecimal SHA-256 of the UTF-8 encoded text, treating null as empty."""
    return sha2(text_or_empty(text), 256)


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 encoded texts in order, in batches of about `TEXT_BATCH_BYTES`. Null is treated as empty."""
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1]) + 64
        if batch_bytes >= TEXT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_words(
    texts: Sequence[bytes], split_table: bytes = WHITESPACE_SPLIT_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word in the texts, in order, and the word count of each text.

    Each word is read in 8-byte blocks. Each block is salted with its distance from the end of the
    word and mixed with SplitMix64, and the word's hash is the sum of the results.
    """
    buffer = b" ".join([*texts, b" " * 8]).translate(split_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(buffer, np.uint8) != 32, prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]

    block_counts = (ends - starts + 7) >> 3
    cumulative_blocks = np.cumsum(block_counts)
    offsets = np.repeat(starts - 8 * (cumulative_blocks - block_counts), block_counts)
    offsets += np.arange(0, 8 * len(offsets), 8)
    remaining_bytes = (np.repeat(ends, block_counts) - offsets).view(np.uint64)
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    blocks = uint64_windows[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumsum(splitmix64(blocks + remaining_bytes * _GOLDEN_RATIO))[
        cumulative_blocks - 1
    ]

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def iter_word_hashes(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each UTF-8 encoded text with its word hashes."""
    for batch in iter_text_batches(texts):
        hashes, word_counts = hash_words(batch)
        yield from zip(batch, np.split(hashes, np.cumsum(word_counts)[:-1]))
