"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013). Probabilities are then calibrated by temperature
scaling on held-out documents (Guo et al., "On Calibration of Modern Neural
Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, create_map, lit

from wardstar.llm.frames import (
    to_list_array,
    to_numpy_rows,
    sample_documents,
    sum_over_rows,
)
from wardstar.llm.words import sanitize_utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 256

# Each training document is augmented with excerpts of these lengths, in words, so the model handles short texts.
EXCERPT_WORDS = (2, 8)

# Non-letter ASCII characters are treated as spaces. The last entry covers all non-ASCII characters.
_IS_LETTER = np.array([chr(code).isalpha() for code in range(128)] + [True])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate `alpha`, its smoothing term `beta`, elastic net penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `idf` and `weights` have one row per n-gram bucket, `weights` one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        buckets, values = _tf_idf(text, self.idf)
        probabilities = _softmax(
            (values @ self.weights[buckets]).astype(float) / self.temperature
        )
        return self.languages[probabilities.argmax()], probabilities.max()


def fit_language_model(
    docs: DataFrame,
    *,
    max_training_rows: int = 4000,
    ftrl: FtrlConfig = FtrlConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Train on the rows of (`doc_id`, `text`, `lang`) that have a language label and at least one letter.

    Document frequencies are computed over all labelled rows. The weights are fitted on a sample of at most
    `max_training_rows`, selected by id hash and balanced across languages, with 20% held out for
    temperature calibration. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        col("doc_id").cast("long"), sanitize_utf8().alias("text"), "lang"
    ).where("lang IS NOT NULL")
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled, sum(count for _, count in lang_counts))

    count_map = create_map(*(lit(value) for row in lang_counts for value in row)).cast(
        "map<string,bigint>"
    )
    eligible = labelled.select("doc_id", "lang")
    table = _build_examples(
        sample_documents(
            labelled, eligible, max_training_rows, seed, count_map[col("lang")]
        ),
        idf,
    )
    languages, labels = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    examples = list(
        zip(to_numpy_rows(table["buckets"]), to_numpy_rows(table["values"]), labels)
    )

    # Hold out every fifth document per language, so even a rare language keeps its first four for training.
    doc_index = np.cumsum(np.diff(table["doc_id"].to_numpy(), prepend=0) != 0)
    is_held_out = (doc_index - doc_index[np.searchsorted(labels, labels)]) % 5 == 4
    weights = _train_ftrl(
        [examples[i] for i in np.flatnonzero(~is_held_out)], len(languages), ftrl, seed
    )
    temperature = _fit_temperature(
        [examples[i] for i in np.flatnonzero(is_held_out)], weights
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the most likely `language` for the whole text and its `probability`.

    Returns `und` with probability 0 if the text is null or has no letters, or if the model
    had no training data. Ties go to the first language in code point order.
    """

    @arrow_udf("language string, probability double")
    def identify(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("language", pa.string()), ("probability", pa.float64())]
        )
        return pa.array([model.identify(text.as_py()) for text in texts], result_type)

    return identify(sanitize_utf8(text))


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of a text's lower-cased n-grams of 1 to `MAX_NGRAM_LENGTH` characters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = _IS_LETTER.take(code_points, mode="clip")
    code_points = np.where(is_letter, code_points, np.uint32(32))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
            * _HASH_MULTIPLIER
        )
    return np.unique(
        (np.concatenate(hashes) >> (32 - BUCKET_BITS)).view(np.int32),
        return_counts=True,
    )


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    def update_frequencies(doc_frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
        for text in batch["text"]:
            doc_frequencies[_ngram_counts(text.as_py())[0]] += 1

    doc_frequencies = sum_over_rows(
        docs.select("text"), (1 << BUCKET_BITS,), update_frequencies
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _build_examples(sample: DataFrame, idf: np.ndarray) -> pa.Table:
    """Return TF-IDF vectors for the sampled documents and their excerpts, sorted by language and document."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in (doc for doc in batch.to_pylist() if _has_letter(doc["text"])):
                words = doc["text"].split()
                excerpts = (
                    " ".join(words[doc["doc_id"] * length % len(words) :][:length])
                    for length in EXCERPT_WORDS
                )
                vectors = [
                    _tf_idf(text, idf)
                    for text in (doc["text"], *excerpts)
                    if _has_letter(text)
                ]
                yield pa.record_batch(
                    {
                        "lang": [doc["lang"]] * len(vectors),
                        "doc_id": [doc["doc_id"]] * len(vectors),
                        "excerpt": range(len(vectors)),
                        "buckets": to_list_array(
                            [buckets for buckets, _ in vectors], pa.int32()
                        ),
                        "values": to_list_array(
                            [values for _, values in vectors], pa.float32()
                        ),
                    }
                )

    schema = "lang string, doc_id bigint, excerpt bigint, buckets array<int>, values array<float>"
    sort_keys = [(name, "ascending") for name in ("lang", "doc_id", "excerpt")]
    return sample.mapInArrow(vectorise, schema).toArrow().sort_by(sort_keys)


def _train_ftrl(
    examples: list[Example], n_languages: int, ftrl: FtrlConfig, seed: int
) -> np.ndarray:
    """Train with FTRL-Proximal. A weight stays exactly 0 until its accumulated gradient exceeds the L1 penalty."""

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -ftrl.l1, ftrl.l1) - linear
        return thresholded / ((ftrl.beta + np.sqrt(squared)) / ftrl.alpha + ftrl.l2)

    linear_terms, squared_gradients = np.zeros(
        (2, 1 << BUCKET_BITS, n_languages), np.float32
    )
    rng = np.random.default_rng(seed)
    for _ in range(ftrl.epochs):
        for buckets, values, label in (
            examples[i] for i in rng.permutation(len(examples))
        ):
            linear, squared = linear_terms.take(
                buckets, axis=0
            ), squared_gradients.take(buckets, axis=0)
            weights = compute_weights(linear, squared)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_gradients[buckets] = new_squared = squared + gradient**2
            linear_terms[buckets] = (
                linear
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(squared)) / ftrl.alpha * weights
            )
    return compute_weights(linear_terms, squared_gradients)


def _fit_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Label smoothing keeps the optimum finite at 100% accuracy."""
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[buckets] for buckets, values, _ in examples], float
    )
    epsilon = 1 / (len(examples) + 2)
    targets = (1 - epsilon) * np.eye(logits.shape[1])[
        [label for *_, label in examples]
    ] + epsilon / logits.shape[1]

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))
