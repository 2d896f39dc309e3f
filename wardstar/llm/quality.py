"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Each pairwise feature interaction is the dot product of two latent factor vectors (Rendle, "Factorization
Machines", 2010). The sum over all pairs equals (square of the sum - sum of the squares) / 2,
so scoring a document is linear in its number of features.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    xxhash64,
)

from wardstar.llm.frames import to_list_array, to_numpy_rows, sample_documents
from wardstar.llm.words import iter_word_hashes
from wardstar.operators.relational import matching
from wardstar.sources.files import materialize

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10
NUM_STATISTICS = 17

# Byte classes whose frequencies are used as features: uppercase, digits, whitespace, prose punctuation, other punctuation.
_PROSE_PUNCTUATION = ".,;:'\"?()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    set(string.punctuation) - set(_PROSE_PUNCTUATION),
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    float,
)

# Small training sets get extra epochs to reach about this many gradient updates.
_MIN_UPDATES = 5000

# Initial AdaGrad accumulator value, and the learning rate of the factors relative to that of the weights.
_DAMPING = 0.01
_FACTOR_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Features:
    """A document's dense text statistics, plus a sparse vector of its hashed words and metadata."""

    statistics: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass
class QualityModel:
    """Model parameters. `weights` and `factors` have one row per statistic, word bucket and metadata bucket, in that order."""

    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def vector(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return a document's feature indices and values. Statistics are standardised, with arcsinh to dampen outliers."""
        standardised = np.arcsinh((features.statistics - self.centre) / self.spread)
        return np.append(
            np.arange(NUM_STATISTICS), NUM_STATISTICS + features.buckets
        ), np.append(standardised, features.values)

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[indices] * values[:, None]
        interactions = (
            np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        ) / 2
        return (
            1 + np.tanh((self.bias + self.weights[indices] @ values + interactions) / 2)
        ) / 2

    def gradients(
        self, indices: np.ndarray, values: np.ndarray, label: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the logistic loss gradients with respect to the bias, and the weights and factors at `indices`."""
        error = self.probability(indices, values) - label
        scaled = self.factors[indices] * values[:, None]
        return (
            error,
            error * values,
            error * values[:, None] * (scaled.sum(axis=0) - scaled),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    *,
    max_training_rows: int = 10_000,
    rank: int = 8,
    epochs: int = 4,
    rate: float = 0.3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Train on the `docs` (`doc_id`, `text`) that appear in `labels` (`doc_id`, `quality`), where 1 is high quality.

    At most `max_training_rows` documents are sampled by a hash of the ID, and only their features are
    collected to the driver. Each `metadata` expression is a categorical feature. Null labels are ignored
    and multiple labels for one ID are averaged. With no labels, the model scores every text 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_extract_features(batch["text"], batch["metadata"]))
            types = {
                "statistics": pa.float64(),
                "buckets": pa.int32(),
                "values": pa.float32(),
            }
            columns = {
                name: to_list_array([getattr(row, name) for row in rows], dtype)
                for name, dtype in types.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **columns}
            )

    inputs = docs.select(
        col("doc_id").cast("long"),
        "text",
        _metadata_buckets(metadata).alias("metadata"),
    )
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IS NOT NULL")
    )
    sample = sample_documents(
        inputs,
        materialize(matching(mean_labels, inputs, "doc_id"), "labels"),
        max_training_rows,
        seed,
    )
    schema = "doc_id bigint, label double, statistics array<double>, buckets array<int>, values array<float>"
    table = sample.mapInArrow(featurise, schema).toArrow()
    features = list(
        map(
            Features,
            *(
                to_numpy_rows(table[name])
                for name in ("statistics", "buckets", "values")
            ),
        )
    )
    # The examples are views into the table. Sorting the table itself would copy all features twice.
    id_order = np.argsort(table["doc_id"].to_numpy())
    examples = [features[index] for index in id_order]

    num_features = NUM_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS
    model = QualityModel(
        np.zeros(NUM_STATISTICS),
        np.ones(NUM_STATISTICS),
        0.0,
        np.zeros(num_features),
        np.zeros((num_features, rank)),
    )
    if examples:
        _train_adagrad(
            model,
            examples,
            table["label"].to_numpy()[id_order],
            epochs,
            rate,
            penalty,
            np.random.default_rng(seed),
        )
    return model


def quality_score(
    model: QualityModel, text: Column | str = "text", metadata: Sequence[Column] = ()
) -> Column:
    """Return the predicted probability that the full text is high quality. Null text is treated as empty.

    `metadata` must be the same expressions that the model was fitted with.
    """

    @arrow_udf("double")
    def score(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(
            [
                model.probability(*model.vector(row))
                for row in _extract_features(texts, buckets)
            ],
            pa.float64(),
        )

    return score(text, _metadata_buckets(metadata))


def _train_adagrad(
    model: QualityModel,
    examples: list[Features],
    labels: np.ndarray,
    epochs: int,
    learning_rate: float,
    l2_penalty: float,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with AdaGrad. Per-feature step sizes let rare words learn as fast as dense features."""
    statistics = np.array([example.statistics for example in examples])
    model.centre, model.spread = (
        np.median(statistics, axis=0),
        statistics.std(axis=0) + 0.01,
    )
    model.factors = rng.normal(0, 0.02, model.factors.shape)
    effective_epochs = max(epochs, _MIN_UPDATES // len(examples))
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(effective_epochs)]
    )
    grad_sq_sums = np.full(len(model.weights), _DAMPING)
    bias_grad_sq_sum = 1.0
    for example_index in order:
        indices, values = model.vector(examples[example_index])
        bias_grad, weight_grads, factor_grads = model.gradients(
            indices, values, labels[example_index]
        )
        bias_grad_sq_sum += bias_grad**2
        grad_sq_sums[indices] += weight_grads**2
        step_sizes = learning_rate / np.sqrt(grad_sq_sums[indices])
        model.bias -= learning_rate / np.sqrt(bias_grad_sq_sum) * bias_grad
        model.weights[indices] -= step_sizes * (
            weight_grads + l2_penalty * model.weights[indices]
        )
        model.factors[indices] -= (
            _FACTOR_LEARNING_RATE
            * step_sizes[:, None]
            * (factor_grads + l2_penalty * model.factors[indices])
        )


def _metadata_buckets(metadata: Sequence[Column]) -> Column:
    buckets = (
        pmod(xxhash64(lit(index), value), METADATA_BUCKETS)
        for index, value in enumerate(metadata)
    )
    return array_distinct(array(*buckets).cast("array<int>"))


def _extract_features(texts: pa.Array, metadata: pa.Array) -> Iterator[Features]:
    """Yield each text's features. Word values are square roots of relative frequencies, so they have unit L2 norm."""
    for (text, words), categories in zip(
        iter_word_hashes(texts), to_numpy_rows(metadata)
    ):
        buckets, counts = np.unique(
            (words % WORD_BUCKETS).astype(np.int32), return_counts=True
        )
        values = np.append(
            np.sqrt(counts / max(len(words), 1)), np.ones(len(categories))
        ).astype(np.float32)
        yield Features(
            _compute_text_statistics(text, words, counts),
            np.append(buckets, WORD_BUCKETS + categories),
            values,
        )


def _compute_text_statistics(
    text: bytes, words: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute the byte distribution, length and repetition statistics of a text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lines = text.split(b"\n")
    n_words = max(len(words), 1)
    trigrams = np.sort(words[:-2] * 9 + words[1:-1] * 3 + words[2:])
    return np.array(
        [
            *(_BYTE_CLASS_MASKS @ byte_freqs),
            byte_freqs[128:].sum(),
            -(nonzero_freqs @ np.log(nonzero_freqs)),
            np.log1p(len(words)),
            n_words**-0.5,
            np.log1p(len(text) / n_words),
            np.log1p(len(words) / len(lines)),
            sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
            len(set(lines)) / len(lines),
            len(word_counts) / n_words,
            word_counts.max(initial=0) / n_words,
            np.count_nonzero(words[1:] == words[:-1]) / n_words,
            np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        ]
    )
