"""Score texts with a word-level probabilistic suffix tree (Ron et al., "The Power of Amnesia", 1996).

A text is tokenised into words, with A-Z lowercased, plus one end token, which also serves as the context of
the first word. Tokens and n-grams are stored as 64-bit hashes. The root of the tree is the smoothed
unigram distribution of the training tokens.

The tree is built level by level, rescanning the training texts each time, and every level is a table that
grows with the corpus. A context is retained if its next-token distribution diverges enough from that of its
longest retained suffix. A token is scored using the longest retained suffix of its history. Frequent n-grams
(the head) are sent to every task and scored map-side, and the rest (the tail) are looked up with a join.

A text's n-grams take several times as much space as the text itself. A large corpus is therefore counted and
scored in multiple passes, and each pass's intermediate data is freed before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    rint,
    xxhash64,
    zeroifnull,
)

from wardstar.llm.packed import get_bucket_count, repartition_by_bucket, pack, unpack
from wardstar.llm.words import hash_words, splitmix64, iter_text_batches
from wardstar.operators.relational import union_all
from wardstar.operators.skew import join_salted
from wardstar.session import using_settings
from wardstar.sources.files import (
    append_to_scratch,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

END_TOKEN = 0

_Occurrences = Callable[[list[bytes]], tuple[np.ndarray, ...]]

# Approximate number of hashes a task pre-aggregates before emitting partial counts to Spark.
_COUNT_BATCH_SIZE = 1 << 22

# Approximate number of tail lookup sums a task buffers before packing them into an output batch.
_RETURNED_AT_ONCE = 1 << 18

# Every pass rescans the texts, so the number of passes is capped, with at most one per `_WAVE_BYTES` of text.
_WAVE_BYTES = 1 << 29
_MAX_COUNTING_PASSES = 2
_MAX_SCORING_PASSES = 8

# Multiples of this unit sum to the same double in any order, for totals up to about half a million.
_SUM_UNIT = 2.0**-34

_MAX_FILTER_CELLS = 1 << 21
_BLOOM_HASH_SHIFTS = (46, 52, 58)

_WEIGHT_TYPES = {"key": np.int64, "over_unknown": np.float64, "lift": np.float64}
_TAIL_SUM_TYPES = {
    "part": np.int64,
    "place": np.uint16,
    "known": np.uint32,
    "over_unknown": float,
    "lift": float,
}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing parameters for the suffix tree.

    A context has at most `max_context` tokens, and an n-gram needs at least `min_count` occurrences. A context
    is retained if its count times its Kullback-Leibler divergence exceeds `divergence_penalty` * ln(training
    tokens) per successor, which at 0.5 is the Bayesian information criterion. The root adds `pseudocount`
    to every token's count and reserves one extra token for out-of-vocabulary words.

    N-grams whose count is at least `head_share` of all tokens are sent to every task. This only affects where
    an n-gram is looked up, not its score.
    """

    max_context: int = 3
    head_share: float = 1e-6
    min_count: int = 3
    divergence_penalty: float = 0.5
    pseudocount: float = 0.1


@dataclass(frozen=True)
class Level:
    """One tree level: the n-grams of one length (`sequences`) and their `retained` contexts.

    A retained `context` has a `total` count and a `backoff` weight, which is added to the shorter context's log10
    probability of any successor. An n-gram has a `key`, a `count`, the conditional `probability` of its last token,
    and a `lift`: its log10 adjustment on top of the backoff, or null if its context is not retained.
    """

    sequences: DataFrame
    retained: DataFrame | None


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. `vocabulary` has each token's `key` and `count`. N-grams with count >= `head_count` are frequent."""

    vocabulary: DataFrame
    train_tokens: int
    pseudocount: float
    root_total: float
    levels: tuple[Level, ...]
    head_count: float


@dataclass(frozen=True)
class _BloomFilter:
    """A size-capped Bloom filter. It has no false negatives, and its false positive rate rises as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> _BloomFilter:
        cells = np.zeros(
            min(1 << (df.count() // 4).bit_length(), _MAX_FILTER_CELLS), np.int64
        )
        bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BLOOM_HASH_SHIFTS
            )
        )
        cell_masks = (
            df.groupBy(col("key").bitwiseAND(len(cells) - 1))
            .agg(bit_or(bits))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    @property
    def false_share(self) -> float:
        """The estimated false positive rate."""
        return (np.bitwise_count(self.cells.view(np.uint64)).mean() / 64) ** len(
            _BLOOM_HASH_SHIFTS
        )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = np.zeros_like(keys)
        for shift in _BLOOM_HASH_SHIFTS:
            bits |= 1 << ((keys >> shift) & 63)
        return (self.cells[keys & (len(self.cells) - 1)] & bits) == bits


@dataclass(frozen=True)
class _HeadWeights:
    """Weights of the frequent n-grams, plus a Bloom filter of the `rare` ones, whose weights span `buckets` tail buckets."""

    keys: pd.Index
    over_unknown: np.ndarray
    lift: np.ndarray
    rare: _BloomFilter
    buckets: int


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a tree on the full `text` of every row, treating null as empty. With no rows, all tokens are out of vocabulary."""
    spark = docs.sparkSession
    texts = docs.select("text")
    text_bytes = _count_text_bytes(texts)
    folder = create_scratch_folder(spark, "vocabulary")
    with _disk_cleanup_scope(spark):
        vocabulary = append_to_scratch(
            folder,
            _count(
                texts,
                ["key"],
                lambda chunk: _tokenize(chunk)[:1],
                get_bucket_count(text_bytes / 16),
            ),
        )
    num_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    root_total = num_tokens + config.pseudocount * (vocab_size + 1)

    levels = [
        Level(
            vocabulary.withColumn(
                "probability", (col("count") + config.pseudocount) / root_total
            ),
            None,
        )
    ]
    meets_min_count = col("count") >= config.min_count
    while len(levels) <= config.max_context:
        prev_ngrams = levels[-1].sequences.where(meets_min_count)
        bloom_filter = _BloomFilter.of(prev_ngrams)
        if not bloom_filter.cells.any():
            break
        (coverage,) = prev_ngrams.agg(F.sum("count") / num_tokens).first()
        selectivity = coverage + (1 - coverage) * bloom_filter.false_share
        # Bigrams repeat so often that map-side aggregation saves as much as a second pass would.
        num_passes = (
            _get_pass_count(
                text_bytes, math.ceil(_MAX_COUNTING_PASSES * selectivity**2)
            )
            if len(levels) > 1
            else 1
        )
        generators = (
            _make_candidate_generator(bloom_filter, len(levels), pass_index, num_passes)
            for pass_index in range(num_passes)
        )
        num_buckets = get_bucket_count(num_tokens * selectivity / num_passes)
        counts = [
            _count(
                texts, ["context", "suffix"], generator, num_buckets, config.min_count
            )
            for generator in generators
        ]
        levels.append(
            _build_next_level(
                counts,
                prev_ngrams,
                float(config.divergence_penalty * np.log(num_tokens)),
            )
        )
    head_count = max(config.min_count, config.head_share * num_tokens)
    return SuffixTree(
        vocabulary,
        num_tokens,
        config.pseudocount,
        root_total,
        tuple(levels),
        head_count,
    )


def score_texts(tree: SuffixTree, docs: DataFrame) -> DataFrame:
    """Score each (`doc_id`, `text`) row and return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the full text under the tree, and `base_score` under the unigram root
    alone. `n_known` counts the in-vocabulary tokens. A null or empty text consists of just the end token. Rows
    are scored independently, so IDs may be null or duplicated.
    """
    spark = docs.sparkSession
    inputs = docs.select(col("doc_id").cast("long"), "text")
    folder = create_scratch_folder(spark, "scores")
    num_passes = _get_pass_count(_count_text_bytes(inputs), _MAX_SCORING_PASSES)
    with scratch_scope():
        head, tail = _split_weights(tree)
        for pass_index in range(num_passes):
            with _disk_cleanup_scope(spark):
                pass_docs = inputs.where(
                    pmod(xxhash64("doc_id", "text"), num_passes) == pass_index
                )
                scores = append_to_scratch(
                    folder, _score_pass(tree, head, tail, pass_docs)
                )
    return scores


@contextmanager
def _disk_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, and each query's shuffle files as soon as that query finishes."""
    with using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ), scratch_scope():
        yield


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(zeroifnull(F.sum(octet_length("text"))) + F.count("*")).first()[0]


def _get_pass_count(text_bytes: int, max_passes: int) -> int:
    return min(text_bytes // _WAVE_BYTES + 1, max_passes)


def _split_weights(tree: SuffixTree) -> tuple[_HeadWeights, DataFrame]:
    """Split the weights into an in-memory head and a tail DataFrame with one packed row per `bucket`."""
    spark = tree.vocabulary.sparkSession
    folder = create_scratch_folder(spark, "tail")
    with _disk_cleanup_scope(spark):
        weights = materialize(_compute_weights(tree).fillna(0), "weights")
        frequent, rare = (
            weights.where(col("frequent") == is_frequent).drop("frequent")
            for is_frequent in (True, False)
        )
        keys, *values = (column.to_numpy() for column in frequent.toArrow().columns)
        num_buckets = get_bucket_count(rare.count())

        def pack_weights(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
            return pack(columns["key"], num_buckets, columns)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pack_weights(
                    {name: batch[name].to_numpy() for name in _WEIGHT_TYPES}
                )

        def merge_bucket(group: pa.Table) -> pa.Table:
            return pa.table(
                pack_weights(
                    {
                        name: unpack(group[name], dtype)
                        for name, dtype in _WEIGHT_TYPES.items()
                    }
                )
            )

        schema = "bucket bigint, key binary, over_unknown binary, lift binary"
        tail = (
            repartition_by_bucket(rare.mapInArrow(pack_batches, schema), num_buckets)
            .groupBy("bucket")
            .applyInArrow(merge_bucket, schema)
        )
        return _HeadWeights(
            pd.Index(keys), *values, _BloomFilter.of(rare), num_buckets
        ), append_to_scratch(folder, tail)


def _score_pass(
    tree: SuffixTree, head: _HeadWeights, tail: DataFrame, docs: DataFrame
) -> DataFrame:
    """Score texts in chunks against the head, then join the tail sums on chunk ID (`part`) and text index (`place`)."""
    max_length = len(tree.levels)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_text_batches(batch["text"]):
                head_sums, rare_ngrams = _score_part(head, max_length, chunk)
                columns = {
                    "texts": head_sums.append_column(
                        "doc_id", batch["doc_id"].slice(offset, len(chunk))
                    ),
                    "rare": rare_ngrams,
                }
                yield pa.record_batch(
                    {
                        name: _to_single_list_array(rows)
                        for name, rows in columns.items()
                    }
                )
                offset += len(chunk)

    schema = (
        "texts array<struct<n_tokens bigint, known bigint, over_unknown double, lift double, doc_id bigint>>, "
        "rare array<struct<bucket bigint, key binary, place binary>>"
    )
    head_scores = materialize(
        docs.mapInArrow(score_batches, schema).withColumn(
            "part", monotonically_increasing_id()
        ),
        "walked",
    )

    # Frequent n-grams were scored map-side, so this join has no keys that are hot in the training texts.
    copartitioned = repartition_by_bucket(
        union_all([tail, head_scores.select("part", inline("rare"))]), head.buckets
    )
    num_buckets = get_bucket_count(
        _max_tail_sums(head_scores, max_length, head.buckets)
    )
    packed_sums = copartitioned.sortWithinPartitions(
        "bucket", asc_nulls_first("part")
    ).mapInArrow(
        _make_tail_lookup(num_buckets),
        ", ".join(["bucket bigint", *(f"{name} binary" for name in _TAIL_SUM_TYPES)]),
    )
    tail_schema = "part bigint, place int, rare_known bigint, rare_over_unknown double, rare_lift double"
    tail_scores = (
        repartition_by_bucket(packed_sums, num_buckets)
        .groupBy("bucket")
        .applyInArrow(_sum_per_text, tail_schema)
    )

    def sum_head_and_tail(name: str) -> Column:
        return col(f"text.{name}") + zeroifnull(f"rare_{name}")

    base_score = col("text.n_tokens") * float(
        np.log10(tree.pseudocount / tree.root_total)
    ) + sum_head_and_tail("over_unknown")
    texts = head_scores.select("part", posexplode("texts").alias("place", "text"))
    return texts.join(tail_scores, ["part", "place"], "left").select(
        "text.doc_id",
        "text.n_tokens",
        sum_head_and_tail("known").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + sum_head_and_tail("lift")).alias("score"),
    )


def _to_single_list_array(batch: pa.RecordBatch) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())


def _max_tail_sums(head_scores: DataFrame, max_length: int, num_buckets: int) -> int:
    """Return an upper bound on the number of tail sums. Each text gets at most one per n-gram and at most one per bucket."""
    texts = head_scores.select(explode("texts.n_tokens").alias("n_tokens"))
    return texts.agg(
        zeroifnull(F.sum(least(col("n_tokens") * max_length, lit(num_buckets))))
    ).first()[0]


def _compute_tail_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each bucket's partial sums per text. A bucket's weights row must precede the chunk rows that probe it."""
    bucket = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["part"] is None:
            bucket = row["bucket"]
            keys, over_unknown, lift = (
                np.frombuffer(row[name], dtype) for name, dtype in _WEIGHT_TYPES.items()
            )
            index = pd.Index(keys)
        elif row["bucket"] == bucket:
            positions = index.get_indexer(np.frombuffer(row["key"], np.int64))
            text_indices, positions = (
                np.frombuffer(row["place"], np.uint16)[positions >= 0].astype(np.int32),
                positions[positions >= 0],
            )
            if len(group_starts := np.flatnonzero(np.diff(text_indices, prepend=-1))):
                known_counts = np.add.reduceat(
                    over_unknown[positions] > 0, group_starts, dtype=np.int64
                )
                sums = (
                    np.add.reduceat(weights[positions], group_starts)
                    for weights in (over_unknown, lift)
                )
                yield np.full(len(group_starts), row["part"]), text_indices[
                    group_starts
                ], known_counts, *sums


def _make_tail_lookup(
    num_buckets: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function that computes the tail sums and packs them into buckets by chunk ID."""

    def pack_sums(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        arrays = map(np.concatenate, zip(*buffer))
        columns = {
            name: values.astype(dtype)
            for (name, dtype), values in zip(_TAIL_SUM_TYPES.items(), arrays)
        }
        columns |= {
            name: np.rint(columns[name] / _SUM_UNIT) * _SUM_UNIT
            for name in ("over_unknown", "lift")
        }
        return pack(
            splitmix64(columns["part"].view(np.uint64)).view(np.int64),
            num_buckets,
            columns,
        )

    def look_up_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for sums in _compute_tail_sums(batches):
            buffer.append(sums)
            buffered_rows += len(sums[0])
            if buffered_rows >= _RETURNED_AT_ONCE:
                yield pack_sums(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pack_sums(buffer)

    return look_up_tail


def _sum_per_text(found: pa.Table) -> pa.Table:
    """Aggregate a bucket of packed partial sums into one row per text."""
    chunk_ids, text_indices, known_counts, over_unknown, lift = (
        unpack(found[name], dtype) for name, dtype in _TAIL_SUM_TYPES.items()
    )
    chunk_codes, unique_chunk_ids = pd.factorize(chunk_ids)
    group_ids, text_keys = pd.factorize(chunk_codes << 16 | text_indices)
    return pa.table(
        {
            "part": unique_chunk_ids[text_keys >> 16],
            "place": (text_keys & 0xFFFF).astype(np.int32),
            "rare_known": np.bincount(group_ids, known_counts).astype(np.int64),
            "rare_over_unknown": np.bincount(group_ids, over_unknown),
            "rare_lift": np.bincount(group_ids, lift),
        }
    )


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the start offset of each text."""
    words, counts = hash_words(texts)
    return (
        np.insert(words.view(np.int64), np.cumsum(counts), END_TOKEN),
        np.cumsum(counts + 1) - counts - 1,
    )


def _combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their contexts (all but the last token) and suffixes (all but the first)."""
    return splitmix64(
        splitmix64(~contexts.view(np.uint64)) + suffixes.view(np.uint64)
    ).view(np.int64)


def _get_context_keys(
    keys: np.ndarray, is_valid: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the n-gram of `length` ending at each token, return the preceding n-gram's key and whether both are valid."""
    contexts = np.roll(keys, 1)
    has_context = np.roll(is_valid, 1)
    contexts[starts], has_context[starts] = END_TOKEN, length == 1
    return contexts, is_valid & has_context


def _iter_sequence_keys(
    tokens: np.ndarray, starts: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to `max_length`, yield the key of the n-gram ending at each token and whether it fits in its text."""
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    yield keys, is_valid
    for length in range(1, max_length):
        contexts, is_valid = _get_context_keys(keys, is_valid, starts, length)
        keys = _combine_keys(contexts, keys)
        yield keys, is_valid


def _make_candidate_generator(
    bloom_filter: _BloomFilter, length: int, pass_index: int, num_passes: int
) -> _Occurrences:
    """Return a function that extracts one pass's candidates. An n-gram can only reach `min_count` if its context and suffix do."""

    def generate_candidates(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        tokens, starts = _tokenize(texts)
        *_, (suffixes, is_valid) = _iter_sequence_keys(tokens, starts, length)
        contexts, is_candidate = _get_context_keys(
            suffixes, is_valid & bloom_filter.passes(suffixes), starts, length
        )
        if num_passes > 1:
            is_candidate &= (contexts ^ suffixes).astype(
                np.uint8
            ) % num_passes == pass_index
        indices = np.flatnonzero(is_candidate)
        return contexts[indices], suffixes[indices]

    return generate_candidates


def _count(
    texts: DataFrame,
    names: list[str],
    extract_hashes: _Occurrences,
    num_buckets: int,
    min_count: int = 1,
) -> DataFrame:
    """Count hashes or hash pairs, returning the `names` columns, `key` and `count` for those seen at least `min_count` times."""

    def count_by_key(
        columns: list[np.ndarray], counts: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        keys = columns[0] if len(columns) == 1 else _combine_keys(*columns)
        order = np.argsort(keys)
        keys = keys[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        sums = (
            np.diff(group_starts, append=len(keys))
            if counts is None
            else np.add.reduceat(counts[order], group_starts)
        )
        unique_indices = order[group_starts]
        return {
            **{name: column[unique_indices] for name, column in zip(names, columns)},
            "key": keys[group_starts],
            "count": sums,
        }

    def pack_counts(buffer: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        aggregated = count_by_key([np.concatenate(arrays) for arrays in zip(*buffer)])
        columns = {name: aggregated[name] for name in names} | {
            "count": aggregated["count"].astype(np.uint32)
        }
        return pa.table(pack(aggregated["key"], num_buckets, columns)).to_batches(
            math.ceil(num_buckets / 32)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            chunk for batch in batches for chunk in iter_text_batches(batch["text"])
        ):
            buffer.append(extract_hashes(chunk))
            if (
                sum(len(column) for columns in buffer for column in columns)
                >= _COUNT_BATCH_SIZE
            ):
                yield from pack_counts(buffer)
                buffer = []
        if buffer:
            yield from pack_counts(buffer)

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        counts = unpack(partial_counts["count"], np.uint32).astype(np.int64)
        aggregated = count_by_key(
            [unpack(partial_counts[name], np.int64) for name in names], counts
        )
        return pa.table(aggregated).filter(aggregated["count"] >= min_count)

    partial_counts = texts.mapInArrow(
        count_partition,
        ", ".join(["bucket bigint", *(f"{name} binary" for name in [*names, "count"])]),
    )
    schema = ", ".join(
        f"{name} bigint" for name in dict.fromkeys([*names, "key", "count"])
    )
    return (
        repartition_by_bucket(partial_counts, num_buckets)
        .groupBy("bucket")
        .applyInArrow(merge_counts, schema)
    )


def _build_next_level(
    counts_by_pass: list[DataFrame], prev_ngrams: DataFrame, penalty: float
) -> Level:
    """Build a level from (`context`, `suffix`, `key`, `count`) rows, where `context` and `suffix` are keys in `prev_ngrams`."""
    spark = prev_ngrams.sparkSession
    sequences_folder, retained_folder = (
        create_scratch_folder(spark, label) for label in ("sequences", "retained")
    )
    with _disk_cleanup_scope(spark):
        counts_folder = create_scratch_folder(spark, "counts")
        for pass_counts in counts_by_pass:
            counts = append_to_scratch(counts_folder, pass_counts)
        suffixes = prev_ngrams.selectExpr("key AS suffix", "probability AS inherited")
        ngrams = materialize(
            join_salted(counts, suffixes, "suffix", "key").drop("suffix"), "listed"
        )
        retained = append_to_scratch(
            retained_folder, _select_retained_contexts(ngrams, prev_ngrams, penalty)
        )
        return Level(
            append_to_scratch(sequences_folder, _smooth_sequences(ngrams, retained)),
            retained,
        )


def _smooth_sequences(ngrams: DataFrame, retained: DataFrame) -> DataFrame:
    smoothed = (col("count") + col("prior") * col("inherited")) / (
        col("total") + col("prior")
    )
    return join_salted(ngrams, retained, "context", "key", "left").select(
        "key",
        "count",
        coalesce(smoothed, "inherited").alias("probability"),
        (log10(smoothed / col("inherited")) - col("backoff")).alias("lift"),
    )


def _select_retained_contexts(
    ngrams: DataFrame, prev_ngrams: DataFrame, penalty: float
) -> DataFrame:
    """Return the contexts that diverge enough from their suffix, with their smoothing parameters.

    Successors missing from `ngrams` are pooled into one class that keeps the suffix's relative probabilities.
    Witten-Bell smoothing weights the suffix's distribution by the number of classes, the `prior`.
    """

    def deterministic_sum(values: Column) -> Column:
        """Sum the high and low bits separately, so that each sum fits a double exactly and row order does not matter."""
        high = rint(values * 2.0**12) / 2.0**12
        return F.sum(high) + F.sum(rint((values - high) * 2.0**52)) / 2.0**52

    count = col("count")
    total = col("total")
    prior = col("successors") + 1
    contexts = ngrams.groupBy("context").agg(
        F.count("*").alias("successors"),
        F.sum(count).alias("count"),
        deterministic_sum(col("inherited")).alias("inherited"),
        deterministic_sum(count * log(count / col("inherited"))).alias("log_ratio"),
    )
    other_count = total - count
    other_inherited = greatest(1 - col("inherited"), lit(1e-12))
    divergence = col("log_ratio") - count * log(total)
    divergence += other_count * log(
        greatest(other_count, lit(1)) / (total * other_inherited)
    )
    backoff = log10((other_count / other_inherited + prior) / (total + prior))
    return (
        contexts.join(
            prev_ngrams.selectExpr("key AS context", "count AS total"), "context"
        )
        .where(divergence > penalty * col("successors"))
        .select("context", "total", prior.alias("prior"), backoff.alias("backoff"))
    )


def _compute_weights(tree: SuffixTree) -> DataFrame:
    """Compute the score contribution of each occurrence of a `key`, and whether the key is `frequent`.

    `over_unknown` is a token's log10 probability ratio to an unknown token at the root. An n-gram's `lift` includes
    its backoff as the next token's context. This also holds for the end token, which occurs once per text as a
    token and once as a context. Frequent n-grams are kept even if they contribute nothing, so that a Bloom
    filter false positive cannot send a hot key into the join.
    """
    is_frequent = col("count") >= tree.head_count
    over_unknown = log10(1 + col("count") / tree.pseudocount).alias("over_unknown")
    weight_dfs = [
        tree.vocabulary.select(
            "key", "count", over_unknown, lit(None).cast("double").alias("lift")
        )
    ]
    for level in tree.levels[1:]:
        ngrams = level.sequences.where(is_frequent | isnotnull("lift"))
        contexts = level.retained.selectExpr(
            "context AS key", "total AS count", "backoff AS lift"
        )
        for df in (ngrams, contexts):
            weight_dfs.append(
                df.selectExpr("key", "count", "double(NULL) AS over_unknown", "lift")
            )
    sums = (F.sum(name).alias(name) for name in ("over_unknown", "lift"))
    return (
        union_all(weight_dfs)
        .groupBy("key")
        .agg(bool_or(is_frequent).alias("frequent"), *sums)
    )


def _score_part(
    head: _HeadWeights, max_length: int, texts: list[bytes]
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each text's token counts and head weight sums, and the rare n-grams packed for the tail lookup."""
    tokens, starts = _tokenize(texts)
    keys, is_valid = (
        np.column_stack(columns)
        for columns in zip(*_iter_sequence_keys(tokens, starts, max_length))
    )
    positions = head.keys.get_indexer(keys.ravel()).reshape(keys.shape)
    is_frequent = is_valid & (positions >= 0)
    is_rare = is_valid & ~is_frequent & head.rare.passes(keys)
    is_known = is_frequent[:, 0]
    over_unknown = np.zeros(len(tokens))
    lift = np.zeros(keys.shape)
    over_unknown[is_known] = head.over_unknown[positions[is_known, 0]]
    lift[is_frequent] = head.lift[positions[is_frequent]]
    rare_counts = np.add.reduceat(is_rare.ravel(), starts * max_length, dtype=np.int64)
    sums = {
        "n_tokens": np.diff(starts, append=len(tokens)),
        "known": np.add.reduceat(is_known, starts, dtype=np.int64),
        "over_unknown": np.add.reduceat(over_unknown, starts),
        "lift": np.add.reduceat(lift.ravel(), starts * max_length),
    }
    # uint16 is safe: even empty texts count towards the chunk size, so a chunk has far fewer than 2^16 texts.
    rare_ngrams = {
        "key": keys[is_rare],
        "place": np.repeat(np.arange(len(texts), dtype=np.uint16), rare_counts),
    }
    return pa.record_batch(sums), pack(rare_ngrams["key"], head.buckets, rare_ngrams)
