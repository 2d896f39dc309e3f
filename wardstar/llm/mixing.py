"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Every document gets a pseudo-random hash key. A source is read in key order, for multiple epochs if needed, and
truncated when its word budget is exhausted. The key space is range-partitioned, so a document's word offset is
the total of the earlier ranges plus a running sum within its own range. This distributes a source of any size
across the whole cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wardstar.functions.numbers import int_div, deterministic_uniform
from wardstar.llm.words import WORD_PATTERN, word_count
from wardstar.operators.ordered import OrderedGroups, add_row_numbers
from wardstar.operators.relational import join_null_safe
from wardstar.sources.files import materialize


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("unnamed")).distinct(), "sources"
    )
    numbered, _ = add_row_numbers(sources, ["unnamed", "source"], "number", after=-1)
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("number") % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def allocate_word_budget(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each row of (`doc_id`, `source`, `text`) contributes to the mixture.

    The total budget is `budget_ratio` times the corpus word count, split by `weights` (`source`, `weight`).
    No source is read more than `max_epochs` times, and any shortfall is redistributed among the others.

    Returns the whole input row as the struct `doc`, its `size` in words, its `source_size`, the source's
    `target` and the words `taken`, including repeats. For each source, `taken` sums to the rounded target.
    A null text has zero words, a null source is treated as its own source, and a source without a positive
    weight gets no budget. Rows with the same id and text are not deduplicated and are adjacent in key order.
    """
    n_ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        word_count().alias("size"),
        deterministic_uniform(seed, "mix", "doc_id", "text").alias("key"),
    )
    # Wrapping the source in a struct makes the join key null-safe.
    key_range = floor(col("key") * n_ranges).alias("range")
    keyed_docs = keyed_docs.withColumn(
        "cell", struct(col("doc.source").alias("source"), key_range)
    )

    range_sizes = materialize(
        keyed_docs.groupBy("cell").agg(F.sum("size").alias("words")), "key-ranges"
    )
    range_sizes = range_sizes.select("cell", "cell.source", "words")
    targets = _compute_source_targets(
        range_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights,
        budget_ratio,
        max_epochs,
    )
    offset = _exclusive_running_sum("words", "source", "cell.range").alias("offset")
    range_offsets = join_null_safe(range_sizes, targets, ["source"]).select(
        "cell", "source_size", "target", offset
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    doc_offset = col("offset") + _exclusive_running_sum(
        "size", "cell", "key", "doc.doc_id", "size"
    )
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - doc_offset, lit(0))
    )
    allocated_words = (
        int_div(budget, epoch_size) * col("size") + partial_epoch_words
    ).alias("taken")
    return keyed_docs.join(range_offsets, "cell").select(
        "doc", "size", "source_size", "target", allocated_words
    )


def build_mixture(allocation: DataFrame) -> DataFrame:
    """Expand the output of `allocate_word_budget` to one row per document and epoch, adding `epoch` and `n_words`.

    Epochs start at 1. The text that exhausts a source's budget is truncated after its last allocated word.
    Input columns named `epoch` or `n_words` are replaced.
    """
    epochs = sequence(lit(1), ceil(col("taken") / col("size")).cast("int"))
    exploded = allocation.where("taken > 0").withColumn("epoch", explode(epochs))
    n_words = least("size", col("taken") - (col("epoch") - 1) * col("size"))
    words_with_whitespace = regexp_extract_all(
        "doc.text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, n_words.cast("int")), ""
    )
    text = when(n_words < col("size"), truncated_text).otherwise(col("doc.text"))
    doc = (
        col("doc")
        .withField("text", text)
        .withField("epoch", col("epoch"))
        .withField("n_words", n_words)
    )
    return exploded.select(doc.alias("doc")).select("doc.*")


def _exclusive_running_sum(
    value_col: str, partition_col: str, *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Return `source`, `source_size` and `target` by water-filling: weight times a common level, capped at capacity.

    Sources saturate in order of capacity per unit weight. Assuming that only the first k are saturated gives
    a lower bound on the level that is exact for the true k, so the level is the maximum over all k.
    """
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = join_null_safe(sizes, weights, ["source"], "left")
    sources = materialize(
        sources.withColumn("capacity", col("source_size") * max_epochs), "source-sizes"
    )
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()

    ranked = sources.where("weight > 0").withColumn(
        "full_at", col("capacity") / col("weight")
    )
    ranked = OrderedGroups.of(ranked, [], ["full_at", "source"])
    ranked = ranked.sum_before(
        full_words=col("capacity"), full_weight=col("weight")
    ).rows
    remaining_weight = greatest(total_weight - col("full_weight"), "weight")
    (level,) = ranked.agg(
        zeroifnull(
            F.max((budget_ratio * total_words - col("full_words")) / remaining_weight)
        )
    ).first()
    target = least(col("capacity").cast("double"), zeroifnull("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))
