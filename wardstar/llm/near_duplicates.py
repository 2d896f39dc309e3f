"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct text is indexed under every (coordinate, value) pair of its signature. Two similar texts
collide on at least `min_collisions` coordinates, so they must share a posting list in the *prefix* of each:
all of a text's posting lists except the `min_collisions - 1` longest (Bayardo et al., "Scaling Up All Pairs
Similarity Search", 2007). Most texts share none of their prefix lists and are filtered out at this stage.

The remaining candidates are compared in tiles of bounded size, and each tile emits only the edges that merge two
components. Candidate pairs are never shuffled, and already connected texts are not compared, so the cost of a large
group of near-duplicates is roughly linear in its size. Every join on a text, posting list or group is salted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardstar.llm.frames import broadcast_if_small, to_list_array, exclude_documents
from wardstar.llm.words import splitmix64, text_sha256, iter_word_hashes
from wardstar.operators.graph import connected_components
from wardstar.operators.relational import aggregate_for_skew_join
from wardstar.operators.skew import HotKeys, join_salted, with_group_aggregates
from wardstar.sources.files import materialize

# Posting lists longer than this are pruned with an exact similarity bound before any pairwise comparison.
LONG_POSTING_LIST_SIZE = 64

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Two texts match if their shingle sets have a Jaccard similarity of at least `percent` / 100.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are stored as 64-bit
    hashes. `miss_probability` bounds the probability that the signature filter misses a matching pair.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot find pairs that are {self.percent}% similar"
            )

    @property
    def min_collisions(self) -> int:
        """The collision threshold: the `miss_probability` quantile of collisions at exactly `percent` similarity."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's distinct shingle hashes. A non-empty text shorter than `shingle_words` has one shingle."""
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        hashes = words[:count]
        for offset in range(1, width):
            hashes = splitmix64(hashes) + words[offset : offset + count]
        hashes = np.sort(hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set. Each entry hashes its coordinate with the set's minimum there."""
        multipliers = (
            splitmix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        return (splitmix64(min_hashes) + multipliers).view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return `doc_id`, `text_sha256`, `n_shingles`, `component_id` and `kept` for each row of (`doc_id`, `text`).

    `component_id` is the smallest id in the row's connected component, and the row with that id is kept.
    Every edge is verified on the full shingle sets. A text that is null or has no words matches nothing.
    Rows are compared by text, not by id: a row with a null id is grouped like any other and is kept
    only if every id in its group is null, and rows with the same id and text get the same result.

    Each task holds two blocks of about `block_shingles` shingles. The block size does not affect the result.
    """
    sketches = materialize(_compute_sketches(docs, config), "signatures")
    non_empty = sketches.where("n_shingles > 0")
    duplicates = broadcast_if_small(
        materialize(_find_exact_duplicates(non_empty), "copies")
    )

    postings = non_empty.join(duplicates, "node", "left_anti").select(
        "node", explode("signature").alias("list")
    )
    hot_keys = HotKeys.of(postings, "list")
    prefixes = materialize(_compute_prefixes(postings, hot_keys, config), "prefixes")
    candidates = _prune_long_posting_lists(
        materialize(_with_texts(prefixes, sketches, docs), "candidates"),
        hot_keys,
        config,
    )
    candidates = materialize(
        candidates.withColumn("weight", col("n_shingles") + config.coordinates),
        "members",
    )

    # Compare likely matches first, which leaves few pairs for the exhaustive second pass.
    home_tiles = _build_home_tiles(
        candidates.withColumn("component", col("node")), block_shingles
    )
    first_pass_roots = connected_components(_links(home_tiles, config))
    cross_block_tiles = _build_cross_block_tiles(
        candidates, first_pass_roots, hot_keys, block_shingles
    )
    second_pass_roots = connected_components(_links(cross_block_tiles, config))

    nodes = sketches.drop("signature").join(duplicates, "node", "left")
    nodes = nodes.withColumn("component", coalesce("original_id", "node"))
    nodes = materialize(
        _relabel_components(
            _relabel_components(nodes, first_pass_roots), second_pass_roots
        ),
        "groups",
    )
    nodes = with_group_aggregates(
        nodes, "component", "node", F.min("doc_id").alias("component_id")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return nodes.select(
        "doc_id", "text_sha256", "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, with all their columns."""
    return exclude_documents(
        docs, near_duplicate_groups(docs, config).where("NOT kept")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, signature and `node` id. The id is stable only once materialised."""

    @arrow_udf("n_shingles bigint, signature array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_counts, signatures = [], []
        for _, words in iter_word_hashes(texts):
            shingles = config.shingles(words)
            shingle_counts.append(len(shingles))
            signatures.extend(config.signatures([shingles]))
        columns = [
            pa.array(shingle_counts, pa.int64()),
            to_list_array(signatures, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    sketches = docs.select(
        "doc_id", text_sha256().alias("text_sha256"), sketch("text").alias("sketch")
    )
    return sketches.select(
        monotonically_increasing_id().alias("node"), "doc_id", "text_sha256", "sketch.*"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return `node` and `original_id` for rows whose text is identical to that of a lower-numbered node."""
    text_stats = aggregate_for_skew_join(
        sketches,
        ["text_sha256"],
        F.min("node").alias("original_id"),
        F.count("*").alias("copies"),
    )
    duplicates = join_salted(
        sketches, text_stats.where("copies > 1"), "text_sha256", "node"
    )
    return duplicates.where("node != original_id").select("node", "original_id")


def _compute_prefixes(
    postings: DataFrame, hot_keys: HotKeys, config: SimilarityConfig
) -> DataFrame:
    """Return `node` and its shared prefix `lists` for each text that can reach the collision threshold."""
    list_stats = aggregate_for_skew_join(
        postings, ["list"], F.count("*").alias("length"), F.min("node").alias("leader")
    )
    lists_by_length = sort_array(collect_list(struct("length", "list", "leader")))
    prefix_length = size("lists") - (config.min_collisions - 1)
    return (
        hot_keys.join(postings, list_stats.where("length > 1"), "node")
        .groupBy("node")
        .agg(lists_by_length.alias("lists"))
        .where(prefix_length > 0)
        .select("node", F.slice("lists", 1, prefix_length).alias("lists"))
    )


def _with_texts(prefixes: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    nodes = broadcast_if_small(prefixes.select("node"))
    candidates = materialize(
        sketches.drop("signature").join(nodes, "node", "left_semi"), "wanted"
    )
    texts = docs.select("doc_id", "text")
    ids = candidates.select("doc_id")
    texts = texts.join(
        broadcast_if_small(ids), texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi"
    )
    texts = texts.select(text_sha256().alias("text_sha256"), "text").dropDuplicates(
        ["text_sha256"]
    )
    return (
        prefixes.join(candidates, "node")
        .join(texts, "text_sha256")
        .drop("doc_id", "text_sha256")
    )


def _prune_long_posting_lists(
    candidates: DataFrame, hot_keys: HotKeys, config: SimilarityConfig
) -> DataFrame:
    """Replace each text's `lists` with a `prefix` of the lists that may hold a match, and a `home` blocking key.

    Long posting lists come from templates and from variants of one text. A shingle found in no other text on a long
    list cannot contribute to a match there, so a text with too many unique shingles need not be compared at all.
    `home` is the smallest node id on the remaining lists, so very similar texts tend to share it.
    """

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            config.shingles(words).view(np.int64)
            for _, words in iter_word_hashes(texts)
        ]
        return to_list_array(shingle_sets, pa.int64())

    unique_shingle_counts = (
        candidates.where(array_max("lists.length") > LONG_POSTING_LIST_SIZE)
        .select("node", explode(shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("texts"))
        .where("texts = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    postings = candidates.select("node", "n_shingles", "lists").join(
        unique_shingle_counts, "node", "left"
    )
    postings = postings.select("node", "n_shingles", "own", inline("lists"))
    min_set_sizes = aggregate_for_skew_join(
        postings, ["list"], F.min("n_shingles").alias("smallest")
    )
    max_intersection = col("n_shingles") - zeroifnull("own")
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    prefixes = (
        hot_keys.join(postings, min_set_sizes, "node")
        .where(
            (col("length") <= LONG_POSTING_LIST_SIZE)
            | (100 * max_intersection >= config.percent * min_union)
        )
        .groupBy("node")
        .agg(collect_list("list").alias("prefix"), F.min("leader").alias("home"))
    )
    return candidates.drop("lists").join(prefixes, "node")


def _relabel_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `component` with the root it was merged into, if any."""
    nodes = join_salted(
        nodes, roots.withColumnRenamed("node", "component"), "component", "node", "left"
    )
    return nodes.withColumn("component", coalesce("root", "component")).drop("root")


def _with_block_count(df: DataFrame, group_col: str, block_shingles: int) -> DataFrame:
    return with_group_aggregates(
        df, group_col, "node", ceil(F.sum("weight") / block_shingles).alias("blocks")
    )


def _block(group_col: str, seed: int) -> Column:
    """Return a text's block id within its group. Each `seed` gives an independent hash partitioning."""
    salt = when(
        col("blocks") > 1,
        struct(lit(seed), pmod(xxhash64("node", lit(seed)), col("blocks"))),
    )
    return xxhash64(group_col, salt)


def _build_home_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Build one tile per `home` key. Large groups are partitioned in two independent ways so their blocks overlap."""
    tiles = array_distinct(array(_block("home", 0), _block("home", 1)))
    candidates = _with_block_count(candidates, "home", block_shingles)
    return candidates.select(
        explode(tiles).alias("tile"),
        col("node").alias("side"),
        "component",
        "prefix",
        "text",
    )


def _build_cross_block_tiles(
    candidates: DataFrame, roots: DataFrame, hot_keys: HotKeys, block_shingles: int
) -> DataFrame:
    """Build tiles that cover every pair of texts that share a prefix list and are not yet connected.

    In any such pair, at least one text is outside the list's largest component by weight (an `outsider`).
    Outsiders are paired with every block on the list, and other texts only with blocks that contain outsiders.
    A large component gets dedicated blocks, so it is never compared with itself again.
    """
    component = coalesce("root", "node").alias("component")
    assignments = candidates.join(roots, "node", "left").select(
        "node", component, "home", "weight"
    )
    assignments = with_group_aggregates(
        assignments, "component", "node", F.sum("weight").alias("total")
    )
    group_key = when(
        2 * col("total") > block_shingles, -1 - col("component")
    ).otherwise(col("home"))
    assignments = _with_block_count(
        assignments.withColumn("group", group_key), "group", block_shingles
    )
    assignments = assignments.select(
        "node", "component", "total", _block("group", 0).alias("side")
    )
    candidates = candidates.join(
        broadcast_if_small(materialize(assignments, "blocks")), "node"
    )

    postings = candidates.select(
        "node", "component", "total", "side", explode("prefix").alias("list")
    )
    largest = aggregate_for_skew_join(
        postings, ["list"], F.max(struct("total", "component")).alias("heaviest")
    )
    is_outside_largest = (col("component") != col("heaviest.component")).alias(
        "outsider"
    )
    postings = hot_keys.join(postings, largest, "node").select(
        "list", "node", "side", is_outside_largest
    )
    postings = materialize(postings, "postings")

    def pair_with_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        return hot_keys.join(
            left, right.select("list", col("side").alias("host")).distinct(), "node"
        )

    outside = postings.where("outsider")
    inside = postings.where("NOT outsider")
    tile = xxhash64(least("side", "host"), greatest("side", "host")).alias("tile")
    side = (
        when(col("side") == col("host"), col("node"))
        .otherwise(col("side"))
        .alias("side")
    )
    tiles = (
        pair_with_blocks(outside, postings)
        .union(pair_with_blocks(inside, outside))
        .select("node", tile, side)
        .distinct()
    )
    return tiles.join(candidates.drop("side"), "node").select(
        "tile", "side", "component", "prefix", "text"
    )


def _links(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = _join_tile(tile, config)
        edges = np.unique(
            np.column_stack([old_labels, new_labels])[old_labels != new_labels], axis=0
        )
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "source bigint, target bigint"
    )


def _join_tile(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Return each text's component label after merging matching texts from different sides of the tile.

    For each text, the short posting lists in its prefix are merged to count collisions. Its long lists are
    skipped, and only looked up for the candidates that the merge found (Li et al., "Efficient Merging
    and Filtering Algorithms for Approximate String Searches", 2008).
    """
    component = tile["component"].to_numpy().copy()
    side = tile["side"].to_numpy()
    shingle_sets = [
        config.shingles(words) for _, words in iter_word_hashes(tile["text"])
    ]
    signatures = config.signatures(shingle_sets)
    min_collisions = config.min_collisions
    prefixes = tile["prefix"].to_pylist()
    posting_lists = _build_posting_lists(signatures, prefixes)

    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(
        shingle_ids, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
    )
    in_probe = np.zeros(len(vocabulary), bool)

    for probe, prefix in enumerate(prefixes):
        prefix_hits = np.bincount(
            np.concatenate([posting_lists[key] for key in prefix])
        )[:probe]
        is_eligible = (component[:probe] != component[probe]) & (
            side[:probe] != side[probe]
        )
        candidates = np.flatnonzero((prefix_hits > 0) & is_eligible)
        if not len(candidates):
            continue
        in_suffix = ~np.isin(signatures[probe], prefix)
        collisions = prefix_hits[candidates] + (
            (signatures[candidates] == signatures[probe]) & in_suffix
        ).sum(axis=1)

        in_probe[shingle_sets[probe]] = True
        for other in candidates[collisions >= min_collisions].tolist():
            if component[other] != component[probe]:
                overlap = np.count_nonzero(in_probe[shingle_sets[other]])
                if 100 * overlap >= config.percent * (
                    len(shingle_sets[probe]) + len(shingle_sets[other]) - overlap
                ):
                    min_label, max_label = sorted((component[probe], component[other]))
                    component[component == max_label] = min_label
        in_probe[shingle_sets[probe]] = False
    return component


def _build_posting_lists(
    signatures: np.ndarray, prefixes: list[list[int]]
) -> dict[int, np.ndarray]:
    """Build an inverted index from each (coordinate, value) key in any prefix to the tile's texts with that key."""
    text_indices, coordinates = np.nonzero(
        np.isin(signatures, np.concatenate(prefixes))
    )
    posting_lists = defaultdict(list)
    for key, text_idx in zip(
        signatures[text_indices, coordinates].tolist(), text_indices.tolist()
    ):
        posting_lists[key].append(text_idx)
    return {key: np.array(postings) for key, postings in posting_lists.items()}
