"""Level-wise frequent itemset mining, as in Agrawal and Srikant's Apriori.

Unlike Spark's FP-growth, this caps the itemset size, so that a long list of items shared by many
groups is not expanded into all of its subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from wardstar.operators.pairs import common_items
from wardstar.operators.relational import union_all
from wardstar.sources.files import materialize

# Larger baskets are replicated across tasks, each of which seeds itemsets from up to this many items.
ITEMS_PER_TILE = 32


def frequent_itemsets(items: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return each frequent, sorted `itemset` of 2 to `max_size` items and its `support`, given (`group`, `item`) rows.

    A group's basket holds only its distinct common items, and identical baskets are counted together.
    Only frequent itemsets are extended, which avoids enumerating every combination within a basket.
    """
    baskets = (
        common_items(items, "item", min_support)
        .groupBy("group")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .where(F.size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("groups"))
    )
    item_cols = [f"item_{position}" for position in range(max_size)]
    occurrences = _seed_itemsets(materialize(baskets, "baskets"), item_cols[0])
    levels = []
    for size in range(2, max_size + 1):
        occurrences = _extend_itemsets(occurrences, item_cols[size - 1])
        candidates = occurrences.groupBy(*item_cols[:size]).agg(
            F.sum("groups").alias("support")
        )
        frequent = materialize(
            candidates.where(col("support") >= min_support), "frequent-itemsets"
        )
        levels.append(
            frequent.select(array(*item_cols[:size]).alias("itemset"), "support")
        )
        occurrences = occurrences.join(frequent, item_cols[:size], "left_semi")
    return union_all(levels)


def _seed_itemsets(baskets: DataFrame, item_col: str) -> DataFrame:
    """Create a 1-itemset from every item of every basket, distributing large baskets across tasks."""
    baskets = baskets.withColumn("tiles", ceil(F.size("rest") / ITEMS_PER_TILE))
    tiles = baskets.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    # Tiles are few but expensive to process, so Spark must not coalesce these partitions by input size.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.where("tiles = 1").union(
        tiles.where("tiles > 1").repartition(num_partitions, "rest", "tile")
    )
    return _extend_itemsets(tiles, item_col, only="position % tiles = tile").drop(
        "tiles", "tile"
    )


def _extend_itemsets(
    occurrences: DataFrame, item_col: str, only: str = "true"
) -> DataFrame:
    """Extend each itemset by exploding `rest` into `item_col`, keeping only the subsequent items in `rest`."""
    return (
        occurrences.select("*", posexplode("rest").alias("position", item_col))
        .where(only)
        .withColumn("rest", F.slice("rest", col("position") + 2, F.size("rest")))
        .drop("position")
    )
