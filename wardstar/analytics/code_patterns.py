"""Co-occurrence analysis of diagnosis and procedure codes. Duplicate codes within an encounter count once."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    count_distinct,
    expr,
    inline,
    json_tuple,
    lit,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from wardstar.operators.itemsets import frequent_itemsets
from wardstar.operators.pairs import GroupedPairs, common_items
from wardstar.operators.relational import union_all
from wardstar.operators.sizing import estimate_task_count
from wardstar.reports.code_pairs import CODE_COLUMNS
from wardstar.reports.joins import encounter_codes
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.readers import Source, open_source
from wardstar.warehouse.schema import BRIDGES, DIAGNOSES, PROCEDURES

ITEM_PREFIXES = {DIAGNOSES: "D:", PROCEDURES: "P:"}

# Number of counters in each frequent-items sketch.
COUNTERS = 8_192

# A sketch's count error is at most this factor times its number of input pairs per counter. The most frequent
# pairs are excluded from that number, so hash partitioning spreads the remainder evenly across sketches.
SKETCH_ERROR_FACTOR = 3.5
HEADROOM = 2


def diagnosis_pair_lift(
    spark: SparkSession, source: Source, min_encounters: int = 5
) -> DataFrame:
    """Return co-occurring diagnosis pairs with their lift, the ratio of observed to expected encounter counts."""
    tables = open_source(spark, source)
    codes, num_tasks = encounter_codes(tables, DIAGNOSES), estimate_task_count(
        tables.read(DIAGNOSES.links), fan_out=2
    )
    total_encounters = codes.agg(count_distinct("encounter_id")).scalar()
    support = (
        codes.repartition(num_tasks, *codes.columns)
        .distinct()
        .groupBy("icd10_code")
        .agg(expr("count(*) support"))
    )
    # A pair's support cannot exceed that of either code, so prune infrequent codes before generating pairs.
    frequent_codes = materialize(
        support.where(col("support") >= min_encounters), "common-diagnoses"
    )
    codes = codes.join(frequent_codes, "icd10_code", "left_semi")

    join_sides = [
        codes.withColumnRenamed("icd10_code", name) for name in ("code_a", "code_b")
    ]
    expected_count = (
        col("encounters_a").cast("double") * col("encounters_b") / total_encounters
    )
    return (
        GroupedPairs(
            *join_sides,
            "encounter_id",
            keep=col("code_a") < col("code_b"),
            tasks=num_tasks,
        )
        .frequent(min_encounters)
        .join(frequent_codes.toDF("code_a", "encounters_a"), "code_a")
        .join(frequent_codes.toDF("code_b", "encounters_b"), "code_b")
        .select(
            "code_a",
            "code_b",
            col("groups").alias("encounters_both"),
            "encounters_a",
            "encounters_b",
        )
        .withColumn("lift", col("encounters_both") / expected_count)
    )


def frequent_code_sets(
    spark: SparkSession,
    source: Source,
    one_in: int = 500,
    min_encounters: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of diagnosis and procedure codes found in at least 1 / `one_in` of coded encounters."""
    tables = open_source(spark, source)
    items = union_all(
        encounter_codes(tables, bridge).select(
            col("encounter_id").alias("group"),
            concat(lit(prefix), bridge.dimension.label).alias("item"),
        )
        for bridge, prefix in ITEM_PREFIXES.items()
    )
    min_support = max(
        min_encounters, math.ceil(items.select("group").distinct().count() / one_in)
    )
    return frequent_itemsets(items, min_support, max_size).select(
        array_join("itemset", "|").alias("code_set"),
        size("itemset").alias("set_size"),
        col("support").alias("encounter_count"),
    )


def approx_frequent_pairs(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Return diagnosis-procedure pairs found in at least `share` of the encounters that have both code types.

    Pairs of frequent codes are counted in frequent-items sketches, which evict rare pairs. Enough sketches
    are used to keep each count's error within half the threshold, with at least one per shuffle partition.
    """
    tables = open_source(spark, source)
    diagnoses, procedures = (encounter_codes(tables, bridge) for bridge in BRIDGES)
    encounters = (
        diagnoses.select("encounter_id")
        .distinct()
        .intersect(procedures.select("encounter_id").distinct())
    )
    total = encounters.count()
    threshold = share * total
    tolerance = max(share * total / 2, 1)

    prune_fns = [
        partial(common_items, df, code_col, int(threshold))
        for df, code_col in zip((diagnoses, procedures), CODE_COLUMNS)
    ]
    pruned_dfs = run_concurrently(spark, prune_fns)
    min_sketches = math.ceil(
        HEADROOM
        * SKETCH_ERROR_FACTOR
        * _count_code_pairs(*pruned_dfs)
        / (COUNTERS * tolerance)
    )
    num_sketches = max(
        min_sketches, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    counts = _estimate_pair_counts(
        GroupedPairs(*pruned_dfs, "encounter_id").each(), num_sketches
    )
    return counts.where(col("groups") / max(total, 1) >= share).select(
        *CODE_COLUMNS,
        col("groups").alias("approx_encounters"),
        lit(total).cast("long").alias("total_encounters"),
    )


def _count_code_pairs(diagnoses: DataFrame, procedures: DataFrame) -> int:
    """Sum the number of distinct diagnosis-procedure pairs per encounter, without generating the pairs."""
    left, right = (
        df.groupBy("encounter_id").agg(count_distinct(code_col).alias(code_col))
        for df, code_col in zip((diagnoses, procedures), CODE_COLUMNS)
    )
    return (
        left.join(right, "encounter_id")
        .agg(zeroifnull(F.sum(col(CODE_COLUMNS[0]) * col(CODE_COLUMNS[1]))))
        .first()[0]
    )


def _estimate_pair_counts(pairs: DataFrame, num_sketches: int) -> DataFrame:
    """Return the estimated count (`groups`) of each pair retained by its sketch."""
    top_k = call_function(
        "approx_top_k", to_json(struct(*CODE_COLUMNS)), lit(COUNTERS), lit(COUNTERS)
    )
    top_pairs = pairs.groupBy(pmod(xxhash64(*CODE_COLUMNS), lit(num_sketches))).agg(
        top_k.alias("top")
    )
    return (
        top_pairs.select(inline("top"))
        .select(json_tuple("item", *CODE_COLUMNS), "count")
        .toDF(*CODE_COLUMNS, "groups")
    )
