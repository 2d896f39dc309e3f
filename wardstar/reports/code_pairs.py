"""Co-occurrence of diagnosis and procedure codes on the same encounter.

Ids that share a code are grouped together. `pair_rows` counts pairs of link rows, and `encounter_count`
counts distinct encounters. Pairs are ranked by `encounter_count`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.pairs import GroupedPairs, find_wide_groups
from wardstar.operators.sizing import estimate_task_count
from wardstar.reports.joins import links_with_code
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import TableSource
from wardstar.warehouse.bridges import get_wide_encounters
from wardstar.warehouse.dimensions import with_label
from wardstar.warehouse.options import BRIDGES_ONLY
from wardstar.warehouse.schema import BRIDGES, DIM_SPECIALTY, FACT_ENCOUNTERS, SPECIALTY
from wardstar.warehouse.star import open_mart, read_date_range

CODE_COLUMNS = ("icd10_code", "cpt_code")
PAIR_TABLES = tuple(
    table for bridge in BRIDGES for table in (bridge.table, bridge.dimension.table)
)


def top_pairs_source(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the most frequent diagnosis-procedure code pairs from the normalized link tables."""
    return (
        build_source_pairs(open_source(spark, source))
        .most_common(top)
        .withColumnRenamed("groups", "encounter_count")
    )


def top_pairs_star(
    spark: SparkSession,
    source: Source,
    top: int = 20,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the most frequent diagnosis-procedure code pairs from the stored bridge tables.

    `first_day` and `last_day` restrict the report to encounters in that date range.
    """
    pairs = build_star_pairs(
        open_mart(spark, source, BRIDGES_ONLY, *PAIR_TABLES), None, first_day, last_day
    )
    return pairs.most_common(top).withColumnRenamed("groups", "encounter_count")


def top_pairs_by_specialty(
    spark: SparkSession, source: Source, top: int = 20
) -> DataFrame:
    """Return the most frequent diagnosis-procedure code pairs for each specialty."""
    star = open_mart(
        spark, source, BRIDGES_ONLY, *PAIR_TABLES, FACT_ENCOUNTERS, DIM_SPECIALTY
    )
    specialties_df = with_label(star.read(FACT_ENCOUNTERS), star, SPECIALTY).select(
        "encounter_key", "specialty_name"
    )
    ranked_df = build_star_pairs(star, specialties_df).most_common(
        top, ["specialty_name"]
    )
    return ranked_df.selectExpr(
        "specialty_name",
        "rank AS pair_rank",
        *CODE_COLUMNS,
        "pair_rows",
        "groups AS encounter_count",
    )


def build_source_pairs(source: TableSource) -> GroupedPairs:
    code_dfs = (
        links_with_code(source, bridge).select("encounter_id", bridge.dimension.label)
        for bridge in BRIDGES
    )
    link_dfs = [source.read(bridge.links) for bridge in BRIDGES]
    return GroupedPairs(
        *code_dfs,
        "encounter_id",
        wide_groups=find_wide_groups(link_dfs, "encounter_id"),
        tasks=estimate_task_count(*link_dfs),
    )


def build_star_pairs(
    star: TableSource,
    attributes_df: DataFrame | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> GroupedPairs:
    """Build code pairs from the bridge tables.

    Both bridges contain `encounter_key`, so the fact table is needed only to supply extra grouping
    columns through `attributes_df`.
    """
    bridge_dfs = [
        read_date_range(star, bridge.table, first_day, last_day) for bridge in BRIDGES
    ]
    diagnoses_df, procedures_df = (
        with_label(bridge_df, star, bridge.dimension).select(
            "encounter_key", bridge.dimension.label
        )
        for bridge_df, bridge in zip(bridge_dfs, BRIDGES)
    )
    if attributes_df is not None:
        procedures_df = procedures_df.join(attributes_df, "encounter_key")
    return GroupedPairs(
        diagnoses_df,
        procedures_df,
        "encounter_key",
        wide_groups=get_wide_encounters(star),
        tasks=estimate_task_count(*bridge_dfs),
    )
