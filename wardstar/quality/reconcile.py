"""Reconcile reports on the normalized tables against the same reports on the star schema.

The star schema is read from `warehouse` if given, and is otherwise derived from the source as a load would build it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardstar.functions.dates import month_from_key, month_start
from wardstar.functions.numbers import total
from wardstar.functions.rows import explode_structs, make_struct
from wardstar.operators.relational import differences, union_all
from wardstar.operators.sizing import sized_shuffles
from wardstar.reports.code_pairs import (
    CODE_COLUMNS,
    PAIR_TABLES,
    build_source_pairs,
    build_star_pairs,
)
from wardstar.reports.joins import (
    claims_by_specialty,
    sum_per_encounter,
    with_specialty,
)
from wardstar.reports.readmissions import (
    flag_fact_readmissions,
    flag_source_readmissions,
)
from wardstar.reports.volume import (
    MONTHLY_GROUP_COLUMNS,
    monthly_encounters_source,
    count_facts_by_month,
)
from wardstar.sources.files import materialize
from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.readers import Source, open_source
from wardstar.warehouse.claims import get_effective_claims
from wardstar.warehouse.dimensions import with_label
from wardstar.warehouse.options import BRIDGES_ONLY, ENCOUNTERS_ONLY, REVENUE_ONLY
from wardstar.warehouse.schema import FACT_ENCOUNTERS, SPECIALTY
from wardstar.warehouse.star import StarView, open_mart, open_star


def reconcile_monthly_encounters(
    spark: SparkSession, source: Source, warehouse: Source | None = None
) -> DataFrame:
    """Return the monthly encounter groups whose counts differ between the source and star reports."""
    star = open_star(spark, warehouse or source, ENCOUNTERS_ONLY)
    return differences(
        monthly_encounters_source(spark, source).toDF(
            *MONTHLY_GROUP_COLUMNS, "source_encounters", "source_patients"
        ),
        count_facts_by_month(star).toDF(
            *MONTHLY_GROUP_COLUMNS, "star_encounters", "star_patients"
        ),
        MONTHLY_GROUP_COLUMNS,
    )


def reconcile_code_pairs(
    spark: SparkSession, source: Source, warehouse: Source | None = None
) -> DataFrame:
    """Return all code pairs, not just the top N, whose counts differ between the link and bridge tables."""
    tables = open_source(spark, source)
    with sized_shuffles(*map(tables.read, BRIDGES_ONLY.child_tables)):
        star = open_mart(spark, warehouse or source, BRIDGES_ONLY, *PAIR_TABLES)
        mismatches_df = differences(
            build_source_pairs(tables)
            .counts()
            .toDF(*CODE_COLUMNS, "source_pair_rows", "source_encounters"),
            build_star_pairs(star)
            .counts()
            .toDF(*CODE_COLUMNS, "star_pair_rows", "star_encounters"),
            CODE_COLUMNS,
        )
        return materialize(mismatches_df, "differing-pairs")


def reconcile_readmissions(
    spark: SparkSession, source: Source, warehouse: Source | None = None
) -> DataFrame:
    """Return stays whose timestamp-based and date-based readmission flags differ.

    Stays missing from the fact table are included with a null `star_readmitted`.
    """
    tables = open_source(spark, source)
    star = open_star(spark, warehouse or source, ENCOUNTERS_ONLY)
    source_flags_df = with_specialty(
        flag_source_readmissions(tables.read(ENCOUNTERS)), tables
    )
    star_flags_df = flag_fact_readmissions(star).select(
        "encounter_id", col("readmitted").alias("star_readmitted")
    )
    return (
        source_flags_df.select(
            "encounter_id",
            "specialty_name",
            col("readmitted").alias("source_readmitted"),
        )
        .join(star_flags_df, "encounter_id", "left")
        .where(~col("source_readmitted").eqNullSafe(col("star_readmitted")))
    )


def reconcile_monthly_revenue(
    spark: SparkSession, source: Source, warehouse: Source | None = None
) -> DataFrame:
    """Reconcile revenue by claim month with revenue by encounter month, to the cent.

    Every row should satisfy `source_amount - dropped_amount - moved_out_amount + moved_in_amount = star_amount`.
    `star_amount` is read from the fact table's totals, so a row that does not balance means the warehouse
    is out of sync with its source. Given a warehouse, the comparison uses the claims it should contain:
    those up to its cutoff, including the corrections already applied to it.
    """
    tables = open_source(spark, source)
    star = open_star(spark, warehouse or source, REVENUE_ONLY)
    claims_df = (
        tables.read(BILLING)
        if isinstance(star, StarView)
        else get_effective_claims(star, tables)
    )
    star_totals_df = (
        with_label(star.read(FACT_ENCOUNTERS).where("claim_count > 0"), star, SPECIALTY)
        .groupBy(
            month_from_key("encounter_date_key").alias("month_start"), "specialty_name"
        )
        .agg(total("total_allowed_amount").alias("stored"))
    )
    encounter_months_df = star.read(FACT_ENCOUNTERS).select(
        "encounter_id", month_from_key("encounter_date_key").alias("loaded_in")
    )
    claim_totals_df = sum_per_encounter(
        claims_df,
        month_start("claim_date").alias("claimed_in"),
        {"amount": col("allowed_amount")},
    )
    movements_df = (
        claims_by_specialty(
            claim_totals_df.join(encounter_months_df, "encounter_id", "left"), tables
        )
        .groupBy("specialty_name", "claimed_in", "loaded_in")
        .agg(total("amount").alias("amount"))
    )
    claim_month = col("claimed_in")
    encounter_month = col("loaded_in")
    month_entries = [
        make_struct(month_start=claim_month, outgoing=True),
        make_struct(month_start=encounter_month, outgoing=False),
    ]
    is_outgoing = col("outgoing")
    is_loaded = encounter_month.isNotNull()
    is_moved = is_loaded & ~claim_month.eqNullSafe(encounter_month)

    def sum_amount_if(condition: Column) -> Column:
        return total(when(condition, col("amount")))

    return (
        union_all(
            [
                movements_df.select("*", explode_structs(month_entries)).where(
                    is_outgoing | is_loaded
                ),
                star_totals_df,
            ]
        )
        .groupBy("month_start", "specialty_name")
        .agg(
            sum_amount_if(is_outgoing).alias("source_amount"),
            sum_amount_if(is_outgoing & ~is_loaded).alias("dropped_amount"),
            sum_amount_if(is_outgoing & is_moved).alias("moved_out_amount"),
            sum_amount_if(~is_outgoing & is_moved).alias("moved_in_amount"),
            total("stored").alias("star_amount"),
        )
    )
