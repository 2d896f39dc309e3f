"""Graph analytics: patient entity resolution and the provider handoff network."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    struct,
    translate,
    trim,
    zeroifnull,
)

from wardstar.functions.dates import add_days
from wardstar.operators.graph import connected_components, page_rank
from wardstar.operators.ordered import OrderedGroups
from wardstar.operators.relational import (
    join_totals,
    later_copies,
    all_not_null,
    aggregate_for_skew_join,
    union_all,
)
from wardstar.sources.files import materialize
from wardstar.sources.hospital import ENCOUNTERS, PATIENTS, PROVIDERS
from wardstar.sources.readers import Source, open_source

# Two records are duplicates if they match on all columns of any one rule.
MATCH_RULES = (("mrn",), ("first_name", "last_name", "date_of_birth"))
NORMALIZED_COLUMNS = ("mrn", "first_name", "last_name")


def duplicate_patient_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient record with the lowest patient ID and the size of its duplicate cluster.

    Matching is transitive. Each record is linked only to its lowest-ID match under each rule,
    so a large group of duplicates produces one edge per record rather than one per pair.
    """
    patients = open_source(spark, source).read(PATIENTS)
    normalized = patients.withColumns(
        {name: _normalize_text(name) for name in NORMALIZED_COLUMNS}
    )
    matches = union_all(
        later_copies(normalized, rule, "patient_id") for rule in MATCH_RULES
    )
    master_ids = connected_components(
        matches.select("patient_id", "original_id").toDF("source", "target")
    )
    master_ids = master_ids.toDF("patient_id", "master_patient_id")
    duplicate_counts = aggregate_for_skew_join(
        master_ids, ["master_patient_id"], count("*").alias("copies")
    )
    return (
        patients.join(master_ids, "patient_id", "left")
        .withColumn("master_patient_id", coalesce("master_patient_id", "patient_id"))
        .join(duplicate_counts, "master_patient_id", "left")
        .select(
            "patient_id",
            "master_patient_id",
            (zeroifnull("copies") + 1).alias("cluster_size"),
        )
    )


def _normalize_text(col_name: str) -> Column:
    """Trim spaces and lowercase ASCII letters to ignore data entry differences. Empty strings become null."""
    return nullif(
        translate(trim(col_name), string.ascii_uppercase, string.ascii_lowercase),
        lit(""),
    )


def count_handoffs(encounters: DataFrame, days: int) -> DataFrame:
    """Count (as `weight`) consecutive patient visits within `days` from provider `source` to another, `target`."""
    visits = OrderedGroups.of(
        encounters, ["patient_id"], ["encounter_date", "encounter_id"]
    )
    return (
        visits.last_before(previous=struct("provider_id", "encounter_date"))
        .rows.where(col("previous.provider_id") != col("provider_id"))
        .where(col("encounter_date") <= add_days(col("previous.encounter_date"), days))
        .groupBy(
            col("previous.provider_id").alias("source"),
            col("provider_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )


def provider_handoff_rank(
    spark: SparkSession,
    source: Source,
    days: int = 30,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each provider's inbound and outbound handoff counts and PageRank in the handoff graph."""
    tables = open_source(spark, source)
    providers = tables.read(PROVIDERS).select("provider_id")
    encounters = tables.read(ENCOUNTERS).where(
        all_not_null("patient_id", "encounter_date")
    )
    valid_encounters = materialize(
        encounters.join(providers, "provider_id", "left_semi"), "attended-encounters"
    )
    edges = materialize(count_handoffs(valid_encounters, days), "handoffs")

    ranked = page_rank(providers.toDF("node"), edges, iterations, damping).toDF(
        "provider_id", "score"
    )
    for endpoint_col, count_col in {
        "target": "handoffs_in",
        "source": "handoffs_out",
    }.items():
        counts = edges.groupBy(col(endpoint_col).alias("provider_id")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = join_totals(ranked, counts, ["provider_id"])
    return ranked.select("provider_id", "handoffs_in", "handoffs_out", "score")
