"""Joins and aggregations on the normalized tables that are shared by several reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, struct

from wardstar.functions.dates import month_start
from wardstar.operators.relational import all_not_null
from wardstar.sources.hospital import (
    BILLING,
    BILLING_FEED,
    ENCOUNTERS,
    PROVIDERS,
    SPECIALTIES,
)
from wardstar.sources.table import TableSource
from wardstar.warehouse.claims import current_claims
from wardstar.warehouse.schema import DIAGNOSES, Bridge


def with_specialty(rows: DataFrame, source: TableSource) -> DataFrame:
    """Look up `specialty_name` by `provider_id`, dropping rows with no matching provider or specialty."""
    # Chain the joins so that both lookup tables can be broadcast concurrently.
    with_provider_df = rows.join(
        source.read(PROVIDERS).selectExpr("provider_id", "specialty_id"), "provider_id"
    )
    return with_provider_df.join(source.read(SPECIALTIES), "specialty_id").drop(
        "specialty_id", "specialty_code"
    )


def claims_by_specialty(claims: DataFrame, source: TableSource) -> DataFrame:
    """Join claims to their encounter's columns and `specialty_name`, dropping unmatched claims."""
    return with_specialty(claims.join(source.read(ENCOUNTERS), "encounter_id"), source)


def sum_per_encounter(
    claims: DataFrame, label: Column | str, values: Mapping[str, Column]
) -> DataFrame:
    """Sum each value by `encounter_id` and the `label` column, such as the claim's month or status.

    Pre-aggregating before a join to encounters reduces skew from encounters with very many claims.
    """
    return claims.groupBy("encounter_id", label).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )


def sum_claims_by_month_and_specialty(
    claims: DataFrame, source: TableSource, values: Mapping[str, Column]
) -> DataFrame:
    """Sum each value by claim `month_start` and `specialty_name`."""
    claim_month = month_start("claim_date").alias("month_start")
    encounter_totals_df = claims_by_specialty(
        sum_per_encounter(claims, claim_month, values), source
    )
    return encounter_totals_df.groupBy("month_start", "specialty_name").agg(
        *(F.sum(name).alias(name) for name in values)
    )


def corrected_claims(source: TableSource) -> DataFrame:
    """Return the billing table with the billing feed's changes applied."""
    return current_claims(source.read(BILLING), source.read(BILLING_FEED))


def links_with_code(source: TableSource, bridge: Bridge) -> DataFrame:
    """Inner join link rows that have a non-null `encounter_id` to their code table. The code itself may be null."""
    codes_df = source.read(bridge.dimension.source).select(
        bridge.dimension.natural_key, bridge.dimension.label
    )
    return (
        source.read(bridge.links)
        .where(all_not_null("encounter_id"))
        .join(codes_df, bridge.dimension.natural_key)
    )


def encounter_codes(source: TableSource, bridge: Bridge) -> DataFrame:
    """Return the `encounter_id` and code of each link row with a non-null code, keeping duplicates."""
    code_column = bridge.dimension.label
    return (
        links_with_code(source, bridge)
        .where(all_not_null(code_column))
        .select("encounter_id", code_column)
    )


def primary_diagnoses(source: TableSource, encounters_df: DataFrame) -> DataFrame:
    """Return each given encounter's count of coded `diagnoses` and its first `icd10_code` by sequence and id."""
    # The sequence is a 32-bit integer, so replacing nulls with 2**31 sorts them last.
    sort_key = struct(
        coalesce("diagnosis_sequence", lit(2**31)), "encounter_diagnosis_id"
    )
    return (
        links_with_code(source, DIAGNOSES)
        .where(all_not_null("icd10_code"))
        .groupBy("encounter_id")
        .agg(
            min_by("icd10_code", sort_key).alias("icd10_code"),
            count("*").alias("diagnoses"),
        )
        .join(encounters_df, "encounter_id", "left_semi")
    )
