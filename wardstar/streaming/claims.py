"""Streaming jobs for billing: claim feed validation and unbilled encounter tracking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, when

from wardstar.functions.dates import as_date
from wardstar.functions.rows import first_match
from wardstar.operators.constraints import too_long
from wardstar.operators.relational import (
    filter_by_batch_ids,
    matching,
    all_not_null,
    aggregate_for_skew_join,
    union_all,
)
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.hospital import BILLING, BILLING_FEED, ENCOUNTERS
from wardstar.sources.readers import Export, open_file_source
from wardstar.sources.store import Draft, open_store, partitions_of
from wardstar.sources.table import Field, Partitioning, Table
from wardstar.streaming.sink import run_stream, ensure_tables

ACCEPTED = "accepted"

_VALIDATED_MESSAGE_FIELDS = (
    *BILLING_FEED.fields,
    Field("outcome", "string", required=True),
)
_BY_POSTED_MONTH = Partitioning.by_month("posted_month", "posted_at")

ACCEPTED_MESSAGES = Table(
    "accepted_messages",
    "Valid feed messages, once each.",
    _VALIDATED_MESSAGE_FIELDS,
    partitioning=_BY_POSTED_MONTH,
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    "Invalid feed messages, once each.",
    _VALIDATED_MESSAGE_FIELDS,
    partitioning=_BY_POSTED_MONTH,
)

UNBILLED_ENCOUNTERS = Table(
    "unbilled_encounters",
    "Discharged encounters that have no claim, or only late ones.",
    (
        Field("encounter_id", "bigint"),
        Field("discharge_day", "date", required=True),
        Field("first_claim_date", "date"),
        Field("billing_state", "string", required=True),
    ),
    partitioning=Partitioning.by_month("discharge_month", "discharge_day"),
)


def stream_claim_intake(
    spark: SparkSession,
    source: str | Export,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the claim feed: deduplicate messages and route each to the accepted or quarantine table.

    A redelivered message is identical to the original, including `posted_at`. However late it arrives,
    deduplication only needs to scan that month's partition, so the job needs no streaming state.
    """
    file_source = open_file_source(spark, source)
    output_tables = (ACCEPTED_MESSAGES, QUARANTINED_MESSAGES)
    rejection_rules = {
        "status_too_long": too_long(BILLING_FEED.field("claim_status")),
        "no_encounter": ~all_not_null("encounter_id"),
        "unknown_encounter": ~all_not_null("known"),
    }

    def route_messages(draft: Draft, batch_df: DataFrame) -> None:
        months = partitions_of(ACCEPTED_MESSAGES, batch_df)
        # Filter both large tables to the batch's keys first, so that a small batch shuffles neither.
        seen_df = matching(
            union_all(draft.read(table, months) for table in output_tables),
            batch_df,
            "message_id",
        )
        encounters_df = filter_by_batch_ids(
            file_source.read(ENCOUNTERS), batch_df, "encounter_id"
        )
        encounter_lookup_df = aggregate_for_skew_join(
            encounters_df, ["encounter_id"], count("*").alias("known")
        )
        new_df = (
            batch_df.distinct()
            .join(seen_df, "message_id", "left_anti")
            .join(encounter_lookup_df, "encounter_id", "left")
        )
        validated_df = materialize(
            new_df.withColumn("outcome", first_match(rejection_rules, ACCEPTED)),
            "screened-messages",
        )
        is_accepted = col("outcome") == ACCEPTED
        writes = zip(
            output_tables,
            (validated_df.where(is_accepted), validated_df.where(~is_accepted)),
        )
        run_concurrently(
            spark, [partial(draft.append, table, df) for table, df in writes]
        )

    initial_snapshot = ensure_tables(open_store(spark, location), *output_tables)
    snapshot = run_stream(
        file_source.stream(BILLING_FEED),
        initial_snapshot,
        "claim-intake",
        route_messages,
        every,
    )
    return union_all(map(snapshot.read, output_tables)).drop(
        "claim_date", "claim_status"
    )


def stream_unbilled_encounters(
    spark: SparkSession,
    source: str | Export,
    location: str | None = None,
    every: str | None = None,
    grace_days: int = 30,
) -> DataFrame:
    """Maintain the table of discharged encounters with no claim dated within `grace_days` of discharge.

    Encounters and claims are combined in a streaming aggregation rather than a stream-stream join. Either
    may arrive first, and the state is two dates per encounter regardless of its number of claims.
    """
    file_source = open_file_source(spark, source)
    discharges_df = file_source.stream(ENCOUNTERS).where(all_not_null("discharge_date"))
    claims_df = file_source.stream(BILLING).where(
        all_not_null("encounter_id", "claim_date")
    )
    billing_dates_df = (
        union_all(
            [
                discharges_df.select("encounter_id", "discharge_date"),
                claims_df.select("encounter_id", "claim_date"),
            ]
        )
        .groupBy("encounter_id")
        .agg(
            as_date(F.max("discharge_date")).alias("discharge_day"),
            F.min("claim_date").alias("first_claim_date"),
        )
    )
    is_billed = all_not_null("first_claim_date")
    status_cols = {
        "billing_state": when(is_billed, "billed_late").otherwise("unbilled"),
        "timely": is_billed
        & (col("first_claim_date") <= date_add("discharge_day", grace_days)),
    }

    def merge_unbilled(draft: Draft, batch_df: DataFrame) -> None:
        changes_df = materialize(
            batch_df.where(all_not_null("discharge_day")).withColumns(status_cols),
            "billing-progress",
        )
        draft.merge(UNBILLED_ENCOUNTERS, changes_df, delete_when="timely")

    initial_snapshot = ensure_tables(open_store(spark, location), UNBILLED_ENCOUNTERS)
    return run_stream(
        billing_dates_df, initial_snapshot, "unbilled-encounters", merge_unbilled, every
    ).read(UNBILLED_ENCOUNTERS)
