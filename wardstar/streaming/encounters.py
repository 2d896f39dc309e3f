"""Streaming jobs over encounters: the monthly report and readmission alerts.

State is stored in time-partitioned tables, so each micro-batch reads only the partitions it
affects and memory usage does not grow with history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from wardstar.functions.clinical import READMISSION_DAYS, is_discharged_stay
from wardstar.operators.relational import (
    join_null_safe,
    matching,
    all_not_null,
    union_all,
)
from wardstar.operators.temporal import join_next_event
from wardstar.reports.readmissions import discharge_events, encounter_start_events
from wardstar.reports.volume import MONTHLY_GROUP_COLUMNS, with_monthly_group
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.hospital import ENCOUNTERS
from wardstar.sources.readers import Export, open_file_source
from wardstar.sources.store import Draft, open_store, partitions_of
from wardstar.sources.table import Field, Partitioning, Table
from wardstar.streaming.sink import run_stream, ensure_tables

_GROUP_FIELDS = (
    Field("month_start", "date"),
    Field("specialty_name", "string"),
    Field("encounter_type", "string"),
)

MONTHLY_REPORT = Table(
    "monthly_encounters",
    "Encounters and unique patients by month, specialty and encounter type.",
    (
        *_GROUP_FIELDS,
        Field("total_encounters", "bigint"),
        Field("unique_patients", "bigint"),
    ),
    key_width=3,
)
MONTHLY_PATIENTS = Table(
    "monthly_patients",
    "The patients already counted in each group of the monthly report.",
    (*_GROUP_FIELDS, Field("patient_id", "bigint")),
    key_width=4,
    partitioning=Partitioning.by_month("month", "month_start"),
)

_ID_FIELDS = (Field("encounter_id", "bigint"), Field("patient_id", "bigint"))
_STAY_FIELDS = (*_ID_FIELDS, Field("discharge_date", "timestamp_ntz"))

READMISSION_ALERTS = Table(
    "readmission_alerts",
    "One row per stay that was followed by a return.",
    (*_STAY_FIELDS, Field("return_encounter_id", "bigint")),
)
PENDING_STAYS = Table(
    "waiting_stays",
    "Stays for which no return has arrived so far.",
    _STAY_FIELDS,
    partitioning=Partitioning.by_period("period", "discharge_date", READMISSION_DAYS),
)
CANDIDATE_RETURNS = Table(
    "possible_returns",
    "Of each micro-batch, every patient's first and last encounter per period.",
    (*_ID_FIELDS, Field("encounter_date", "timestamp_ntz")),
    partitioning=Partitioning.by_period("period", "encounter_date", READMISSION_DAYS),
)


def stream_monthly_encounters(
    spark: SparkSession,
    source: str | Export,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the monthly encounter report with exact distinct patient counts, including late-arriving data."""
    file_source = open_file_source(spark, source)

    def update_report(draft: Draft, encounters: DataFrame) -> None:
        visits_df = with_monthly_group(encounters, file_source).groupBy(
            *MONTHLY_PATIENTS.key
        )
        visits_df = materialize(
            visits_df.agg(count("*").alias("total_encounters")), "monthly-visits"
        )
        seen_df = matching(
            draft.read(MONTHLY_PATIENTS, partitions_of(MONTHLY_PATIENTS, visits_df)),
            visits_df,
            "patient_id",
        )
        visits_df = join_null_safe(
            visits_df,
            seen_df.withColumn("counted", lit(True)),
            MONTHLY_PATIENTS.key,
            "left",
        )
        is_new = all_not_null("patient_id") & ~all_not_null("counted")
        report_df = (
            union_all(
                [
                    draft.read(MONTHLY_REPORT),
                    visits_df.withColumn("unique_patients", is_new.cast("long")),
                ]
            )
            .groupBy(*MONTHLY_GROUP_COLUMNS)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("total_encounters", "unique_patients")
                )
            )
        )
        writes = [
            partial(draft.replace, MONTHLY_REPORT, report_df),
            partial(draft.append, MONTHLY_PATIENTS, visits_df.where(is_new)),
        ]
        run_concurrently(spark, writes)

    initial_snapshot = ensure_tables(
        open_store(spark, location), MONTHLY_REPORT, MONTHLY_PATIENTS
    )
    return run_stream(
        file_source.stream(ENCOUNTERS),
        initial_snapshot,
        "monthly-encounters",
        update_report,
        every,
    ).read(MONTHLY_REPORT)


def stream_readmission_alerts(
    spark: SparkSession,
    source: str | Export,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per inpatient stay once both the stay and a return encounter within 30 days have arrived."""
    initial_snapshot = ensure_tables(
        open_store(spark, location),
        READMISSION_ALERTS,
        PENDING_STAYS,
        CANDIDATE_RETURNS,
    )
    encounters = (
        open_file_source(spark, source)
        .stream(ENCOUNTERS)
        .where(all_not_null("patient_id"))
    )
    return run_stream(
        encounters,
        initial_snapshot,
        "readmission-alerts",
        _emit_readmission_alerts,
        every,
    ).read(READMISSION_ALERTS)


def _emit_readmission_alerts(draft: Draft, encounters: DataFrame) -> None:
    """Match new stays against all candidate returns, and new returns against pending stays.

    A return falls in the same period as the discharge or the next one, so only those partitions are read.
    """
    new_stays_df = PENDING_STAYS.conform(encounters.where(is_discharged_stay()))
    dated_encounters_df = encounters.where(all_not_null("encounter_date"))
    stay_periods, return_periods, _ = run_concurrently(
        draft.spark,
        [
            partial(partitions_of, PENDING_STAYS, new_stays_df),
            partial(partitions_of, CANDIDATE_RETURNS, dated_encounters_df),
            partial(
                draft.append,
                CANDIDATE_RETURNS,
                _first_and_last_per_period(dated_encounters_df),
            ),
        ],
    )
    pending_df = draft.read(
        PENDING_STAYS, return_periods | {period - 1 for period in return_periods}
    )
    returns_df = draft.read(
        CANDIDATE_RETURNS,
        return_periods | stay_periods | {period + 1 for period in stay_periods},
    )
    stays_df = new_stays_df.unionByName(matching(pending_df, encounters, "patient_id"))
    returns_df = matching(returns_df, encounters, "patient_id")

    joined_df = join_next_event(
        discharge_events(stays_df),
        encounter_start_events(returns_df),
        "patient_id",
        READMISSION_DAYS,
        "return",
    )
    alert_cols = {
        "return_encounter_id": col("return.encounter_id"),
        "alerted": all_not_null("return"),
    }
    joined_df = materialize(
        joined_df.withColumns(alert_cols).drop("return"), "matched-stays"
    )
    writes = [
        partial(draft.append, READMISSION_ALERTS, joined_df.where("alerted")),
        partial(draft.merge, PENDING_STAYS, joined_df, delete_when="alerted"),
    ]
    run_concurrently(draft.spark, writes)


def _first_and_last_per_period(encounters: DataFrame) -> DataFrame:
    """Return each patient's first and last encounter per period.

    The readmission window is one period long, so if it contains any encounter, it contains one of these.
    """
    record = struct(*CANDIDATE_RETURNS.columns)
    encounter_date = col("encounter_date")
    first_and_last = array_distinct(
        array(min_by(record, encounter_date), max_by(record, encounter_date))
    ).alias("extremes")
    by_patient_period = encounters.groupBy(
        "patient_id", CANDIDATE_RETURNS.partitioning.value()
    )
    return by_patient_period.agg(first_and_last).select(inline("extremes"))
