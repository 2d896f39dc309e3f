"""Patient segmentation by hospital utilization."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    lit,
    log1p,
    row_number,
    when,
)

from wardstar.functions.clinical import EMERGENCY, INPATIENT, OUTPATIENT
from wardstar.operators.relational import join_totals
from wardstar.session import run_concurrently
from wardstar.sources.files import materialize
from wardstar.sources.hospital import ENCOUNTERS, PATIENTS
from wardstar.sources.readers import Source, open_source

ENCOUNTER_TYPE_BY_COUNT_COLUMN = {
    "outpatient_count": OUTPATIENT,
    "inpatient_count": INPATIENT,
    "er_count": EMERGENCY,
}


def patient_segments(
    spark: SparkSession, source: Source, segments: int = 5, starts: int = 4
) -> DataFrame:
    """Return each patient's outpatient, inpatient and emergency counts and the k-means segment based on them.

    Counts are log-transformed. Many patients have identical counts, so k-means runs on the distinct
    points, weighted by frequency. The lowest-cost model from `starts` random initializations is used.
    """
    tables = open_source(spark, source)
    count_exprs = [
        count_if(col("encounter_type") == encounter_type).alias(name)
        for name, encounter_type in ENCOUNTER_TYPE_BY_COUNT_COLUMN.items()
    ]
    encounter_counts = tables.read(ENCOUNTERS).groupBy("patient_id").agg(*count_exprs)
    utilization = materialize(
        join_totals(
            tables.read(PATIENTS).select("patient_id"), encounter_counts, ["patient_id"]
        ),
        "usage",
    )

    points = materialize(
        utilization.groupBy(*ENCOUNTER_TYPE_BY_COUNT_COLUMN)
        .count()
        .orderBy(*ENCOUNTER_TYPE_BY_COUNT_COLUMN),
        "usage-points",
    )
    if points.count() <= segments:
        segment_per_point = fill_empty_segments(
            points.withColumn("segment", lit(0)), range(1, segments)
        )
        return utilization.withColumn("segment", lit(0)).withColumn(
            "segment", segment_per_point
        )

    features = array_to_vector(array(*map(log1p, ENCOUNTER_TYPE_BY_COUNT_COLUMN)))
    points = points.withColumn("features", features)
    fit_fns = [
        KMeans(k=segments, weightCol="count", predictionCol="segment", seed=seed).fit
        for seed in range(starts)
    ]
    models = run_concurrently(spark, [partial(fit_fn, points) for fit_fn in fit_fns])
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    non_empty_segments = {
        label for label, size in enumerate(best_model.summary.clusterSizes) if size
    }
    segment = fill_empty_segments(
        best_model.transform(points), sorted(set(range(segments)) - non_empty_segments)
    )
    return (
        best_model.transform(utilization.withColumn("features", features))
        .withColumn("segment", segment)
        .drop("features")
    )


def fill_empty_segments(points: DataFrame, empty_segments: Sequence[int]) -> Column:
    """Return a segment expression that reassigns one point to each empty segment without emptying another."""
    segment = col("segment")
    if empty_segments:
        sort_order = [desc("count"), *ENCOUNTER_TYPE_BY_COUNT_COLUMN]
        ranked_points = points.withColumn(
            "rank", row_number().over(Window.partitionBy(segment).orderBy(*sort_order))
        )
        points_to_reassign = (
            ranked_points.where(col("rank").between(2, len(empty_segments) + 1))
            .orderBy(*sort_order)
            .take(len(empty_segments))
        )
        for label, point in zip(empty_segments, points_to_reassign):
            matches_point = array(*ENCOUNTER_TYPE_BY_COUNT_COLUMN) == lit(
                [point[name] for name in ENCOUNTER_TYPE_BY_COUNT_COLUMN]
            ).cast("array<bigint>")
            segment = when(matches_point, label).otherwise(segment)
    return segment
