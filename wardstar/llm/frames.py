"""Helpers for collecting or broadcasting a bounded amount of data from a large DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from wardstar.functions.numbers import deterministic_uniform
from wardstar.llm.words import text_sha256
from wardstar.sources.files import materialize

MAX_BROADCAST_BYTES = 1 << 25
ARROW_BATCH_BYTES = 1 << 21

_ROW_OVERHEAD_BYTES = 48
_SLICE_SIZE = 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits short rows. With documents, its buffers use hundreds of megabytes of off-heap memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or ARROW_BATCH_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Sizing scans `df`, so it should be narrow and materialized."""
    (size_bytes,) = df.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES))
    ).first()
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id` and `text_sha256`, preserving all columns."""
    excluded = materialize(excluded.select("doc_id", "text_sha256"), "dropped")
    join_condition = docs["doc_id"].eqNullSafe(excluded["doc_id"]) & (
        text_sha256(docs["text"]) == excluded["text_sha256"]
    )
    return docs.join(broadcast_if_small(excluded), join_condition, "left_anti")


def sample_documents(
    docs: DataFrame,
    eligible: DataFrame,
    limit: int,
    seed: int,
    class_size: Column | None = None,
) -> DataFrame:
    """Sample up to `limit` documents listed in `eligible` by hashing `doc_id`, adding the extra `eligible` columns.

    If each eligible row's `class_size` is given, the sample is balanced across classes. Ids are prefiltered
    before sorting, and only the sampled texts are shuffled. Rows are deduplicated by id, and rows with a
    null id are never sampled.
    """
    eligible = eligible.where(col("doc_id").isNotNull())
    expected_rank = deterministic_uniform(seed, "sample", "doc_id") * (
        eligible.count() if class_size is None else class_size
    )
    sampled_ids = (
        eligible.where(expected_rank < 2 * limit + 20)
        .distinct()
        .orderBy(expected_rank, *eligible.columns)
    )
    sampled_ids = sampled_ids.limit(limit).drop(
        *(name for name in docs.columns if name != "doc_id")
    )
    sampled_docs = docs.join(broadcast(sampled_ids), "doc_id")
    return (
        sampled_docs.groupBy("doc_id")
        .agg(F.max(struct(*sampled_docs.columns)).alias("row"))
        .select("row.*")
    )


def to_list_array(arrays: list[np.ndarray], element_type: pa.DataType) -> pa.ListArray:
    return pa.array(arrays, pa.list_(element_type))


def to_numpy_rows(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in list_array]


def sum_over_rows(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate `df` into a fixed-shape array, calling `accumulate(total, batch)` to add each batch in place.

    Each task computes a partial sum. These are split into slices and summed on the executors, so the
    driver collects a single array regardless of the number of tasks.
    """

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        starts = pa.array(list(slices), pa.int64())
        values = to_list_array(list(slices.values()), pa.float64())
        return pa.record_batch({"start": starts, "values": values})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        slices = {
            start: total.ravel()[start : start + _SLICE_SIZE]
            for start in range(0, total.size, _SLICE_SIZE)
        }
        yield to_record_batch(
            {start: values for start, values in slices.items() if values.any()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = defaultdict(float)
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), to_numpy_rows(batch["values"])
            ):
                slices[start] = slices[start] + values
        yield to_record_batch(slices)

    schema = "start bigint, values array<double>"
    summed = (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
        .toArrow()
    )
    result = np.zeros(shape)
    for start, values in zip(
        summed["start"].to_pylist(), to_numpy_rows(summed["values"])
    ):
        result.ravel()[start : start + _SLICE_SIZE] = values
    return result
