"""Shuffle large numbers of hashes as packed arrays: each row holds one task's values for one `bucket` of keys.

With one row per hash, the row overhead would exceed the cost of the hash itself in both bytes and time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Target keys per bucket. The bucket count scales with the data, so a bucket always fits in one task.
BUCKET_KEYS = 1 << 19


def get_bucket_count(n_keys: float) -> int:
    return max(math.ceil(n_keys / BUCKET_KEYS), 1)


def pack(
    keys: np.ndarray, n_buckets: int, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Partition columns by 64-bit hash key into one row of binary values per non-empty `bucket`, preserving order."""
    bucket_ids = (((keys >> 32) + (1 << 31)) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(bucket_sizes)
    bounds = np.append(0, np.cumsum(bucket_sizes[non_empty]))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(non_empty), [None, offsets, pa.py_buffer(values[order])]
        )

    return pa.record_batch(
        {
            "bucket": non_empty,
            **{name: pack_column(values) for name, values in columns.items()},
        }
    )


def unpack(packed_column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed column into a single array, concatenating its values in row order."""
    return np.frombuffer(b"".join(packed_column.to_pylist()), dtype)


def repartition_by_bucket(packed: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition so each task gets a few whole buckets, regardless of the session's shuffle partition count."""
    parallelism = packed.sparkSession.sparkContext.defaultParallelism
    return packed.repartition(
        max(math.ceil(n_buckets / 4), min(n_buckets, 2 * parallelism)), "bucket"
    )
