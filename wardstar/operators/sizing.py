"""Shuffle partition sizing that scales the task count with the input, keeping task size bounded.

Adaptive execution coalesces partitions by compressed size. Narrow rows of ids take dozens of times as
much space in a hash table, and more when they fan out, so such steps set their task count explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardstar.operators.relational import union_all

ROWS_PER_TASK_SETTING = "spark.wardstar.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000

# To keep every core busy, the rows per task may be reduced by up to this factor.
_MIN_TASK_SIZE_DIVISOR = 16

# Target compressed sizes of shuffle partitions and file scan partitions within `sized_shuffles`.
_COALESCED_PARTITION_BYTES = 8 << 20
_SCAN_PARTITION_BYTES = 16 << 20


def estimate_task_count(*tables: DataFrame, fan_out: int = 1) -> int:
    """Estimate the tasks needed to emit `fan_out` rows per input row. Triggers a count, so pass plain scans."""
    spark = tables[0].sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    min_tasks = (
        union_all(table.select() for table in tables).count() * fan_out / rows_per_task
    )
    return math.ceil(
        max(
            min_tasks,
            min(
                min_tasks * _MIN_TASK_SIZE_DIVISOR,
                spark.sparkContext.defaultParallelism,
            ),
            1,
        )
    )


@contextmanager
def sized_shuffles(*tables: DataFrame) -> Iterator[None]:
    """Size every shuffle that runs within the block for the row count of `tables`, which should be plain scans.

    Unlike a `repartition`, this allows partial aggregation before the shuffle and lets Spark split skewed
    joins. Settings already configured by the session or an enclosing block are not overridden.
    """
    conf = tables[0].sparkSession.conf
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    defaults = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _COALESCED_PARTITION_BYTES,
        "spark.sql.files.maxPartitionBytes": _SCAN_PARTITION_BYTES,
    }
    to_set = {
        name: value for name, value in defaults.items() if conf.get(name, None) is None
    }
    if conf.get(partitions_key, None) is None:
        to_set[partitions_key] = max(
            estimate_task_count(*tables), int(conf.get("spark.sql.shuffle.partitions"))
        )
    try:
        for name, value in to_set.items():
            conf.set(name, value)
        yield
    finally:
        for name in to_set:
            conf.unset(name)
