"""Salted joins that distribute hot keys across the cluster without relying on adaptive execution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardstar.operators.relational import aggregate_for_skew_join

# A key is hot if its row count exceeds this setting.
HOT_KEY_ROWS_SETTING = "spark.wardstar.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Only this many of the most frequent keys are salted. Any other key holds at most about 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 50

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of a `key` column, which holds integers, strings or structs of them."""

    key: str
    hashes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by sampling the key column in one pass. The estimate affects partitioning, not results."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        fraction = min(_SAMPLED_ROWS / threshold, 1.0)
        counts = (
            df.select(key)
            .sample(fraction, seed=0)
            .groupBy(_hash_key(key).alias("hash"))
            .count()
        )
        hot = (
            counts.where(col("count") > fraction * threshold)
            .orderBy(desc("count"), "hash")
            .limit(MAX_HOT_KEYS)
        )
        return cls(key, tuple(row["hash"] for row in hot.collect()))

    def join(
        self, left: DataFrame, right: DataFrame, row_id: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted equivalent of `left.join(right, key, how)`, where `right` has few rows per key.

        Hot-key rows in `left` are spread over all shuffle partitions by a hash of `row_id`, so the salt is
        deterministic across task retries. The matching rows in `right` are replicated for each salt value.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would repeat the copied rows that find no partner"
            )
        if not self.hashes:
            return left.join(right, self.key, how)
        return (
            self.dealt(left, row_id)
            .join(self.copied(right), [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def is_hot(self) -> Column:
        return _hash_key(self.key).isin(*self.hashes) if self.hashes else lit(False)

    def dealt(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add a `SALT_COLUMN` that splits each hot key by a hash of `row_id`."""
        return df.withColumn(SALT_COLUMN, pmod(F.hash(row_id), self._salts(df)))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every possible `SALT_COLUMN` value of its key."""
        return df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts(df) - 1))
        )

    def _salts(self, df: DataFrame) -> Column:
        return when(
            self.is_hot(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ).otherwise(1)


def join_salted(
    left: DataFrame, right: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of `left` and apply `HotKeys.join`. Detection triggers an extra scan of the key column."""
    return HotKeys.of(left, key).join(left, right, row_id, how)


def with_group_aggregates(
    df: DataFrame, key: str, row_id: str, *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, dropping null keys. Unlike a window, this spreads hot keys across tasks."""
    return join_salted(df, aggregate_for_skew_join(df, [key], *aggregates), key, row_id)


def _hash_key(key: str) -> Column:
    """Hash the key as a string, so that equal keys get the same hash even if one side uses a wider type."""
    return xxhash64(col(key).cast("string"))
