"""Slowly changing dimensions (SCD): type 1 overwrites attributes, and type 2 keeps their history.

A change record is a full snapshot of the dimension member, so a null is a real value and not "unchanged".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from wardstar.operators.ordered import OrderedGroups


def apply_scd_type1(
    dimension: DataFrame, changes: DataFrame, natural_key: str
) -> DataFrame:
    """Overwrite the attributes of dimension rows that have a change record. Expects at most one record per key."""
    attributes = [name for name in changes.columns if name != natural_key]
    incoming = changes.select(natural_key, struct(*attributes).alias("_record"))
    record = col("_record")
    updated_cols = {
        name: when(record.isNotNull(), record[name]).otherwise(col(name))
        for name in attributes
    }
    return (
        dimension.join(incoming, natural_key, "left")
        .withColumns(updated_cols)
        .select(*dimension.columns)
    )


def build_scd_type2_versions(
    changes: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build versions valid over [valid_from, valid_to) from change records, one per key and `valid_from`.

    A null `valid_from` means an unbounded start. A record that changes no attribute does not create a version.
    """
    state = struct(*attributes)
    versions = (
        OrderedGroups.of(changes, [natural_key], ["valid_from"])
        .last_before(_previous=state)
        .where(~state.eqNullSafe(col("_previous")))
        .sum_before(_earlier=lit(1))
        .first_after(valid_to=col("valid_from"))
    )
    return versions.rows.select(
        natural_key,
        (col("_earlier") + 1).cast("int").alias("version_no"),
        *attributes,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
