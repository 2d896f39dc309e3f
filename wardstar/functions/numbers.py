"""Exact arithmetic for monetary amounts and percentages, and deterministic random values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    raise_error,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"
MAX_MONEY = Decimal("9999999999.99")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def total(amount: Column | str) -> Column:
    """Return the exact sum of a money column, or 0 if it has no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def exceeds_money(amount: Column | str) -> Column:
    """Return whether an amount would overflow `MONEY_TYPE`."""
    return F.abs(amount) > lit(MAX_MONEY)


def cast_money_checked(col_name: str) -> Column:
    """Cast the column to `MONEY_TYPE`, failing the job on overflow regardless of ANSI mode."""
    message = concat(
        lit(f"{col_name} does not fit {MONEY_TYPE}: "), col(col_name).cast("string")
    )
    return (
        when(exceeds_money(col_name), raise_error(message))
        .otherwise(col(col_name).cast(MONEY_TYPE))
        .alias(col_name)
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals; null if `denominator` is 0.

    Integer arithmetic avoids floating-point error: 23 of 160 is 14.38, whereas doubles give 14.37.
    """
    basis_points = when(
        denominator != 0,
        int_div(
            numerator.cast("long") * 20_000 + denominator, denominator.cast("long") * 2
        ),
    )
    return (basis_points.cast("decimal(20,0)") / 100).cast("decimal(5,2)")


def deterministic_uniform(seed: int, label: str, *key_cols: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) that depends only on the seed, label and key columns.

    Unlike `rand`, the value is stable across repartitioning and task retries. Different labels
    produce independent values.
    """
    return shiftrightunsigned(xxhash64(lit(f"{seed}/{label}"), *key_cols), 11) / float(
        2**53
    )
