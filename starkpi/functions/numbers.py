"""Arithmetic helpers for amounts: exact rounding and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

# SQL type of all monetary amounts in results.
MONEY_TYPE = "decimal(28,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_money(amount: Column | str) -> Column:
    return as_column(amount).cast(MONEY_TYPE)


def whole(amount: Column | str) -> Column:
    """Round to the nearest integer, with ties away from zero (HALF_UP)."""
    return F.round(amount, 0).cast("decimal(28,0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or either operand is null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def null_safe_subtract(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left`, treating a null operand as zero. Return null if both are null."""
    left, right = as_column(left), as_column(right)
    return coalesce(left - right, left, -right)


def null_if_zero(count: Column | str) -> Column:
    count = as_column(count)
    return when(count != 0, count)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide two amounts or counts and round the exact quotient once, with ties away from zero (HALF_UP).

    Spark rounds a decimal quotient to as few as six places, so rounding it again can introduce a
    double-rounding error. Subtracting the remainder first makes the division exact.
    """
    if not 0 <= places <= 5:
        raise ValueError("places must lie between 0 and 5")
    scale_factor = 10 ** (places + 1)
    scaled = as_column(numerator).cast("decimal(38,2)") * scale_factor
    divisor = as_money(denominator)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, places).cast(f"decimal(28,{places})")


def percent(part: Column | str, total: Column | str, places: int) -> Column:
    """Return `part` as a percentage of `total`, with exact rounding."""
    return rounded_ratio(as_money(part) * 100, total, places)


def percent_change(
    current: Column | str, previous: Column | str, places: int
) -> Column:
    """Return the percentage change from `previous` to `current`, with exact rounding."""
    return percent(as_column(current) - as_column(previous), previous, places)
