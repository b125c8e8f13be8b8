"""Ratios and means that avoid division-by-zero errors and double rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def decimal_from_unscaled(unscaled: Column, precision: int, scale: int) -> Column:
    """Convert an unscaled integer to a decimal with the given scale, or null on overflow."""
    unscaled_decimal = unscaled.try_cast("bigint").try_cast(f"decimal({precision},0)")
    return (unscaled_decimal * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers or decimals exactly, rounding once to 2 places, half away from zero.

    Returns null for a zero denominator. Uses integer division because decimal division would
    cause double rounding.
    """
    divisor = F.nullif(F.abs(denominator), F.lit(0))
    hundredths = F.call_function("div", F.abs(numerator) * 200 + divisor, divisor * 2)
    unscaled = F.when((numerator < 0) != (denominator < 0), -hundredths).otherwise(
        hundredths
    )
    return decimal_from_unscaled(unscaled, 20, 2)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage (0 to 100) rounded half-up to 2 places, or null if `denominator` is 0."""
    return rounded_ratio(numerator * 100, denominator).cast("decimal(5,2)")


def total(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact decimal sum."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(amount: Column) -> Column:
    """Coalesce a null monetary total to 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def mean(value: Column | str) -> Column:
    """Compute the mean as a double from an exact sum, so it is independent of partitioning."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def rounded_mean(value: Column | str) -> Column:
    """Compute the exact mean of a decimal column, rounded once to 2 places."""
    return rounded_ratio(F.sum(value), F.count(value)).cast("decimal(10,2)")
