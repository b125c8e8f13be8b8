"""Derived measures and categories for order items and payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendamart.functions.numbers import decimal_from_unscaled

# Treat free items as costing one cent to avoid division by zero in the freight percentage.
FREE_ITEM_PRICE = 0.01


def freight_percentage(
    price: Column, freight: Column, cap: float | None = None
) -> Column:
    """Compute freight as a percentage of price in floating point, rounded half-even to 2 places.

    Values are clamped to `cap`, if given. Values that still overflow decimal(8,2) become null.
    """
    denominator = F.when(price == 0, FREE_ITEM_PRICE).otherwise(price.cast("double"))
    basis_points = F.rint(freight.cast("double") / denominator * 100 * 100)
    if cap is not None:
        # `least` skips nulls, so without this check a null input would return the cap.
        has_amounts = price.isNotNull() & freight.isNotNull()
        basis_points = F.when(
            has_amounts, F.least(basis_points, F.lit(round(cap * 100)))
        )
    return decimal_from_unscaled(basis_points, 8, 2)


def installment_category(installments: Column) -> Column:
    """Map an installment count to a payment term. Zero is short term and null is long term."""
    return (
        F.when(installments == 1, "Cash/Single Payment")
        .when(installments <= 6, "Short Term")
        .when(installments <= 12, "Medium Term")
        .otherwise("Long Term")
    )
