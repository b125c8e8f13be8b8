"""Reconcile products: translate categories, and validate and classify measurements."""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.classes import bucketize
from vendamart.model.raw import PRODUCT_MEASUREMENTS
from vendamart.operators.joins import skew_join
from vendamart.operators.rules import Rule, apply_rules, range_rule, row_completeness
from vendamart.reconcile.keys import deduplicate_by_key

type Bounds = Mapping[str, tuple[int, int]]

# Valid (min, max) range of each measurement. Grams and centimetres share the same upper bound, so
# products over 10 kg are invalid and their sales excluded from the fact table unless it is raised.
MEASUREMENT_BOUNDS = dict.fromkeys(PRODUCT_MEASUREMENTS, (0, 10000))

# Bucket labels and upper bounds, in grams, cubic centimetres and characters respectively.
WEIGHT_CLASSES = {"Light": 500, "Medium": 2000, "Heavy": 5000, "Very Heavy": inf}
SIZE_CLASSES = {"Small": 1000, "Medium": 8000, "Large": inf}
DESCRIPTION_CLASSES = {"Short": 100, "Medium": 500, "Long": inf}


def product_rules(bounds: Bounds = MEASUREMENT_BOUNDS) -> list[Rule]:
    """Return rules requiring each non-null measurement to be within its bounds."""
    return [range_rule(column, *limits) for column, limits in bounds.items()]


def validate_products(raw: DataFrame, bounds: Bounds = MEASUREMENT_BOUNDS) -> DataFrame:
    """Keep the first row per product and apply the validation rules."""
    return apply_rules(deduplicate_by_key(raw, "products"), product_rules(bounds))


def reconcile_products(
    raw: DataFrame,
    translation: DataFrame | None = None,
    bounds: Bounds = MEASUREMENT_BOUNDS,
) -> DataFrame:
    """Validate and classify products, and add the English category (the original if unknown)."""
    products = add_product_features(validate_products(raw, bounds))
    if translation is None:
        return products.withColumn(
            "rdl_category_english", F.col("product_category_name")
        )
    return translate_category(products, translation)


def translate_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add `rdl_category_english` from the first translation, falling back to the original name."""
    category_lookup = deduplicate_by_key(
        translation, "category_translation"
    ).selectExpr(
        "product_category_name", "product_category_name_english AS rdl_category_english"
    )
    return skew_join(
        products, category_lookup, "product_category_name", "left"
    ).withColumn(
        "rdl_category_english",
        F.coalesce("rdl_category_english", "product_category_name"),
    )


def add_product_features(products: DataFrame) -> DataFrame:
    """Add the volume, the weight, size and description buckets, and the completeness flags."""
    area = F.col("product_length_cm").cast("bigint") * F.col("product_height_cm")
    volume = F.try_multiply(area, F.col("product_width_cm"))
    return products.withColumns(
        {
            "rdl_volume_cm3": volume,
            "rdl_weight_category": bucketize(F.col("product_weight_g"), WEIGHT_CLASSES),
            "rdl_size_category": bucketize(volume, SIZE_CLASSES),
            "rdl_description_quality": bucketize(
                F.col("product_description_lenght"), DESCRIPTION_CLASSES
            ),
            "rdl_has_complete_dimensions": row_completeness(PRODUCT_MEASUREMENTS) == 1,
            "rdl_has_photos": has_photos(),
        }
    )


def has_photos() -> Column:
    """True for a product with at least one photo; false if the photo count is null."""
    return F.expr("coalesce(product_photos_qty > 0, false)")
