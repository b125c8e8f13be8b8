"""Market basket analysis. A basket is the distinct products, or categories, of one sold order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.operators.components import connected_components
from vendamart.operators.joins import skew_join
from vendamart.operators.pairs import find_frequent_pairs
from vendamart.runtime import materialize, materialize_with_metrics
from vendamart.star.views import Star

MIN_BASKETS = 3


def find_frequent_product_pairs(
    star: Star, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with their counts and lift."""
    basket_products = _get_basket_products(star)
    num_baskets = basket_products.select("group").distinct().count()
    product_counts = basket_products.groupBy("member").count()
    pairs = find_frequent_pairs(basket_products, min_baskets)
    for side in ("a", "b"):
        pairs = skew_join(pairs, product_counts.toDF(side, f"orders_{side}"), side)
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_orders",
        "orders_a",
        "orders_b",
        f"double(shared) * {num_baskets} / (double(orders_a) * orders_b) AS lift",
    )


def find_product_families(star: Star, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return connected components of frequent pairs, each identified by its lowest product id."""
    families = connected_components(
        find_frequent_pairs(_get_basket_products(star), min_baskets)
    )
    sizes = families.groupBy("component").count()
    return skew_join(families, sizes, "component").selectExpr(
        "node AS product_id", "component AS family_id", "count AS family_size"
    )


def _get_basket_products(star: Star) -> DataFrame:
    items = star.items("product")
    return materialize(
        items.selectExpr("order_id AS group", "product_id AS member").distinct()
    )


def find_frequent_category_sets(
    star: Star,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return itemsets of English category names that meet both `min_baskets` and `min_support`."""
    # Basket size is bounded by the number of categories, however many line items the order has.
    baskets, metrics = materialize_with_metrics(
        star.items("product")
        .filter("product_category_name_english IS NOT NULL")
        .groupBy("order_id")
        .agg(F.collect_set("product_category_name_english").alias("items"))
        .select("items")
    )
    min_count = max(min_baskets, math.ceil(min_support * metrics["rows"]))
    # FP-growth takes a fraction and rounds the count up; subtracting 0.5 gives exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(metrics["rows"], min_count),
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    training_df = baskets if metrics["rows"] >= min_count else baskets.filter("false")
    return fp_growth.fit(training_df).freqItemsets.select(
        F.array_join(F.sort_array("items"), " + ").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / metrics["rows"]).alias("support"),
    )
