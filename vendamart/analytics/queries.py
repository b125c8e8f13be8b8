"""Entry points that run each analysis on a folder of Parquet exports with default parameters."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from vendamart.analytics import (
    baskets,
    catalogue,
    cube,
    customers,
    delivery,
    places,
    sellers,
)
from vendamart.reconcile.layer import reconcile_folder, validate_folder
from vendamart.sources.parquet_exports import find_extra_tables, read_exports
from vendamart.star.views import DerivedStar
from vendamart.storage.warehouse import Warehouse


def sales_hierarchy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales at every time and geography level, for rollup and drill-down."""
    return cube.sales_hierarchy_cube(DerivedStar.from_folder(spark, data_dir))


def fact_grain_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly revenue inflation caused by join fan-out on payments and reviews."""
    return cube.fact_grain_inflation(DerivedStar.from_folder(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery delays, approval delays and review scores by customer state and month."""
    return delivery.delivery_performance(reconcile_folder(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times for each customer state."""
    return delivery.delivery_quantiles(validate_folder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time buyers."""
    star = DerivedStar.from_folder(spark, data_dir)
    return customers.cohort_retention(star, star.layer["customers"])


def approx_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per state and month, then merge them to estimate distinct counts."""
    sketches = customers.build_customer_sketches(
        DerivedStar.from_folder(spark, data_dir)
    )
    stored_sketches = Warehouse.scratch(spark).full_refresh(
        customers.CUSTOMER_SKETCHES, sketches
    )
    return customers.estimate_distinct_customers(stored_sketches)


def customer_seller_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller-to-customer distance for each sold item."""
    return places.customer_seller_distance(
        DerivedStar.from_folder(spark, data_dir, "geolocation")
    )


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and mean rating per seller."""
    return sellers.seller_metrics(validate_folder(spark, data_dir))


def seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each seller as new, active or inactive based on the last 90 days of orders."""
    return sellers.seller_activity(validate_folder(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent sellers and products in the raw order lines."""
    return sellers.find_best_sellers(read_exports(spark, data_dir)["order_items"])


def geocode_nearest_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode customers by zip prefix, falling back to the nearest known prefix in the sector."""
    star = DerivedStar.from_folder(spark, data_dir, "geolocation")
    return places.geocode_nearest_zip(star.layer["customers"], star.geography)


def zip_central_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each zip prefix's coordinates."""
    layer = reconcile_folder(spark, data_dir, "geolocation")
    return places.compute_zip_geometric_medians(layer["geolocation"])


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-purchased product pairs and their association metrics."""
    return baskets.find_frequent_product_pairs(DerivedStar.from_folder(spark, data_dir))


def basket_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of product categories across baskets."""
    star = DerivedStar.from_folder(spark, data_dir, "category_translation")
    return baskets.find_frequent_category_sets(star)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families based on repeated co-purchases."""
    return baskets.find_product_families(DerivedStar.from_folder(spark, data_dir))


def item_profit_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit on each order item, with a cost breakdown."""
    layer = ChainMap(
        reconcile_folder(spark, data_dir), find_extra_tables(spark, data_dir)
    )
    return catalogue.item_profit_estimate(layer)


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main category and subcategory of each product."""
    translation = read_exports(spark, data_dir, "category_translation")[
        "category_translation"
    ]
    return catalogue.build_category_hierarchy(
        validate_folder(spark, data_dir)["products"], translation
    )
