"""Compute the reconciled tables directly from a folder of Parquet exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from vendamart.model.raw import LOOKUPS, business_columns
from vendamart.operators.dedupe import find_duplicates
from vendamart.reconcile.geolocation import POINT_KEY, get_valid_points
from vendamart.reconcile.layer import reconcile_folder
from vendamart.reconcile.quarantine import QUARANTINE, get_rejected_rows
from vendamart.runtime import materialize_with_metrics
from vendamart.sources.parquet_exports import read_exports
from vendamart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_VALIDATION_COLUMNS = ("rdl_is_valid", "rdl_validation_errors")
_GEOCODING_COLUMNS = (
    "rdl_latitude",
    "rdl_longitude",
    "rdl_geocoding_status",
    "rdl_geocoding_confidence",
)


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with parsed timestamps and delays; invalid rows are flagged, not dropped."""
    return _reconciled(spark, data_dir, "orders").select(
        "source_row",
        *business_columns("orders"),
        *_VALIDATION_COLUMNS,
        "rdl_delivery_delay_days",
        "rdl_approval_delay_hours",
    )


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with state validation results, zip prefix coordinates and quality scores."""
    return _reconciled(spark, data_dir, "customers").select(
        *business_columns("customers"),
        *_VALIDATION_COLUMNS,
        *_GEOCODING_COLUMNS,
        "rdl_address_completeness_score",
        "rdl_data_quality_score",
    )


def reconcile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with measurement validation results, English category and buckets."""
    return _reconciled(spark, data_dir, "products").select(
        *business_columns("products"),
        *_VALIDATION_COLUMNS,
        "rdl_category_english",
        "rdl_volume_cm3",
        "rdl_weight_category",
        "rdl_size_category",
        "rdl_description_quality",
        "rdl_has_complete_dimensions",
        "rdl_has_photos",
    )


def reconcile_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order item, with its total value and freight percentage."""
    order_id, item_id, *value_columns = business_columns("order_items")
    return _reconciled(spark, data_dir, "order_items").select(
        order_id,
        item_id,
        "source_row",
        *value_columns,
        "rdl_total_item_value",
        "rdl_freight_percentage",
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, with its order's total, method count and multi-payment flag."""
    return _reconciled(spark, data_dir, "payments").select(
        *business_columns("payments"),
        "rdl_total_order_value",
        "rdl_payment_method_count",
        "rdl_is_multi_payment",
    )


def reconcile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per review, with comment features and response time."""
    review_id, *value_columns = business_columns("reviews")
    return _reconciled(spark, data_dir, "reviews").select(
        review_id,
        "source_row",
        *value_columns,
        "rdl_has_comment",
        "rdl_comment_length",
        "rdl_response_time_hours",
    )


def reconcile_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller, with the coordinates of its zip prefix."""
    return _reconciled(spark, data_dir, "sellers").select(
        *business_columns("sellers"), *_GEOCODING_COLUMNS, "rdl_active_status"
    )


def reconcile_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct points at 8 decimal places, each with its macro-region."""
    return _reconciled(spark, data_dir, "geolocation").select(
        *business_columns("geolocation"),
        "rdl_is_primary",
        "rdl_confidence_score",
        "rdl_region",
    )


def geolocation_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate point key, logging the row count and the first ten."""
    points = get_valid_points(
        read_exports(spark, data_dir, "geolocation")["geolocation"]
    )
    duplicates, metrics = materialize_with_metrics(
        find_duplicates(points, POINT_KEY).select(
            "source_row", *POINT_KEY, "copies", "is_first"
        )
    )
    logger.info("%d geolocation rows share their point with another", metrics["rows"])
    for row in duplicates.orderBy("source_row").take(10):
        logger.info("Repeated point: %s", row.asDict())
    return duplicates


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every dropped or flagged source row, and return each with its rejection reason."""
    rejected = get_rejected_rows(read_exports(spark, data_dir, "geolocation"))
    return (
        Warehouse.scratch(spark)
        .full_refresh(QUARANTINE, rejected)
        .drop("source_values")
    )


def _reconciled(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return reconcile_folder(spark, data_dir, *LOOKUPS)[table]
