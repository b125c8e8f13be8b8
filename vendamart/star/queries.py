"""Queries that build individual star schema tables from Parquet exports in a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendamart.model.spec import TableSpec
from vendamart.model.star import CREATED, DIMENSIONS, FACT_SALES, FACT_SALES_ITEMS
from vendamart.model.summaries import CATEGORY_PERFORMANCE, ETL_AUDIT, GEOGRAPHIC_SALES
from vendamart.reconcile.layer import reconcile_for_storage
from vendamart.sources.parquet_exports import read_exports, read_extra_table
from vendamart.star.store import replace_dimensions, replace_fact
from vendamart.star.views import DerivedStar, star_join
from vendamart.storage.warehouse import Warehouse

_NATURAL_KEY_COLUMNS = ("customer_id", "product_id", "seller_id", "order_date")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: one point per zip prefix."""
    return _store_and_read_dimension(
        DerivedStar.from_folder(spark, data_dir, "geolocation"), "geography"
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: valid customers, normalized place names and a geography key."""
    return _store_and_read_dimension(
        DerivedStar.from_folder(spark, data_dir, "geolocation"), "customer"
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: valid products with English category and weight/size classes."""
    star = DerivedStar.from_folder(spark, data_dir, "category_translation")
    return _store_and_read_dimension(star, "product")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension, with a geography key."""
    return _store_and_read_dimension(
        DerivedStar.from_folder(spark, data_dir, "geolocation"), "seller"
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: distinct purchase dates with their calendar attributes."""
    return _store_and_read_dimension(DerivedStar.from_folder(spark, data_dir), "time")


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension: payment types and installment terms."""
    return _store_and_read_dimension(
        DerivedStar.from_folder(spark, data_dir), "payment"
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact and return it with dimension keys resolved to natural keys."""
    return _store_and_read_fact(spark, data_dir, FACT_SALES).selectExpr(
        "sales_key",
        *FACT_SALES.key,
        *_NATURAL_KEY_COLUMNS,
        "payment_type",
        "payment_installments",
        "price",
        "freight_value",
        "quantity",
        "payment_value",
        "review_score",
        "total_item_value",
        "net_revenue",
        "freight_percentage",
        "is_cross_state_sale",
        "shipping_type",
    )


def fact_sales_item_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with one row per item, so prices are not double-counted."""
    return _store_and_read_fact(spark, data_dir, FACT_SALES_ITEMS).selectExpr(
        *FACT_SALES_ITEMS.key,
        *_NATURAL_KEY_COLUMNS,
        "payment_sequential",
        "payment_type",
        "review_id",
        "review_score",
        "price",
        "freight_value",
    )


def _store_and_read(spec: TableSpec, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).full_refresh(spec, df).drop(CREATED.name)


def _store_and_read_dimension(star: DerivedStar, dim_name: str) -> DataFrame:
    return _store_and_read(DIMENSIONS[f"dim_{dim_name}"], star.dimension(dim_name))


def _store_and_read_fact(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    sources = read_exports(spark, data_dir)
    layer = reconcile_for_storage(sources)
    replace_dimensions(warehouse, layer)
    replace_fact(warehouse, layer, spec, origin=sources)
    fact = warehouse.table(spec).read()
    return star_join(
        fact, warehouse.star(), "customer", "product", "seller", "time", "payment"
    )
