"""Run each report on a folder of Parquet exports, with its default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendamart.reconcile.layer import reconcile_for_storage
from vendamart.reports import by_place, by_product, over_time
from vendamart.reports.suite import compute_report_totals, run_reports
from vendamart.sources.parquet_exports import read_exports
from vendamart.star.store import rebuild_star
from vendamart.star.views import DerivedStar
from vendamart.storage.warehouse import Warehouse


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for 2017."""
    return over_time.sales_by_month(DerivedStar.from_folder(spark, data_dir))


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales for 2017."""
    return over_time.sales_by_quarter(DerivedStar.from_folder(spark, data_dir))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales."""
    return over_time.sales_by_year(DerivedStar.from_folder(spark, data_dir))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct customer counts for the three main states."""
    return by_place.sales_by_state(DerivedStar.from_folder(spark, data_dir))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by revenue in the state of São Paulo."""
    return by_place.sales_by_city(DerivedStar.from_folder(spark, data_dir))


def season_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category and month for the Southern Hemisphere summer months of 2017."""
    return by_product.season_slice(_build_translated_star(spark, data_dir))


def category_payment_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly credit card and boleto sales for the three largest categories."""
    return by_product.category_payment_dice(_build_translated_star(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the revenue of the top ten categories by month, from January to June 2017."""
    return by_product.category_month_pivot(_build_translated_star(spark, data_dir))


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue within the three main states."""
    return by_place.seller_ranking(DerivedStar.from_folder(spark, data_dir))


def cross_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare freight and revenue for local and interstate sales."""
    return by_place.cross_state_sales(DerivedStar.from_folder(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return over_time.monthly_growth(DerivedStar.from_folder(spark, data_dir))


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean order value by distinct product count bucket."""
    return by_product.basket_sizes(DerivedStar.from_folder(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales."""
    return over_time.weekend_vs_weekday(DerivedStar.from_folder(spark, data_dir))


def olap_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, save all thirteen reports and return their row counts and revenue."""
    warehouse = Warehouse.scratch(spark)
    sources = read_exports(spark, data_dir, "category_translation")
    rebuild_star(warehouse, reconcile_for_storage(sources), origin=sources)
    return compute_report_totals(run_reports(warehouse))


def _build_translated_star(spark: SparkSession, data_dir: str) -> DerivedStar:
    return DerivedStar.from_folder(spark, data_dir, "category_translation")
