"""Data quality queries that run directly against a directory of Parquet exports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendamart.functions.times import utc_now
from vendamart.model.raw import business_columns
from vendamart.quality import (
    completeness,
    constraints,
    crosschecks,
    integrity,
    log_reports,
    report,
)
from vendamart.reconcile.layer import reconcile_folder, validate_folder
from vendamart.sources.parquet_exports import read_exports, read_extra_table
from vendamart.star.views import DerivedStar
from vendamart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The last day that `past_quality_log` covers.
LAST_LOGGED_DAY = date(2018, 11, 30)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 12-row report on completeness, referential integrity and business rules."""
    as_of = utc_now()
    logger.info("Quality report as of %s", as_of)
    return report.dq_report(validate_folder(spark, data_dir), as_of).drop(
        "report_timestamp"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of valid orders, customers and products."""
    return report.dq_summary(validate_folder(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null percentage of every source column in the reconciled layer."""
    layer = validate_folder(spark, data_dir, "geolocation")
    return completeness.column_completeness(
        layer, {name: business_columns(name) for name in layer}
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and items whose parent row is missing."""
    return integrity.find_orphan_rows(validate_folder(spark, data_dir))


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with negative amounts or invalid date sequences."""
    return integrity.find_business_rule_violations(validate_folder(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows that violate primary key, foreign key and length constraints."""
    return constraints.check_constraints(read_exports(spark, data_dir))


def geocoding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and sellers by geocoding status."""
    return report.dq_geocoding_status(reconcile_folder(spark, data_dir, "geolocation"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match their item prices plus freight."""
    return crosschecks.payment_reconciliation(validate_folder(spark, data_dir))


def arrival_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of items, payments and reviews."""
    return crosschecks.arrival_timeliness(validate_folder(spark, data_dir))


def quality_log_overview(
    spark: SparkSession, data_dir: str, report_day: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Return a one-row summary of the scores logged from the day before `report_day` onward."""
    return log_reports.dq_log_overview(
        _read_past_quality_log(spark, data_dir), report_day
    )


def quality_log_by_check(
    spark: SparkSession, data_dir: str, report_day: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Summarize the scores logged from the day before `report_day` onward, by check type."""
    return log_reports.dq_log_by_check(
        _read_past_quality_log(spark, data_dir), report_day
    )


def quality_top_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tables with the highest mean logged score."""
    return log_reports.dq_top_tables(_read_past_quality_log(spark, data_dir))


def _read_past_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extra_table(spark, data_dir, "past_quality_log")
