"""Jobs that load a folder of Parquet exports into a scratch warehouse."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendamart.functions.times import timestamp_ntz_literal
from vendamart.model.logs import PROCESS_LOG
from vendamart.model.reconciled import STATUS
from vendamart.plans.enrichment import enrich_layer
from vendamart.plans.reconciled_load import load_reconciled, replace_layer
from vendamart.plans.strict_load import get_load_attempts, load_with_retry
from vendamart.plans.validated_load import summarize_load, run_validated_load
from vendamart.reconcile.layer import reconcile_folder
from vendamart.sources.parquet_exports import find_exports, read_exports
from vendamart.storage.catalog import read_catalog
from vendamart.storage.status import mark_processed
from vendamart.storage.warehouse import LAYER_TABLES, Warehouse


def warehouse_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated load and summarize the stored, valid and promoted rows."""
    warehouse = Warehouse.scratch(spark)
    run_validated_load(warehouse, find_exports(spark, data_dir)).raise_on_failure()
    return summarize_load(warehouse)


def reconciled_layer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reconciled layer, populate history-dependent columns and report completeness."""
    warehouse = Warehouse.scratch(spark)
    replace_layer(warehouse, read_exports(spark, data_dir, "category_translation"))
    return enrich_layer(warehouse)


def strict_load_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven business tables with primary keys enforced and list every attempt."""
    warehouse = Warehouse.scratch(spark)
    load_with_retry(warehouse, read_exports(spark, data_dir))
    return get_load_attempts(warehouse.table(PROCESS_LOG).read())


def orders_mark_processed(
    spark: SparkSession,
    data_dir: str,
    purchased_before: datetime = datetime(2018, 1, 1),
) -> DataFrame:
    """Store the orders and mark valid, delivered ones purchased before the cutoff as processed.

    The update is then rerun to verify that it missed no matching rows.
    """
    warehouse = Warehouse.scratch(spark)
    load_reconciled(warehouse, "orders", reconcile_folder(spark, data_dir)["orders"])
    orders = warehouse.reconciled_table("orders")
    is_eligible = F.expr("rdl_is_valid AND order_status = 'delivered'") & (
        F.col("order_purchase_timestamp") < timestamp_ntz_literal(purchased_before)
    )
    mark_processed(orders, is_eligible)
    if missed := mark_processed(orders, is_eligible)["marked"]:
        raise RuntimeError(f"The status update missed {missed} orders")
    return orders.read().select(
        "source_row",
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "rdl_is_valid",
        STATUS,
    )
