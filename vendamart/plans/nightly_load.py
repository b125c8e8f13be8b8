"""Nightly job that loads one delivery into the reconciled layer, star schema and summaries.

It depends only on the delivery and the warehouse, and its cost scales with the delivery size:
stored keys and dimension rows are looked up by page, only pending orders affected by the delivery
are retried, and summaries are updated incrementally. The job is idempotent and safe to rerun.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import functions as F

from vendamart.model.raw import BUSINESS_TABLES
from vendamart.model.summaries import CATEGORY_PERFORMANCE
from vendamart.plans.validated_load import run_validated_load
from vendamart.star.running_totals import update_summaries
from vendamart.storage.logs import ProcessLog
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

SUMMARY_UPDATE = "Update summaries"
NIGHTLY_LOAD_SCHEMA = (
    "received_records bigint, stored_records bigint, orders_promoted bigint,"
    " fact_rows_added bigint, orders_still_new bigint, total_sales bigint,"
    " total_revenue decimal(20,2)"
)


class Night(NamedTuple):
    """Metrics for one load, excluding lookups, and the resulting category summary totals."""

    received_records: int
    stored_records: int
    orders_promoted: int
    fact_rows_added: int
    orders_still_new: int
    total_sales: int
    total_revenue: Decimal


def run_nightly_load(warehouse: Warehouse, delivery: Tables) -> Night:
    """Store and promote a delivery with `run_validated_load`, then update both sales summaries.

    Every step is recorded in the process log, and every table in the quality log. Reloading a
    delivery adds no rows and leaves the summaries unchanged.
    """
    outcome = run_validated_load(warehouse, delivery)
    outcome.raise_on_failure()
    with ProcessLog(warehouse) as log, log.step(SUMMARY_UPDATE, "transform") as step:
        update_summaries(warehouse)
        step.records_processed = outcome.orders.rows_added
    summary = warehouse.table(CATEGORY_PERFORMANCE).read()
    sales, revenue = summary.agg(F.sum("total_sales"), F.sum("total_revenue")).first()
    entries = [
        entry for entry in outcome.entries if entry.table_name in BUSINESS_TABLES
    ]
    return Night(
        received_records=sum(entry.details["received_records"] for entry in entries),
        stored_records=sum(entry.total_records for entry in entries),
        orders_promoted=outcome.orders.marked,
        fact_rows_added=outcome.orders.rows_added,
        orders_still_new=outcome.orders.still_new,
        total_sales=sales or 0,
        total_revenue=revenue or Decimal(0),
    )
