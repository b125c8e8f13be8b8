"""Two strategies for loading orders incrementally: high-water mark and upsert."""

from __future__ import annotations

import dataclasses
import logging
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.times import timestamp_ntz_literal, utc_now
from vendamart.model.reconciled import RECONCILED
from vendamart.model.spec import Field
from vendamart.operators.dedupe import dedupe_keep_last
from vendamart.operators.increments import high_water_mark, incremental_rows
from vendamart.reconcile.keys import has_complete_key
from vendamart.reconcile.orders import coerce_timestamps, flag_orders, add_order_delays
from vendamart.storage.merge import MergeResult, merge_rows
from vendamart.storage.status import stamp_load_metadata
from vendamart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

PURCHASE_TIMESTAMP = "order_purchase_timestamp"

# Changes cluster in recent purchase months, so a merge does not rewrite older partitions.
CURRENT_ORDERS = dataclasses.replace(
    RECONCILED["orders"],
    name="current_orders",
    comment="The latest exported state of each order",
    fields=(
        *RECONCILED["orders"].fields,
        Field("purchase_month", "int", "yyyymm; 0 if unknown"),
    ),
    partition="purchase_month",
)


def orders_since_last_load(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return the raw orders in a batch that were purchased after the last orders load.

    This misses late-arriving orders purchased earlier; `load_delivery` matches by key and does not.
    """
    watermark = high_water_mark(warehouse.reconciled()["orders"])
    new_orders = incremental_rows(
        coerce_timestamps(batch, [PURCHASE_TIMESTAMP]), PURCHASE_TIMESTAMP, watermark
    )
    logger.info("%d orders are newer than %s", new_orders.count(), watermark)
    return new_orders.withColumn("high_water_mark", timestamp_ntz_literal(watermark))


def upsert_orders(warehouse: Warehouse, raw_orders: DataFrame) -> MergeResult:
    """Upsert raw orders into the current-state table, keeping the highest `source_row` per order.

    Deliveries may arrive out of order or be replayed. Rows without an order id are ignored.
    """
    latest_orders = dedupe_keep_last(
        flag_orders(raw_orders.filter(has_complete_key("orders"))), CURRENT_ORDERS.key
    )
    rows = stamp_load_metadata(add_order_delays(latest_orders), utc_now()).withColumn(
        "purchase_month",
        F.expr(
            f"coalesce(year({PURCHASE_TIMESTAMP}) * 100 + month({PURCHASE_TIMESTAMP}), 0)"
        ),
    )
    merge_result = merge_rows(
        warehouse.table(CURRENT_ORDERS), rows, CURRENT_ORDERS.key, operator.gt
    )
    logger.info("Inserted %d orders and updated %d", *merge_result)
    return merge_result
