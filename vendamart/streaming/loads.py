"""Stream incoming orders into the reconciled layer and then into the star schema.

An order can be resent at any time, so no watermark could bound the state of a streaming
deduplication. Batches are deduplicated against the target table instead: each batch inserts only
new keys, and reads only the data pages that could contain its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vendamart.model.star import DIMENSIONS
from vendamart.plans.promotion import promote_orders, get_unattempted_orders
from vendamart.plans.reconciled_load import load_reconciled
from vendamart.reconcile.layer import reconcile_for_storage
from vendamart.star.dimensions import dim_time
from vendamart.storage.warehouse import Warehouse
from vendamart.streaming.feeds import Feed, for_each_batch


def stream_orders(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Validate order files as they arrive and insert new orders into the reconciled table."""
    orders = feed.read(warehouse.spark, "orders")
    writer = for_each_batch(
        orders, lambda batch_df, _label: store_orders(warehouse, batch_df)
    )
    return feed.start(writer, warehouse, "orders")


def stream_sales(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Load orders as in `stream_orders`, then promote each sale to the fact table exactly once.

    The other sources and their dimensions are loaded separately. An incomplete order is retried
    in the first batch after more of its data has been stored.
    """
    orders = feed.read(warehouse.spark, "orders")
    writer = for_each_batch(
        orders, lambda batch_df, _label: store_sales(warehouse, batch_df)
    )
    return feed.start(writer, warehouse, "sales")


def store_orders(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Reconcile and store one micro-batch of orders for `stream_orders`."""
    orders = reconcile_for_storage({"orders": raw_orders})["orders"]
    load_reconciled(warehouse, "orders", orders, raw_orders)


def store_sales(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Store one `stream_sales` micro-batch, add missing `dim_time` rows and promote orders."""
    store_orders(warehouse, raw_orders)
    dim_time_rows = dim_time(get_unattempted_orders(warehouse))
    warehouse.table(DIMENSIONS["dim_time"]).insert_if_absent(dim_time_rows)
    promote_orders(warehouse)
