"""Maintain summary tables incrementally by adding each micro-batch's aggregates.

A batch first updates the totals, which record its label, and then stores its keys. Replays are
idempotent: the label prevents double counting between the two writes, and deduplication against
the stored keys prevents it afterwards.
"""

from __future__ import annotations

import functools
from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendamart.functions.numbers import MONEY_TOTAL_TYPE
from vendamart.functions.times import parse_timestamp, utc_now
from vendamart.model.reconciled import RECONCILED
from vendamart.model.spec import Field, TableSpec
from vendamart.model.summaries import CATEGORY_PERFORMANCE
from vendamart.operators.dedupe import dedupe_keep_first
from vendamart.reconcile.keys import has_complete_key
from vendamart.reconcile.layer import reconcile_for_storage
from vendamart.runtime import materialize
from vendamart.star.fact import prefilter_by_orders, sales_rows
from vendamart.star.store import get_pruned_dimensions
from vendamart.star.summaries import category_sums, rated_categories
from vendamart.storage.clustering import build_pruning_filter
from vendamart.storage.status import stamp_load_metadata
from vendamart.storage.table import Table
from vendamart.storage.warehouse import Warehouse
from vendamart.streaming.feeds import Feed, for_each_batch

LATE_AFTER_DAYS = 30

_LAST_BATCH = Field("last_batch", "string", "The batch that was added last")

COUNTED_ORDERS = TableSpec(
    "dw",
    "counted_orders",
    "The orders that the daily counts have seen",
    (Field("order_id", "string"),),
    key=("order_id",),
    clustered_by="order_id",
)
ORDER_SCORES = TableSpec(
    "dw",
    "order_scores",
    "The review scores by order, as the reconciled reviews are stored by their own id",
    (
        Field("order_id", "string"),
        Field("review_id", "string"),
        Field("review_score", "int"),
    ),
    key=("review_id",),
    clustered_by="order_id",
)
DAILY_ORDERS = TableSpec(
    "dw",
    "daily_orders",
    "Orders by purchase day",
    (
        Field("purchase_date", "date"),
        Field("order_count", "bigint"),
        Field("delivered_orders", "bigint"),
        Field(
            "late_arrivals",
            "bigint",
            f"Landed over {LATE_AFTER_DAYS} days after purchase",
        ),
        _LAST_BATCH,
    ),
    key=("purchase_date",),
)
CATEGORY_TOTALS = TableSpec(
    "dw",
    "category_totals",
    "The category summary as sums, to which batches can be added",
    (
        *(Field(name, "string") for name in CATEGORY_PERFORMANCE.key),
        Field("total_sales", "bigint", "Fact rows"),
        Field("total_revenue", MONEY_TOTAL_TYPE),
        Field("score_sum", "bigint"),
        Field("score_count", "bigint"),
        _LAST_BATCH,
    ),
    key=CATEGORY_PERFORMANCE.key,
)


def stream_daily_orders(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Count distinct incoming orders by purchase date, however late they arrive."""
    orders = feed.read(warehouse.spark, "orders")
    writer = for_each_batch(orders, functools.partial(count_orders, warehouse))
    return feed.start(writer, warehouse, DAILY_ORDERS.name)


def count_orders(warehouse: Warehouse, raw_orders: DataFrame, label: str) -> None:
    """Deduplicate one `stream_daily_orders` micro-batch and add it to the daily counts."""
    counted_orders_table = warehouse.table(COUNTED_ORDERS)
    purchase_date = parse_timestamp(F.col("order_purchase_timestamp")).cast("date")
    orders = raw_orders.filter(has_complete_key("orders")).select(
        "order_id",
        "source_row",
        purchase_date.alias("purchase_date"),
        F.expr("order_status = 'delivered' AS is_delivered"),
        (F.datediff(F.to_date("landed_at"), purchase_date) > LATE_AFTER_DAYS).alias(
            "is_late"
        ),
    )
    new_orders = materialize(
        counted_orders_table.unseen(dedupe_keep_first(orders, COUNTED_ORDERS.key))
    )
    batch_totals = (
        new_orders.filter("purchase_date IS NOT NULL")
        .groupBy("purchase_date")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_delivered").alias("delivered_orders"),
            F.count_if("is_late").alias("late_arrivals"),
        )
    )
    add_to_totals(warehouse.table(DAILY_ORDERS), batch_totals, label)
    counted_orders_table.append(new_orders)


def read_daily_orders(warehouse: Warehouse) -> DataFrame:
    """Read the current daily order counts."""
    return warehouse.table(DAILY_ORDERS).read().drop(_LAST_BATCH.name)


def stream_category_totals(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Add sales from incoming order items to the category summary.

    The related orders, payments, reviews and dimension rows must be stored before the items arrive.
    """
    items = feed.read(warehouse.spark, "order_items")
    writer = for_each_batch(items, functools.partial(add_category_sales, warehouse))
    return feed.start(writer, warehouse, CATEGORY_TOTALS.name)


def add_category_sales(warehouse: Warehouse, raw_items: DataFrame, label: str) -> None:
    """Add the new items in one `stream_category_totals` micro-batch to the totals and store them."""
    items_table = warehouse.table(RECONCILED["order_items"])
    reconciled_items = reconcile_for_storage({"order_items": raw_items})["order_items"]
    new_items = materialize(items_table.unseen(reconciled_items, origin=raw_items))
    tables = {name: warehouse.reconciled_table(name) for name in ("orders", "payments")}
    tables["reviews"] = _sync_order_scores(warehouse)
    pruning_filter = build_pruning_filter(new_items, "order_id")
    pruned_tables = {
        name: table.written_after(0).filter(pruning_filter)
        for name, table in tables.items()
    }
    layer = ChainMap(
        {"order_items": new_items},
        prefilter_by_orders(pruned_tables, new_items.select("order_id").distinct()),
    )
    sales = sales_rows(layer, get_pruned_dimensions(warehouse, layer))
    batch_totals = sales.groupBy(*CATEGORY_TOTALS.key).agg(*category_sums())
    add_to_totals(warehouse.table(CATEGORY_TOTALS), batch_totals, label)
    items_table.append(stamp_load_metadata(new_items, utc_now()))


def _sync_order_scores(warehouse: Warehouse) -> Table:
    """Sync the order scores table with the reconciled reviews and return it."""
    scores_table = warehouse.table(ORDER_SCORES)
    reviews_table = warehouse.reconciled_table("reviews")
    synced_version = scores_table.last_metrics().get("reviews", 0)
    current_version = reviews_table.last_write()
    if synced_version != current_version:
        if (new_reviews := reviews_table.appended_since(synced_version)) is None:
            scores_table.replace(
                reviews_table.written_after(0), reviews=current_version
            )
        else:
            scores_table.append(new_reviews, reviews=current_version)
    return scores_table


def read_category_summary(warehouse: Warehouse) -> DataFrame:
    """Read the current category summary, with the same columns as its batch counterpart."""
    return rated_categories(warehouse.table(CATEGORY_TOTALS).read())


def add_to_totals(table: Table, batch_totals: DataFrame, label: str) -> None:
    """Add a batch's aggregates to the stored totals by key, unless it was the last batch applied."""
    stored_totals = table.read()
    if not stored_totals.filter(F.col(_LAST_BATCH.name) == label).isEmpty():
        return
    key_cols = table.spec.key
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_totals.columns if name not in key_cols
    ]
    merged_totals = (
        stored_totals.drop(_LAST_BATCH.name)
        .unionByName(batch_totals)
        .groupBy(*key_cols)
        .agg(*sum_exprs)
    )
    table.replace(merged_totals.withColumn(_LAST_BATCH.name, F.lit(label)))
