"""Seller metrics, activity status, and top sellers and products."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import zero_if_null
from vendamart.operators.joins import skew_join
from vendamart.reconcile.orders import aggregate_order_ratings
from vendamart.tables import Tables


def seller_metrics(layer: Tables) -> DataFrame:
    """Compute each seller's order count, revenue and mean rating, using one rating per order."""
    orders = (
        layer["order_items"]
        .groupBy("seller_id", "order_id")
        .agg(F.sum("price").alias("sold"))
    )
    sales = (
        skew_join(orders, aggregate_order_ratings(layer["reviews"]), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("sold").alias("sold"),
            F.avg("rating").alias("rating"),
        )
    )
    sellers = layer["sellers"].join(sales, "seller_id", "left")
    return sellers.select(
        "seller_id",
        F.coalesce("orders", F.lit(0)).alias("rdl_total_orders"),
        zero_if_null(F.col("sold")).alias("rdl_total_revenue"),
        F.col("rating").alias("rdl_avg_rating"),
    )


def seller_activity(
    layer: Tables, as_of: date | None = None, lookback_days: int = 90
) -> DataFrame:
    """Classify each seller by its orders in the `lookback_days` up to `as_of`.

    A seller is `new` if its first order falls in that period, `active` if a later one does, and
    `inactive` otherwise. Only valid orders purchased at or before their `landed_at` time count.
    `as_of` defaults to the latest purchase date among those orders.
    """
    valid_orders = layer["orders"].filter(
        "rdl_is_valid AND order_purchase_timestamp <= landed_at"
    )
    order_dates = valid_orders.select(
        "order_id", F.to_date("order_purchase_timestamp").alias("day")
    )
    end_date = F.lit(as_of or order_dates.agg(F.max("day")).first()[0]).cast("date")
    order_date_ranges = (
        skew_join(
            layer["order_items"],
            order_dates.filter(F.col("day") <= end_date),
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
        )
    )
    status = (
        F.when(F.datediff(end_date, "first_order_date") < lookback_days, "new")
        .when(F.datediff(end_date, "last_order_date") < lookback_days, "active")
        .otherwise("inactive")
    )
    sellers = (
        layer["sellers"]
        .select("seller_id")
        .join(order_date_ranges, "seller_id", "left")
    )
    return sellers.withColumn("rdl_active_status", status)


def find_best_sellers(
    raw_items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the sellers and products on at least `min_share` of all order lines, in a single pass.

    Each task keeps a fixed-size frequent-items sketch, which avoids shuffling by ID. The count
    error is less than `tolerance / 2` times the line count. IDs up to `tolerance` below
    `min_share` may appear as false positives.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / threshold) + 1
    max_tracked = math.ceil(8 / tolerance)
    top_k_sql = ", ".join(
        f"'{kind}', approx_top_k({kind}_id, {top_k}, {max_tracked})"
        for kind in ("seller", "product")
    )
    return (
        raw_items.selectExpr("count(*) AS lines", f"map({top_k_sql}) AS tops")
        .selectExpr("lines", "explode(tops) AS (kind, top)")
        .selectExpr("lines", "kind", "inline(top) AS (id, lines_estimate)")
        .filter(
            F.col("id").isNotNull()
            & (F.col("lines_estimate") >= threshold * F.col("lines"))
        )
        .drop("lines")
    )
