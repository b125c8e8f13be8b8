"""Delivery time and on-time performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import mean
from vendamart.functions.times import truncate_to_month, seconds_between
from vendamart.operators.joins import skew_join
from vendamart.reconcile.orders import (
    filter_delivered_orders,
    is_late,
    aggregate_order_ratings,
)
from vendamart.tables import Tables

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def delivery_performance(layer: Tables) -> DataFrame:
    """Aggregate delays and late vs. on-time order ratings by customer state and purchase month."""
    orders = filter_delivered_orders(layer["orders"]).filter(
        "rdl_delivery_delay_days IS NOT NULL"
    )
    orders_with_ratings = orders.join(
        aggregate_order_ratings(layer["reviews"]), "order_id", "left"
    )
    return (
        _with_customer_state(orders_with_ratings, layer)
        .groupBy(
            "customer_state",
            truncate_to_month(F.col("order_purchase_timestamp")).alias("month"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_late()).alias("late_orders"),
            mean("rdl_delivery_delay_days").alias("avg_delay_days"),
            mean("rdl_approval_delay_hours").alias("avg_approval_hours"),
            F.avg(F.when(is_late(), F.col("rating"))).alias("late_rating"),
            F.avg(F.when(~is_late(), F.col("rating"))).alias("on_time_rating"),
        )
    )


def delivery_quantiles(layer: Tables, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 days from purchase to delivery for each customer state.

    Tasks emit small mergeable sketches, which avoids sorting or collecting a state's orders. Each
    result is an observed delivery time within `rank_error` of the target quantile's rank.
    """
    orders = filter_delivered_orders(layer["orders"])
    delivery_seconds = seconds_between(
        orders.order_purchase_timestamp, orders.order_delivered_customer_date
    )
    orders = orders.withColumn("days", delivery_seconds / 86400).filter("days >= 0")
    estimates = F.percentile_approx(
        "days", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        _with_customer_state(orders, layer)
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _with_customer_state(orders: DataFrame, layer: Tables) -> DataFrame:
    states = (
        layer["customers"]
        .filter("rdl_is_valid")
        .select("customer_id", "customer_state")
    )
    return skew_join(orders, states, "customer_id")
