"""Cross-source checks: payment reconciliation and arrival timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.classes import first_matching_label
from vendamart.functions.numbers import MONEY_TOTAL_TYPE, mean, total
from vendamart.functions.times import truncate_to_month
from vendamart.model.raw import ORDER_CHILDREN
from vendamart.operators.joins import skew_join, union_all
from vendamart.tables import Tables


def payment_reconciliation(layer: Tables) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight by at least one cent."""
    items_df = layer["order_items"]
    payments_df = layer["payments"]
    owed_df = items_df.selectExpr(
        "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS owed"
    )
    paid_df = payments_df.selectExpr("order_id", "coalesce(payment_value, 0) AS paid")
    balances_df = (
        owed_df.unionByName(paid_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(total("owed").alias("items_total"), total("paid").alias("paid_total"))
        .withColumn(
            "difference", F.expr("paid_total - items_total").cast(MONEY_TOTAL_TYPE)
        )
    )
    finding = first_matching_label(
        {
            "no items": F.col("items_total").isNull(),
            "no payments": F.col("paid_total").isNull(),
            "overpaid": F.col("difference") > 0,
            "underpaid": F.col("difference") < 0,
        }
    )
    return balances_df.withColumn("finding", finding).filter("finding IS NOT NULL")


def arrival_timeliness(layer: Tables) -> DataFrame:
    """Summarize days from purchase to arrival for items, payments and reviews, by purchase month.

    `after_order_records` counts rows that land on a later day than their order and would be missed
    by a load that promotes the order immediately.
    """
    landing_date = F.to_date("landed_at")
    children_df = union_all(
        layer[table].select(
            F.lit(table).alias("table_name"), "order_id", landing_date.alias("day")
        )
        for table in ORDER_CHILDREN
    )
    orders_df = (
        layer["orders"]
        .filter("order_purchase_timestamp IS NOT NULL")
        .select(
            "order_id",
            F.to_date("order_purchase_timestamp").alias("purchase_day"),
            landing_date.alias("order_day"),
        )
    )
    lag_days = F.datediff("day", "purchase_day")
    return (
        skew_join(children_df, orders_df, "order_id")
        .groupBy("table_name", truncate_to_month(F.col("purchase_day")).alias("month"))
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(F.expr("day > order_day")).alias("after_order_records"),
            mean(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
