"""Reconcile orders and their items, payments and reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.functions.commerce import freight_percentage
from vendamart.functions.numbers import MONEY_TOTAL_TYPE, total
from vendamart.functions.times import (
    parse_timestamp,
    rounded_hours_between,
    whole_days_between,
)
from vendamart.model.raw import ORDER_TIMES
from vendamart.model.reconciled import IS_SALE
from vendamart.operators.joins import skew_join
from vendamart.operators.rules import (
    Rule,
    apply_rules,
    date_sequence_rule,
    flag_missing,
)
from vendamart.reconcile.keys import deduplicate_as_valid, deduplicate_by_key

REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp")


def coerce_timestamps(df: DataFrame, columns: Sequence[str] = ORDER_TIMES) -> DataFrame:
    """Parse `columns` as timestamps, skipping absent columns; unparseable values become null."""
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: parse_timestamp(F.col(name)) for name in existing_columns}
    )


def add_order_delays(orders: DataFrame) -> DataFrame:
    """Add the delivery delay in days relative to the estimate, and the approval delay in hours."""
    return orders.withColumns(
        {
            "rdl_delivery_delay_days": whole_days_between(
                F.col("order_estimated_delivery_date"),
                F.col("order_delivered_customer_date"),
            ),
            "rdl_approval_delay_hours": rounded_hours_between(
                F.col("order_purchase_timestamp"), F.col("order_approved_at")
            ),
        }
    )


def order_rules() -> list[Rule]:
    """Return the rules for raw orders. An unparseable purchase time does not count as missing."""
    purchased_at = parse_timestamp(F.col("order_purchase_timestamp"))
    approved_at = parse_timestamp(F.col("order_approved_at"))
    return [
        *map(flag_missing, REQUIRED_ORDER_COLUMNS),
        date_sequence_rule(purchased_at, approved_at),
    ]


def flag_orders(raw: DataFrame) -> DataFrame:
    """Validate raw orders and parse their timestamps, keeping duplicates."""
    return coerce_timestamps(apply_rules(raw, order_rules()))


def validate_orders(raw: DataFrame) -> DataFrame:
    """Validate orders and keep the first row per ID. All rows without an ID are retained."""
    return deduplicate_by_key(flag_orders(raw), "orders")


def reconcile_orders(raw: DataFrame) -> DataFrame:
    """Validate and deduplicate orders, then add the delay columns."""
    return add_order_delays(validate_orders(raw))


def reconcile_order_items(raw: DataFrame) -> DataFrame:
    """Keep the first row per order item, mark it valid and add its measures."""
    return add_item_measures(deduplicate_as_valid(raw, "order_items"))


def add_item_measures(items: DataFrame) -> DataFrame:
    """Add each order item's total value and freight percentage."""
    price = F.col("price")
    freight = F.col("freight_value")
    return items.withColumns(
        {
            "rdl_total_item_value": price + freight,
            "rdl_freight_percentage": freight_percentage(price, freight),
        }
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return each order's total paid, distinct payment type count and multi-payment flag."""
    return payments.groupBy("order_id").agg(
        total("payment_value").alias("rdl_total_order_value"),
        F.count_distinct("payment_type").cast("int").alias("rdl_payment_method_count"),
        (F.count("*") > 1).alias("rdl_is_multi_payment"),
    )


def reconcile_payments(raw: DataFrame) -> DataFrame:
    """Keep the first row per payment, mark it valid and add order-level aggregates."""
    payments = deduplicate_as_valid(raw, "payments")
    # Every payment has a match, but the optimizer can prune a left join if no aggregate is read.
    return skew_join(
        payments, aggregate_payments_by_order(payments), "order_id", "left"
    )


def reconcile_prepartitioned_payments(raw: DataFrame) -> DataFrame:
    """Compute `reconcile_payments` without a shuffle, for input already partitioned by order."""
    order_window = Window.partitionBy("order_id")
    return deduplicate_as_valid(raw, "payments").withColumns(
        {
            "rdl_total_order_value": F.sum("payment_value")
            .over(order_window)
            .cast(MONEY_TOTAL_TYPE),
            "rdl_payment_method_count": F.size(
                F.collect_set("payment_type").over(order_window)
            ),
            "rdl_is_multi_payment": F.count("*").over(order_window) > 1,
        }
    )


def reconcile_reviews(raw: DataFrame) -> DataFrame:
    """Keep the first row per review, mark it valid and add its features."""
    return add_review_features(deduplicate_as_valid(raw, "reviews"))


def add_review_features(reviews: DataFrame) -> DataFrame:
    """Add the has-comment flag, comment length and response time in hours."""
    message = F.col("review_comment_message")
    return reviews.withColumns(
        {
            "rdl_has_comment": message.isNotNull(),
            "rdl_comment_length": F.coalesce(F.length(message), F.lit(0)),
            "rdl_response_time_hours": rounded_hours_between(
                F.col("review_creation_date"), F.col("review_answer_timestamp")
            ),
        }
    )


def is_sale() -> Column:
    """True for a reconciled order that is valid, delivered and has a purchase time; never null."""
    return F.expr(IS_SALE)


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the reconciled orders that count as sales."""
    return orders.filter(is_sale())


def is_late() -> Column:
    """True for a reconciled order delivered a day or more after its estimate; null if unknown."""
    return F.col("rdl_delivery_delay_days") >= 1


def aggregate_order_ratings(reviews: DataFrame) -> DataFrame:
    """Return the average review score of each reviewed order as `rating`."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("rating"))
