"""Build the sales fact.

Order-level data is first combined into headers. Order items, by far the largest table, then need
only one join on `order_id`, which also drops items whose orders are ineligible or filtered out by
a report. Only the remaining items are joined to products and sellers.

A stored fact includes nearly all items, so it resolves product and seller surrogate keys first,
keeping order columns out of both joins. When `order_id` is not skewed, the joins on it need no
skew handling and can share a single shuffle of each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.commerce import freight_percentage
from vendamart.functions.geo import haversine_km
from vendamart.functions.times import truncate_to_month
from vendamart.model.raw import ORDER_CHILDREN, business_columns
from vendamart.model.spec import TableSpec
from vendamart.model.star import DIMENSIONS, FACT_SALES, FACT_SALES_ITEMS
from vendamart.operators.dedupe import dedupe_keep_first, dedupe_keep_last
from vendamart.operators.joins import semi_join, skew_join, skew_left_join, union_all
from vendamart.operators.sieve import bloom_semi_join
from vendamart.reconcile.orders import filter_delivered_orders
from vendamart.tables import LazyTables, Tables

FREIGHT_PERCENTAGE_CAP = 999.99

_PAYMENT_COLUMNS = business_columns("payments")
_REVIEW_COLUMNS = ("order_id", "review_id", "review_score")
_COORDINATE_COLUMNS = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")
# Approximate combined count of items, payments and reviews above which an order is a skewed key.
_ORDER_SKEW_THRESHOLD = 1000
_SAMPLE_FRACTION = 0.02


def drop_shared_columns(dimension: DataFrame) -> DataFrame:
    """Drop the columns whose names collide with those of other dimensions."""
    return dimension.drop("geography_key", "region", "created_date")


def sales_rows(layer: Tables, dims: Tables) -> DataFrame:
    """Build one row per combination of item, payment and review for each delivered order.

    Each row requires a valid customer and product, a known seller and a non-null payment type. It
    includes the customer, product and seller dimension columns and all measures.
    """
    return join_order_lines(_build_sales_headers(layer, dims), layer, dims)


def build_item_grain_rows(layer: Tables, dims: Tables) -> DataFrame:
    """Like `sales_rows`, but keep only each order's first payment and latest review."""
    return join_order_lines(_build_item_grain_headers(layer, dims), layer, dims)


def build_fact_rows(
    layer: Tables,
    dims: Tables,
    fact: TableSpec = FACT_SALES,
    origin: Tables | None = None,
) -> DataFrame:
    """Build the rows to store in either fact table, with all five dimension keys.

    `origin` is a raw or stored superset of the layer's rows, sampled to detect `order_id` skew. It
    affects only the join strategy, never the result. If omitted, skew is assumed.
    """
    is_skewed = origin is None or _has_skewed_order(origin)
    if fact is FACT_SALES_ITEMS:
        headers = _build_item_grain_headers(layer, dims)
    else:
        headers = _build_sales_headers(layer, dims, is_skewed)
    keyed_headers = resolve_surrogate_keys(headers, dims)
    return add_sales_measures(
        _join_on_order_id(
            _join_product_and_seller(_select_valid_items(layer), dims),
            keyed_headers,
            is_skewed,
        )
    )


def build_sold_items(layer: Tables, dims: Tables) -> DataFrame:
    """Like `sales_rows`, but with one row per item and no payment or review columns."""
    paid_order_ids = _filter_payments_with_type(layer).select("order_id").distinct()
    headers = _join_customer(_select_delivered_orders(layer), dims).join(
        paid_order_ids, "order_id", "left_semi"
    )
    return join_order_lines(headers, layer, dims)


def join_order_lines(headers: DataFrame, layer: Tables, dims: Tables) -> DataFrame:
    """Join order `headers` to valid items with a matching product and seller, and add measures."""
    return add_sales_measures(
        _join_product_and_seller(
            skew_join(_select_valid_items(layer), headers, "order_id"), dims
        )
    )


def add_sales_measures(order_lines: DataFrame) -> DataFrame:
    """Add the derived measures, including distance if customer and seller coordinates exist."""
    price = F.col("price")
    freight = F.col("freight_value")
    is_cross_state = F.expr("(seller_state = customer_state) IS NOT TRUE")
    measures = {
        "quantity": F.lit(1),
        "total_item_value": price + freight,
        "net_revenue": price - freight,
        "freight_percentage": freight_percentage(
            price, freight, FREIGHT_PERCENTAGE_CAP
        ),
        "is_cross_state_sale": is_cross_state,
        "shipping_type": F.when(is_cross_state, "Interstate").otherwise("Local"),
    }
    if set(_COORDINATE_COLUMNS) <= set(order_lines.columns):
        measures["customer_seller_distance_km"] = haversine_km(
            *map(F.col, _COORDINATE_COLUMNS)
        )
    return order_lines.withColumns(measures).drop(*_COORDINATE_COLUMNS)


def resolve_surrogate_keys(headers: DataFrame, dims: Tables) -> DataFrame:
    """Look up the time and payment surrogate keys before the item join fans out the rows."""
    time_lookup = dims["dim_time"].selectExpr("full_date AS order_date", "time_key")
    # Struct fields are compared null-safely, so a null installment count still matches.
    payment_term = F.struct(*DIMENSIONS["dim_payment"].key)
    payment_lookup = dims["dim_payment"].select(
        payment_term.alias("term"), "payment_key"
    )
    with_time_key = skew_join(headers, time_lookup, "order_date")
    return skew_join(
        with_time_key.withColumn("term", payment_term), payment_lookup, "term"
    ).drop("term")


def prefilter_by_orders(layer: Tables, orders: DataFrame) -> Tables:
    """Prefilter the four sales input tables to the given distinct `orders`.

    Items, payments and reviews may include Bloom filter false positives; joining orders drops them.
    """

    def prefilter_table(name: str) -> DataFrame:
        candidates = bloom_semi_join(layer[name], orders, "order_id")
        return (
            semi_join(candidates, orders, "order_id")
            if name == "orders"
            else candidates
        )

    return LazyTables(("orders", *ORDER_CHILDREN), prefilter_table)


def _select_valid_items(layer: Tables) -> DataFrame:
    columns = (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )
    return layer["order_items"].filter("rdl_is_valid").selectExpr(*columns)


def _join_product_and_seller(items: DataFrame, dims: Tables) -> DataFrame:
    """Inner join items to the product and seller dimensions."""
    order_lines = skew_join(
        items, drop_shared_columns(dims["dim_product"]), "product_id"
    )
    return skew_join(order_lines, _prepare_party_dimension(dims, "seller"), "seller_id")


def _has_skewed_order(tables: Tables) -> bool:
    order_ids = union_all(
        tables[name].select("order_id") for name in ORDER_CHILDREN
    ).dropna()
    counts = order_ids.sample(_SAMPLE_FRACTION, seed=0).groupBy("order_id").count()
    return not counts.filter(
        F.col("count") > _ORDER_SKEW_THRESHOLD * _SAMPLE_FRACTION
    ).isEmpty()


def _join_on_order_id(left: DataFrame, right: DataFrame, is_skewed: bool) -> DataFrame:
    return (
        skew_join(left, right, "order_id")
        if is_skewed
        else left.join(right, "order_id")
    )


def _build_sales_headers(
    layer: Tables, dims: Tables, is_skewed: bool = True
) -> DataFrame:
    orders = _join_customer(_select_delivered_orders(layer), dims)
    reviews = layer["reviews"].selectExpr(*_REVIEW_COLUMNS)
    if is_skewed:
        with_reviews = skew_left_join(orders, reviews, "order_id")
    else:
        with_reviews = orders.join(reviews, "order_id", "left")
    return _join_on_order_id(
        with_reviews,
        _filter_payments_with_type(layer).selectExpr(*_PAYMENT_COLUMNS),
        is_skewed,
    )


def _build_item_grain_headers(layer: Tables, dims: Tables) -> DataFrame:
    payments = dedupe_keep_first(
        _filter_payments_with_type(layer), ["order_id"], ["payment_sequential"]
    )
    reviews = dedupe_keep_last(
        layer["reviews"], ["order_id"], ["review_creation_date", "~source_row"]
    )
    # All three inputs are unique on order_id, so regular joins can share the same partitioning.
    return (
        _join_customer(_select_delivered_orders(layer), dims)
        .join(payments.selectExpr(*_PAYMENT_COLUMNS), "order_id")
        .join(reviews.selectExpr(*_REVIEW_COLUMNS), "order_id", "left")
    )


def _select_delivered_orders(layer: Tables) -> DataFrame:
    purchase_ts = F.col("order_purchase_timestamp")
    return filter_delivered_orders(layer["orders"]).select(
        "order_id",
        "customer_id",
        purchase_ts.cast("date").alias("order_date"),
        truncate_to_month(purchase_ts).alias("order_month"),
    )


def _join_customer(orders: DataFrame, dims: Tables) -> DataFrame:
    return skew_join(orders, _prepare_party_dimension(dims, "customer"), "customer_id")


def _prepare_party_dimension(dims: Tables, role: str) -> DataFrame:
    """Drop shared columns from the customer or seller dimension and add coordinates as doubles.

    Casting decimals is slow, so it is done once per dimension row rather than once per sale.
    """
    dimension = drop_shared_columns(dims[f"dim_{role}"])
    if f"{role}_latitude" not in dimension.columns:
        return dimension
    return dimension.selectExpr(
        "*",
        f"double({role}_latitude) AS {role}_lat",
        f"double({role}_longitude) AS {role}_lng",
    )


def _filter_payments_with_type(layer: Tables) -> DataFrame:
    return layer["payments"].filter("payment_type IS NOT NULL")
