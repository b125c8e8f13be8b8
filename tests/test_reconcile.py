"""Tests for the reconciled layer's rules, using hand-computed expected values."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from tests.support import (
    assert_same_rows,
    rows_of,
    make_source_dfs,
    source,
    collect_column,
)
from vendamart.reconcile.layer import reconcile, reconcile_trusted
from vendamart.reconcile.products import MEASUREMENT_BOUNDS, reconcile_products
from vendamart.reconcile.quarantine import get_rejected_rows


def test_order_errors_are_concatenated_in_sequence_and_unparseable_timestamp_is_not_missing(
    spark,
):
    orders = [
        {
            "order_id": "a",
            "customer_id": None,
            "order_approved_at": "2017-03-01 09:00:00",
        },
        {"order_id": "b", "order_purchase_timestamp": "sem data"},
        {"order_id": None, "order_purchase_timestamp": None},
        {"order_id": None},
        {"order_id": "a"},
    ]
    reconciled_df = reconcile(make_source_dfs(spark, orders=orders))["orders"].orderBy(
        "source_row"
    )
    assert rows_of(reconciled_df, "rdl_is_valid", "rdl_validation_errors") == [
        (False, "Missing customer_id; Invalid date sequence; "),
        (True, ""),
        (False, "Missing order_id; Missing order_purchase_timestamp; "),
        (False, "Missing order_id; "),
    ]
    assert collect_column(reconciled_df, "order_purchase_timestamp")[:2] == [
        datetime(2017, 3, 1, 10),
        None,
    ]


def test_deduplication_keeps_first_row_including_nulls(spark):
    items = [{"source_row": 9}, {"source_row": 3, "price": None, "seller_id": None}]
    deduped_df = reconcile(make_source_dfs(spark, order_items=items))["order_items"]
    assert rows_of(deduped_df, "source_row", "price", "seller_id") == [(3, None, None)]


def test_customers_are_geocoded_once_and_scored(spark):
    customers = [
        {"customer_id": "a"},
        {"customer_id": "b", "customer_city": None, "customer_zip_code_prefix": 9},
        {"customer_id": "c", "customer_state": "sp"},
    ]
    points = [{}, {"geolocation_lat": -24.0}, {"geolocation_lat": -95.0}]
    scored_df = reconcile(
        make_source_dfs(spark, customers=customers, geolocation=points)
    )["customers"]
    columns = ("rdl_latitude", "rdl_geocoding_status", "rdl_data_quality_score")
    assert rows_of(scored_df.orderBy("customer_id"), *columns) == [
        (-24, "matched", Decimal("1.00")),
        (None, "not_found", Decimal("0.60")),
        (-24, "matched", Decimal("0.60")),
    ]


def test_product_bounds_are_inclusive_and_configurable(spark):
    weights = (-1, 0, 10000, 10001, None)
    products = [
        {"product_id": f"{grams}", "product_weight_g": grams} for grams in weights
    ]
    raw_df = source(spark, "products", *products)
    assert collect_column(reconcile_products(raw_df), "rdl_is_valid") == [
        False,
        True,
        True,
        False,
        True,
    ]
    custom_bounds_df = reconcile_products(
        raw_df, bounds=MEASUREMENT_BOUNDS | {"product_weight_g": (0, 50000)}
    )
    assert collect_column(custom_bounds_df, "rdl_is_valid") == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_only_first_translation_is_used_even_if_null(spark):
    categories = ("a", "b", None)
    products = [
        {"product_id": f"{name}", "product_category_name": name} for name in categories
    ]
    translations = [
        {"product_category_name": name, "product_category_name_english": english}
        for name, english in (
            ("a", None),
            ("a", "late"),
            ("b", "first"),
            ("b", "x"),
            (None, "y"),
        )
    ]
    layer = reconcile(
        make_source_dfs(spark, products=products, category_translation=translations)
    )
    assert collect_column(layer["products"], "rdl_category_english") == [
        "a",
        "first",
        None,
    ]


def test_payment_totals_are_aggregated_per_order_after_deduplication(spark):
    payments = [
        {},
        {"payment_value": Decimal(99)},
        {"payment_sequential": 2, "payment_type": None, "payment_value": Decimal(3)},
        {"order_id": "o2", "payment_type": None, "payment_value": None},
    ]
    totals_df = reconcile(make_source_dfs(spark, payments=payments))[
        "payments"
    ].orderBy("source_row")
    columns = (
        "rdl_total_order_value",
        "rdl_payment_method_count",
        "rdl_is_multi_payment",
    )
    assert rows_of(totals_df, *columns) == [
        (15, 1, True),
        (15, 1, True),
        (None, 0, False),
    ]


def test_comment_length_counts_code_points(spark):
    reviews = [
        {"review_id": f"{message}", "review_comment_message": message}
        for message in (None, "", "ótimo 😊")
    ]
    features_df = reconcile(make_source_dfs(spark, reviews=reviews))["reviews"].orderBy(
        "source_row"
    )
    expected = [(False, 0), (True, 0), (True, 7)]
    assert rows_of(features_df, "rdl_has_comment", "rdl_comment_length") == expected


def test_coordinates_are_rounded_before_deduplication(spark):
    latitudes = (-23.500000001, -23.499999999, 0.001953125, 90.5, float("nan"))
    layer = reconcile(
        make_source_dfs(
            spark, geolocation=[{"geolocation_lat": lat} for lat in latitudes]
        )
    )
    deduped_latitudes = collect_column(layer["geolocation"], "geolocation_lat")
    assert deduped_latitudes == [Decimal("-23.5"), Decimal("0.00195312")]


def test_trusted_layer_marks_all_rows_valid_and_uses_placeholders(spark):
    layer = reconcile_trusted(
        make_source_dfs(
            spark,
            orders=[{"customer_id": None}],
            customers=[{"customer_state": "ZZ"}, {}],
            products=[{"product_weight_g": -1}],
        )
    )
    assert all(collect_column(df, "rdl_is_valid") == [True] for df in layer.values())
    customer_rows = rows_of(
        layer["customers"], "rdl_geocoding_status", "rdl_data_quality_score"
    )
    assert customer_rows == [("not_geocoded", 1)]
    product_rows = rows_of(
        layer["products"], "rdl_weight_category", "rdl_category_english"
    )
    assert product_rows == [("medium", "baskets")]


def test_rejected_rows_include_reason_and_raw_values(spark):
    sources = make_source_dfs(
        spark,
        customers=[{"customer_state": "ZZ"}, {}, {"customer_id": None}],
        geolocation=[{"geolocation_lat": 90.0}, {"geolocation_lat": 90.000000001}],
    )
    rejected_df = get_rejected_rows(sources)
    assert_same_rows(
        rows_of(rejected_df.drop("source_values")),
        [
            ("customers", 1, "invalid", None, "Invalid state code; "),
            ("customers", 2, "repeated key", 1, None),
            ("customers", 3, "unusable key", None, None),
            ("geolocation", 2, "unusable key", None, None),
        ],
    )
    point_json = rejected_df.filter("table_name = 'geolocation'").first().source_values
    assert json.loads(point_json)["geolocation_lat"] == 90.000000001
