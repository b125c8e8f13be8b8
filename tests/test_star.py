"""Tests for fact table grain, keys, and consistency of the stored and derived star schemas."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import assert_same_rows, rows_of, run_sql, make_source_dfs
from vendamart.definitions import build_definition_sql
from vendamart.runtime import settings
from vendamart.star.fact import build_item_grain_rows
from vendamart.star.views import DerivedStar

FAN_OUT_OVERRIDES = {
    "order_items": [{}, {"order_item_id": 2}],
    "payments": [{}, {"payment_sequential": 2, "payment_installments": None}],
    "reviews": [{}, {"review_id": "r2"}],
}


@pytest.mark.parametrize(
    ("changes", "expected_rows"),
    [
        (FAN_OUT_OVERRIDES, 8),
        ({"reviews": []}, 1),
        ({"payments": []}, 0),
        ({"payments": [{"payment_type": None}]}, 0),
        ({"orders": [{"order_status": "shipped"}, {}]}, 0),
        ({"products": [{"product_weight_g": 10001}, {}]}, 0),
        ({"sellers": [{"seller_id": "other"}]}, 0),
    ],
)
def test_fact_has_one_row_per_item_payment_and_review(spark, changes, expected_rows):
    assert (
        DerivedStar(make_source_dfs(spark, **changes)).sales().count() == expected_rows
    )


def test_shuffle_joins_produce_same_sales_as_broadcast_joins(spark, odd_dir):
    columns, expected = run_sql(odd_dir, build_definition_sql("sales_rows"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales = rows_of(DerivedStar.from_folder(spark, odd_dir).sales(), *columns)
    assert_same_rows(sales, expected)


def test_null_seller_state_is_classified_as_interstate(spark):
    sales = DerivedStar(
        make_source_dfs(spark, sellers=[{"seller_state": None}])
    ).sales()
    columns = ("is_cross_state_sale", "shipping_type", "customer_seller_distance_km")
    assert rows_of(sales, *columns) == [(True, "Interstate", 0.0)]


def test_item_grain_uses_first_payment_with_non_null_type_and_latest_review(spark):
    latest_date = datetime(2017, 5, 1)
    star = DerivedStar(
        make_source_dfs(
            spark,
            payments=[
                {"payment_type": None},
                {"payment_sequential": 3},
                {"payment_sequential": 2},
            ],
            reviews=[
                {"review_id": "undated"},
                {"review_id": "tied-first", "review_creation_date": latest_date},
                {"review_id": "tied-second", "review_creation_date": latest_date},
            ],
        )
    )
    fact_df = build_item_grain_rows(star.layer, star.dimensions())
    assert rows_of(fact_df, "payment_sequential", "review_id") == [(2, "tied-first")]
