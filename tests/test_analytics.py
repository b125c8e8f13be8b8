"""Tests for approximate aggregates against exact results, and analyses with no reference definition."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import make_df, rows_of, run_sql, make_source_dfs
from vendamart.analytics import catalogue, queries, sellers
from vendamart.definitions import build_definition_sql
from vendamart.reconcile.layer import reconcile


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_customer_counts_are_within_tolerance_at_every_level(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT customer_state, month, count(DISTINCT customer_id)
        FROM ({build_definition_sql("described_sales")})
        GROUP BY CUBE (customer_state, month) HAVING count(*) > 0""",
    )
    rollup_rows = rows_of(queries.approx_customers_rollup(spark, data_dir))
    estimates = {row[:2]: row[2] for row in rollup_rows}
    assert estimates == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2) for row in exact_rows
    }


def test_approx_delivery_quantiles_are_within_rank_error(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT customer_state, list(days ORDER BY days)
        FROM (
            SELECT *,
                epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
            FROM ({build_definition_sql("reconcile_orders")})
        )
        JOIN ({build_definition_sql("dim_customer")}) USING (customer_id)
        WHERE rdl_is_valid AND order_status = 'delivered' AND days >= 0
        GROUP BY ALL""",
    )
    actual = {
        row[0]: row[1:]
        for row in rows_of(queries.approx_delivery_quantiles(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for state, days in exact_rows:
        count, *estimates = actual[state]
        assert count == len(days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert days[min_rank - 1] <= estimate <= days[max_rank - 1]


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(0, 1_000_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN NULL WHEN id % 1000 < 305 THEN 'at the bar'
            WHEN id % 1000 < 308 THEN 'below' ELSE string(id) END AS seller_id""",
        "string(id % 200) AS product_id",
    )
    actual = {row[:2]: row[2] for row in rows_of(sellers.find_best_sellers(items_df))}
    expected = [("seller", "at the bar"), *[("product", str(i)) for i in range(200)]]
    assert actual == dict.fromkeys(expected, pytest.approx(5000, abs=1000))
    assert sellers.find_best_sellers(items_df.limit(0)).count() == 0


def test_best_sellers_include_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    _, items = run_sql(data_dir, "SELECT seller_id, product_id FROM raw_order_items")
    exact_counts = Counter(
        pair for item in items for pair in zip(("seller", "product"), item) if pair[1]
    )
    estimates = {
        row[:2]: row[2] for row in rows_of(queries.approx_best_sellers(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(items)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(items)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(items)


def test_every_zip_gets_one_central_point(spark, data_dir):
    points_sql = build_definition_sql("reconcile_geolocation")
    counts_sql = (
        f"SELECT geolocation_zip_code_prefix, count(*) FROM ({points_sql}) GROUP BY ALL"
    )
    _, expected_counts = run_sql(data_dir, counts_sql)
    central_points_df = queries.zip_central_point(spark, data_dir).dropna()
    assert sorted(rows_of(central_points_df, "zip_code_prefix", "points")) == sorted(
        expected_counts
    )


def test_categories_share_a_main_category_even_without_a_translation(spark):
    translations = {
        "cestos_de_barco": "boat_baskets",
        "cestos_de_feira": "fairground_baskets",
        "MANTAS_DE_BARCO": "boat_blankets",
        "cata_ventos": "wind_spinners",
    }
    expected = {
        "cestos_de_barco": ("baskets", "boat_baskets"),
        "Cestos_de_barco": ("baskets", "boat_baskets"),
        "cestos_de_ateliê": ("baskets", "cestos_de_atelie"),
        "mantas_de_barco": ("blankets", "boat_blankets"),
        "cata_ventos": ("wind_spinners", "wind_spinners"),
        "sinos": ("sinos", "sinos"),
        " ": ("uncategorized", "uncategorized"),
        None: ("uncategorized", "uncategorized"),
    }
    sources = make_source_dfs(
        spark,
        products=[
            {"product_id": f"{name}", "product_category_name": name}
            for name in expected
        ],
        category_translation=[
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in translations.items()
        ],
    )
    products_df = reconcile(sources)["products"]
    hierarchy_df = catalogue.build_category_hierarchy(
        products_df, sources["category_translation"]
    )
    assert {row[1]: row[2:] for row in rows_of(hierarchy_df)} == expected


def test_discounts_and_undercharged_freight_reduce_profit(spark):
    amounts = [(120, 30), (80, 10), (0, 20), (None, None), (-5, None)]
    items = [
        {"order_item_id": item_id, "price": price, "freight_value": freight}
        for item_id, (price, freight) in enumerate(amounts)
    ]
    product_size = {
        "product_length_cm": 10,
        "product_height_cm": 10,
        "product_width_cm": 10,
    }
    layer = reconcile(
        make_source_dfs(spark, order_items=items, products=[product_size])
    )
    profit_df = catalogue.item_profit_estimate(layer)
    # Cost of goods is 60% of the mean price (100), shipping is the mean freight (20), commission is 15%.
    expected = [(Decimal(52),), (Decimal(-2),), (Decimal(-60),), (None,), (None,)]
    assert (
        rows_of(profit_df.orderBy("order_item_id"), "rdl_item_profit_estimate")
        == expected
    )


def test_profit_uses_cost_and_commission_rate_as_of_purchase_date(spark):
    def make_history_df(
        key_col: str, value_col: str, key: str, *entries: tuple[int, int]
    ):
        schema = f"source_row long, {key_col} string, valid_from timestamp_ntz, {value_col} decimal(5,2)"
        rows = [
            (i, key, datetime(2017, month, 1), amount)
            for i, (month, amount) in enumerate(entries)
        ]
        return make_df(spark, schema, *rows)

    # The order was placed on the first of March.
    costs_df = make_history_df(
        "product_id", "unit_cost", "p1", (1, 9), (3, 0), (3, 4), (3, 5), (4, 1)
    )
    rates_df = make_history_df(
        "product_category_name", "commission_percent", "cestos", (2, 10), (4, 50)
    )
    layer = reconcile(
        make_source_dfs(
            spark, order_items=[{}, {"order_item_id": 2, "product_id": "unknown"}]
        )
    )
    profit_df = catalogue.item_profit_estimate(
        {**layer, "product_costs": costs_df, "commission_rates": rates_df}
    ).orderBy("order_item_id")
    expected = [(4, 1, False), (6, Decimal("1.5"), True)]
    assert (
        rows_of(profit_df, "goods_cost", "commission", "rests_on_assumption")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "rows_like"),
    [
        (queries.item_profit_estimate, "reconcile_order_items"),
        (queries.category_hierarchy, "reconcile_products"),
    ],
)
def test_enrichments_preserve_row_count(spark, data_dir, query, rows_like):
    _, reconciled_rows = run_sql(data_dir, build_definition_sql(rows_like))
    assert len(rows_of(query(spark, data_dir))) == len(reconciled_rows)
