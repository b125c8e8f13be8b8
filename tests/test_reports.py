"""Tests for report sort order, tie-breaking and parameters, which unordered comparisons miss."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_df, rows_of, make_source_dfs
from vendamart.reconcile.layer import reconcile
from vendamart.reports import by_place, by_product, over_time
from vendamart.reports.suite import run_reports
from vendamart.star.store import rebuild_star
from vendamart.star.views import DerivedStar

JANUARY, MARCH, APRIL, MAY = (date(2017, month, 1) for month in (1, 3, 4, 5))


class StubSalesStar(DerivedStar):
    """Star schema stub backed by the given fact rows; the last column is the price."""

    def __init__(self, spark, schema, *rows):
        self._rows = make_df(spark, f"{schema}, price decimal(10,2)", *rows)

    def sales(self, *_subjects):
        return self._rows


def test_reports_filter_by_year_and_sort_months_chronologically(spark):
    star = StubSalesStar(
        spark, "order_month date", (APRIL, 1), (JANUARY, 2), (date(2018, 2, 1), 4)
    )
    assert rows_of(over_time.sales_by_month(star), "month_name") == [
        ("January",),
        ("April",),
    ]
    assert rows_of(over_time.sales_by_quarter(star, year=2018)) == [
        (2018, 1, 1, 4, 4.0)
    ]


def test_growth_skips_empty_months_and_is_null_when_previous_revenue_is_zero(spark):
    revenues = {MAY: 10, JANUARY: 100, MARCH: 150, APRIL: 0}
    star = StubSalesStar(spark, "order_month date", *revenues.items())
    growth = rows_of(over_time.monthly_growth(star), "crescita_percentuale")
    assert growth == [(None,), (Decimal("50.00"),), (Decimal("-100.00"),), (None,)]


def test_tied_sellers_share_rank_and_limit_applies_across_states(spark):
    star = StubSalesStar(
        spark,
        "seller_key bigint, seller_state string, seller_id string, review_score int",
        (1, "SP", "rich", 5, 900),
        (2, "MG", "b", 5, 10),
        (3, "MG", "a", 5, 10),
        (4, "MG", "c", 5, 5),
        (5, "RJ", "priced", 5, 1),
        (6, "RJ", "unpriced", 5, None),
    )
    ranking_df = by_place.seller_ranking(star, top=5)
    expected = [("a", 1), ("b", 1), ("c", 3), ("unpriced", 1), ("priced", 2)]
    assert rows_of(ranking_df, "venditore", "rank_stato") == expected


def test_sales_by_city_sorts_null_revenue_first_and_null_city_last_in_ties(spark):
    star = StubSalesStar(
        spark,
        "customer_state string, customer_key bigint, customer_city string",
        ("SP", 1, None, 5),
        ("SP", 2, "Água", 5),
        ("SP", 3, "Zona", 5),
        ("SP", 4, "Vazia", None),
    )
    cities = rows_of(by_place.sales_by_city(star, top=3), "citta")
    assert cities == [("Vazia",), ("Zona",), ("Água",)]


def test_pivot_fills_empty_cells_with_zero_for_selected_months(spark):
    schema = "product_category_name_english string, order_month date"
    star = StubSalesStar(
        spark, schema, ("mugs", JANUARY, 3), ("mugs", MARCH, 4), (None, MARCH, 9)
    )
    pivot_df = by_product.category_month_pivot(star, months=(2, 3))
    assert pivot_df.columns == ["categoria", "feb", "mar", "totale_semestre"]
    assert rows_of(pivot_df) == [("mugs", 0, 4, 4)]


def test_basket_price_is_mean_of_per_order_means(spark):
    schema = "order_id string, product_key bigint"
    star = StubSalesStar(spark, schema, ("a", 1, 10), ("a", 1, 10), ("b", 2, 40))
    assert rows_of(by_product.basket_sizes(star)) == [("1 prodotto", 2, 30.0, 25.0)]


def test_rerun_overwrites_saved_report(spark, warehouse):
    for price in (10, 25):
        rebuild_star(
            warehouse,
            reconcile(make_source_dfs(spark, order_items=[{"price": Decimal(price)}])),
        )
        saved_reports = run_reports(warehouse, ["sales_by_year"])
        assert rows_of(saved_reports["sales_by_year"]) == [
            (2017, 1, price, float(price))
        ]
    with pytest.raises(ValueError, match="sales_by_decade"):
        run_reports(warehouse, ["sales_by_decade"])
