"""Check reports and analyses against hand-computed results for a sample dataset of four orders.

| Order | Purchase date   | Customer  | Items (price + freight)          | Payments      | Score |
| o1    | Sat 2017-01-07  | c1 in SP  | basket 10 + 2, blanket 20 + 2    | card 34       | 5     |
| o2    | Wed 2017-02-01  | c2 in RJ  | basket 30 + 6                    | boleto 20, 10 | 2     |
| o3    | Wed 2017-03-01  | c1 in SP  | basket 10 + 1, blanket 40 + 4    | voucher 60    |       |
| o4    | Wed 2017-03-01  | unknown   | basket 99 + 1                    |               |       |

The seller is in SP. Order o2 has two payments, so it produces two fact rows; o4 produces none.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, rows_of, make_source_dfs
from vendamart.analytics import baskets, cube, customers, places, sellers
from vendamart.quality import constraints, crosschecks
from vendamart.reconcile.layer import validate
from vendamart.reports import by_place, by_product, over_time
from vendamart.star.views import DerivedStar

JANUARY, FEBRUARY, MARCH = (date(2017, month, 1) for month in (1, 2, 3))
MAY_DAY = datetime(2017, 5, 1)
APRIL_DAY = datetime(2017, 4, 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


EXAMPLE_TABLES = {
    "orders": table(
        "order_id customer_id order_purchase_timestamp",
        ("o1", "c1", "2017-01-07 10:00:00"),
        ("o2", "c2", "2017-02-01 10:00:00"),
        ("o3", "c1", "2017-03-01 10:00:00"),
        ("o4", "nobody", "2017-03-01 10:00:00"),
    ),
    "customers": table(
        "customer_id customer_unique_id customer_state customer_zip_code_prefix",
        ("c1", "u1", "SP", 1001),
        ("c2", "u2", "RJ", 1003),
        ("c3", "u3", "S.P.", 1100),
        ("c1", "u1", "MG", 1001),
        (None, "u4", "SP", 1001),
    ),
    "products": table(
        "product_id product_category_name", ("p1", "cestos"), ("p2", "mantas")
    ),
    "order_items": table(
        "order_id order_item_id product_id price freight_value",
        ("o1", 1, "p1", 10, 2),
        ("o1", 2, "p2", 20, 2),
        ("o2", 1, "p1", 30, 6),
        ("o3", 1, "p1", 10, 1),
        ("o3", 2, "p2", 40, 4),
        ("o4", 1, "p1", 99, 1),
    ),
    "payments": table(
        "order_id payment_sequential payment_type payment_value landed_at",
        ("o1", 1, "credit_card", 34, APRIL_DAY),
        ("o2", 1, "boleto", 20, APRIL_DAY),
        ("o2", 2, "boleto", 10, MAY_DAY),
        ("o3", 1, "voucher", 60, APRIL_DAY),
    ),
    "reviews": table(
        "review_id order_id review_score", ("r1", "o1", 5), ("r2", "o2", 2)
    ),
    "geolocation": table(
        "geolocation_zip_code_prefix geolocation_lat", (1001, -1.0), (1005, -5.0)
    ),
}


@pytest.fixture(scope="module")
def star(spark):
    return DerivedStar(make_source_dfs(spark, **EXAMPLE_TABLES))


def test_season_slice(star):
    assert rows_of(by_product.season_slice(star)) == [
        ("baskets", "February", 2, 60, 2.0),
        ("mantas", "January", 1, 20, 5.0),
        ("baskets", "January", 1, 10, 5.0),
    ]


def test_category_payment_dice(star):
    assert rows_of(by_product.category_payment_dice(star, top=1)) == [
        ("baskets", "boleto", 1, 2017, 2, 60, 30),
        ("baskets", "credit_card", 1, 2017, 1, 10, 10),
    ]


def test_cross_state_sales(star):
    assert rows_of(by_place.cross_state_sales(star)) == [
        ("Local", 4, Decimal("2.25"), Decimal("12.50"), 80),
        ("Interstate", 2, 6, 20, 60),
    ]


def test_weekend_vs_weekday(star):
    assert rows_of(over_time.weekend_vs_weekday(star)) == [
        ("Giorni Feriali", 4, 110, 27.5, 2.0, 2),
        ("Weekend", 2, 30, 15.0, 5.0, 1),
    ]


def test_sales_hierarchy_cube(star):
    cells = rows_of(cube.sales_hierarchy_cube(star))
    # Each month has one city, so four geography rollups; quarter, year and all time have six each.
    assert len(cells) == 3 * 4 + 3 * 6
    assert {
        ("all", "all", None, None, None, None, None, None, 6, 140, 2),
        ("quarter", "state", 2017, 1, None, "Sudeste", "SP", None, 4, 80, 1),
        ("month", "city", 2017, 1, 2, "Sudeste", "RJ", "Vila Nova", 2, 60, 1),
    } <= set(cells)


def test_cohort_retention(star):
    assert_same_rows(
        rows_of(customers.cohort_retention(star, star.layer["customers"])),
        [(JANUARY, 0, 1, 1, 1.0), (JANUARY, 2, 1, 1, 1.0), (FEBRUARY, 0, 1, 1, 1.0)],
    )


def test_constraint_violations(spark):
    assert_same_rows(
        rows_of(
            constraints.check_constraints(
                make_source_dfs(spark, **EXAMPLE_TABLES)
            ).filter("violations > 0")
        ),
        [
            ("customers", "not_null", 1),
            ("customers", "primary_key", 1),
            ("customers", "length", 1),
            ("orders", "foreign_key", 1),
        ],
    )


def test_arrival_timeliness(star):
    payments = crosschecks.arrival_timeliness(star.layer).filter(
        "table_name = 'payments'"
    )
    assert_same_rows(
        rows_of(payments.drop("table_name")),
        [
            (JANUARY, 1, 0, 84.0, 84),
            (FEBRUARY, 2, 1, 74.0, 89),
            (MARCH, 1, 0, 31.0, 31),
        ],
    )


def test_payment_reconciliation(star):
    assert rows_of(
        crosschecks.payment_reconciliation(star.layer).orderBy("order_id")
    ) == [
        ("o2", 36, 30, -6, "underpaid"),
        ("o3", 55, 60, 5, "overpaid"),
        ("o4", 100, None, None, "no payments"),
    ]


def test_nearest_zip_prefers_lower_prefix_on_tie_and_stays_within_sector(star):
    geocoded_df = places.geocode_nearest_zip(star.layer["customers"], star.geography)
    assert rows_of(geocoded_df.orderBy("customer_id").drop("rdl_longitude")) == [
        ("c1", 1001, 1001, "matched", -1),
        ("c2", 1003, 1001, "approximate", -1),
        ("c3", 1100, None, "not_found", None),
    ]


def test_frequent_category_sets(star):
    assert_same_rows(
        rows_of(baskets.find_frequent_category_sets(star, min_baskets=2)),
        [
            ("baskets", 1, 3, 1.0),
            ("mantas", 1, 2, 2 / 3),
            ("baskets + mantas", 2, 2, 2 / 3),
        ],
    )


def test_outlier_date_does_not_affect_seller_activity(spark):
    outlier = {"order_id": "o5", "order_purchase_timestamp": "2081-01-01 10:00:00"}
    orders = [
        *EXAMPLE_TABLES["orders"],
        outlier,
        {**outlier, "order_id": "o6", "customer_id": None},
    ]
    activity = sellers.seller_activity(
        validate(make_source_dfs(spark, **EXAMPLE_TABLES | {"orders": orders})),
        None,
        30,
    )
    assert rows_of(activity) == [("s1", date(2017, 1, 7), MARCH, "active")]
