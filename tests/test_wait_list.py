"""A late dimension row triggers a retry of its dependent orders; no other waiting order is read."""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import make_df, rows_of, make_source_dfs, source, unreadable
from vendamart.model.star import DIMENSIONS
from vendamart.plans import promotion
from vendamart.plans.promotion import PromotionResult, promote_new_rows
from vendamart.plans.reconciled_load import load_delivery
from vendamart.plans.validated_load import run_validated_load
from vendamart.plans.wait_list import (
    WAIT_LIST,
    find_missing_dimension_rows,
    find_orders_to_retry,
)
from vendamart.star.dimensions import DIMENSION_REFERENCED_BY
from vendamart.star.store import extend_dimensions

# Customer, product and seller ids overlap on purpose, and a payment key may be partially null.
IDS = [(str(number),) for number in range(30)]
KEYS = {
    "dim_customer": ("customer_id string", IDS),
    "dim_product": ("product_id string", IDS),
    "dim_seller": ("seller_id string", IDS),
    "dim_payment": (
        "payment_type string, payment_installments long",
        [
            (payment_type, installments)
            for (payment_type,) in IDS[:10]
            for installments in (None, 1, 2)
        ],
    ),
}


def test_retries_exactly_the_orders_referencing_late_dimension_rows(spark, warehouse):
    rng = random.Random(1)
    shuffled_keys = {
        name: rng.sample(keys, len(keys)) for name, (_, keys) in KEYS.items()
    }
    order_ids = [None, *map(str, range(200))]
    order_refs = [
        (order_id, {name: rng.choice(keys) for name, keys in shuffled_keys.items()})
        for order_id in order_ids * 2
    ]
    schema = ", ".join(["order_id string", *(columns for columns, _ in KEYS.values())])
    refs_df = make_df(
        spark,
        schema,
        *(sum(keys.values(), (order_id,)) for order_id, keys in order_refs),
    )

    def append_dimension_rows(key_slice: slice) -> dict[str, int]:
        for name, keys in shuffled_keys.items():
            warehouse.table(DIMENSIONS[name]).append(
                make_df(spark, KEYS[name][0], *keys[key_slice])
            )
        return {name: warehouse.table(DIMENSIONS[name]).last_write() for name in KEYS}

    seen_versions = append_dimension_rows(slice(20))
    layer = dict.fromkeys(DIMENSION_REFERENCED_BY.values(), refs_df)
    warehouse.table(WAIT_LIST).append(
        find_missing_dimension_rows(layer, warehouse.star())
    )
    assert rows_of(find_orders_to_retry(warehouse, seen_versions)) == []

    append_dimension_rows(late_slice := slice(20, 23))
    expected = {
        (order_id,)
        for order_id, keys in order_refs
        if order_id
        and any(key in shuffled_keys[name][late_slice] for name, key in keys.items())
    }
    assert 50 < len(expected) < 150
    assert set(rows_of(find_orders_to_retry(warehouse, seen_versions))) == expected


def test_finds_orders_for_late_customer_without_reading_waiting_rows(spark, warehouse):
    ids = [{"order_id": name} for name in ("late", "invalid", "unknown")]
    orders = [row | {"customer_id": row["order_id"]} for row in ids]
    customers = [{"customer_id": "invalid", "customer_state": "ZZ"}]
    initial_sources = make_source_dfs(
        spark, orders=orders, order_items=ids, payments=ids, customers=customers
    )
    assert run_validated_load(warehouse, initial_sources).orders == PromotionResult(
        0, still_new=3, rows_added=0
    )

    late_df = source(spark, "customers", {"customer_id": "late"}, first_row=2)
    load_delivery(warehouse, {"customers": late_df})
    extend_dimensions(warehouse, {"customers": warehouse.pending()["customers"]})
    with unreadable(Path(warehouse.root).glob("rdl/**/*.parquet")):
        candidates = promotion._find_candidate_orders(
            warehouse, promotion._get_last_seen_versions(warehouse)
        )
        assert rows_of(candidates) == [("late",)]
    assert promote_new_rows(warehouse)["orders"] == PromotionResult(
        1, still_new=2, rows_added=1
    )
