"""Tests for the load jobs: incremental loads, reruns, failures and recovery."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    rows_of,
    make_source_dfs,
    source,
    collect_column,
)
from vendamart.model.logs import PROCESS_LOG, QUALITY_LOG
from vendamart.model.reconciled import RECONCILED, STATUS
from vendamart.plans.enrichment import enrich_layer
from vendamart.plans.order_changes import (
    CURRENT_ORDERS,
    orders_since_last_load,
    upsert_orders,
)
from vendamart.plans.promotion import add_new_zips, promote_new_rows
from vendamart.plans.reconciled_load import load_delivery, load_reconciled
from vendamart.plans.strict_load import get_load_attempts, load_with_retry
from vendamart.plans.validated_load import run_validated_load
from vendamart.quality.constraints import verify_star
from vendamart.reconcile.orders import reconcile_orders
from vendamart.storage.status import mark_processed, stamp_load_metadata


def stop(*_args):
    raise OSError("power cut")


def assert_star_integrity(warehouse):
    violation_filter = "distinct_keys <> record_count OR broken_references > 0"
    assert rows_of(verify_star(warehouse.star()).filter(violation_filter)) == []


def test_batch_loaded_twice_is_stored_once_and_logged_twice(spark, warehouse):
    batch = {
        "orders": source(
            spark, "orders", {}, {}, {"order_id": None}, {"order_id": None}
        )
    }
    for _ in range(2):
        load_delivery(warehouse, batch)
    stored_df = warehouse.reconciled()["orders"]
    assert collect_column(stored_df, "source_row") == [1, 3, 4]
    assert set(rows_of(stored_df, "rdl_source_system", STATUS)) == {
        ("marketplace", "new")
    }
    quality_log_df = warehouse.table(QUALITY_LOG).read().orderBy("log_id")
    assert rows_of(quality_log_df, "total_records", "quality_score") == [
        (3, Decimal("33.33")),
        (0, None),
    ]
    process_log_df = warehouse.table(PROCESS_LOG).read().orderBy("process_id")
    assert rows_of(process_log_df, "records_processed", "records_rejected") == [
        (3, 1),
        (0, 4),
    ]


def test_load_rejects_source_row_reused_by_another_key(spark, warehouse):
    run_validated_load(warehouse, make_source_dfs(spark))
    result = run_validated_load(
        warehouse, make_source_dfs(spark, customers=[{"customer_id": "c2"}])
    )
    with pytest.raises(
        ValueError, match="customer_id c2 has the source_row of another"
    ):
        result.raise_on_failure()
    renumbered_sources = make_source_dfs(
        spark, customers=[{"customer_id": "c2", "source_row": 2}]
    )
    assert run_validated_load(warehouse, renumbered_sources).succeeded
    assert warehouse.star()["dim_customer"].count() == 2
    assert_star_integrity(warehouse)


def test_mark_processed_accepts_condition_and_defaults_to_all_new_rows(
    spark, warehouse
):
    raw_df = source(spark, "orders", {}, {"order_id": "o2", "order_status": None})
    load_reconciled(warehouse, "orders", reconcile_orders(raw_df))
    orders = warehouse.table(RECONCILED["orders"])
    rows_before = rows_of(orders.read().drop(STATUS))
    is_delivered = F.col("order_status") == "delivered"
    assert mark_processed(orders, is_delivered) == {
        "matched": 1,
        "marked": 1,
        "still_new": 1,
    }
    assert mark_processed(orders, is_delivered) == {
        "matched": 1,
        "marked": 0,
        "still_new": 1,
    }
    assert mark_processed(orders) == {"matched": 1, "marked": 1, "still_new": 0}
    assert_same_rows(rows_of(orders.read().drop(STATUS)), rows_before)


def test_existing_zip_keeps_its_coordinates(spark, warehouse):
    assert add_new_zips(warehouse, source(spark, "geolocation", {})) == 1
    lower_latitude = {"geolocation_lat": -30.0}
    other_zip = {"geolocation_zip_code_prefix": 7}
    incoming_df = source(spark, "geolocation", lower_latitude, other_zip)
    assert [add_new_zips(warehouse, incoming_df) for _ in range(2)] == [1, 0]
    assert set(rows_of(warehouse.star()["dim_geography"], "latitude")) == {
        (Decimal("-23.5"),)
    }


def test_only_orders_strictly_after_high_water_mark_are_new(spark, warehouse):
    timestamps = ("2017-03-01 10:00:00", "2017-03-01 10:00:01", "ontem")
    batch_df = source(
        spark, "orders", *[{"order_purchase_timestamp": ts} for ts in timestamps]
    )
    assert (
        collect_column(orders_since_last_load(warehouse, batch_df), "high_water_mark")
        == [None] * 3
    )
    stored_df = stamp_load_metadata(
        reconcile_orders(batch_df), datetime(2017, 3, 1, 10)
    )
    warehouse.table(RECONCILED["orders"]).append(stored_df)
    assert collect_column(
        orders_since_last_load(warehouse, batch_df), "source_row"
    ) == [2]


@pytest.mark.parametrize("sequence", [(0, 1, 0), (1, 0)])
def test_upsert_result_is_independent_of_batch_order(spark, warehouse, sequence):
    undated_order = {"order_purchase_timestamp": None}
    batches = (
        source(spark, "orders", {"order_status": "shipped"}, {"order_id": None}),
        source(spark, "orders", undated_order, {"order_id": "o2"}, first_row=3),
    )
    for batch_index in sequence:
        upsert_orders(warehouse, batches[batch_index])
    current_df = warehouse.table(CURRENT_ORDERS).read().orderBy("order_id")
    assert rows_of(current_df, "order_id", "source_row", "rdl_is_valid") == [
        ("o1", 3, False),
        ("o2", 4, True),
    ]


def test_strict_load_retries_key_violations_and_isolates_table_failures(
    spark, warehouse
):
    sources = make_source_dfs(spark, sellers=[{}, {}, {"seller_id": None}])
    sources["reviews"] = sources["reviews"].drop("review_id")
    results = load_with_retry(warehouse, sources, ["orders", "reviews", "sellers"])
    assert results == {"orders": True, "reviews": False, "sellers": True}
    assert load_with_retry(warehouse, sources, ["orders"]) == {"orders": True}
    attempts_df = get_load_attempts(warehouse.table(PROCESS_LOG).read())
    assert_same_rows(
        rows_of(attempts_df.drop("process_type", "error_message")),
        [
            ("Load to rdl.orders", 1, "completed", 1, 0),
            ("Load to rdl.reviews", 1, "failed", 0, 0),
            ("Load to rdl.sellers", 1, "failed", 0, 0),
            ("Load to rdl.sellers", 2, "completed", 1, 2),
            ("Load to rdl.orders", 1, "failed", 0, 0),
            ("Load to rdl.orders", 2, "completed", 0, 1),
        ],
    )
    assert warehouse.reconciled()["reviews"].count() == 0


def test_enrichment_populates_columns_across_batches_and_preserves_audit_columns(
    spark, warehouse
):
    review = {"review_comment_message": "a entrega atrasou", "review_score": 2}
    run_validated_load(warehouse, make_source_dfs(spark, reviews=[review]))
    second_payment_df = source(
        spark, "payments", {"payment_sequential": 2}, first_row=2
    )
    load_delivery(warehouse, {"payments": second_payment_df})
    audit_columns = ("source_row", "rdl_load_timestamp", STATUS)
    rows_before = {
        name: rows_of(df, *audit_columns) for name, df in warehouse.reconciled().items()
    }

    assert set(rows_of(enrich_layer(warehouse), "completeness")) == {(100.0,)}
    layer = warehouse.reconciled()
    for name, df in layer.items():
        assert_same_rows(rows_of(df, *audit_columns), rows_before[name])
    assert collect_column(layer["payments"], "rdl_total_order_value") == [24, 24]
    assert collect_column(layer["reviews"], "rdl_review_category") == ["delivery"]
    assert collect_column(layer["products"], "rdl_category_hierarchy_1") == ["baskets"]
    seller_rows = rows_of(
        layer["sellers"], "rdl_total_revenue", "rdl_avg_rating", "rdl_active_status"
    )
    assert seller_rows == [(10, 2.0, "new")]
