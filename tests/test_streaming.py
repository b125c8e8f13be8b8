"""Streaming jobs match batch results regardless of file boundaries, restarts or replays."""

from __future__ import annotations

import dataclasses
import itertools
import os
import time
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    rows_of,
    make_source_dfs,
    source,
    make_source_records,
    write_parquet,
)
from vendamart.model.logs import PROCESS_LOG
from vendamart.model.raw import SOURCES
from vendamart.model.reconciled import STATUS
from vendamart.plans.validated_load import run_validated_load
from vendamart.reconcile.layer import reconcile_folder
from vendamart.sources.parquet_exports import read_exports
from vendamart.star.views import StoredStar
from vendamart.storage.table import Table
from vendamart.streaming import loads, payment_match, quality_monitor, totals
from vendamart.streaming.feeds import Feed, monitor_query


@pytest.fixture
def land(tmp_path):
    """Return a function that adds a file to a source's feed, with a strictly increasing mtime."""
    clock = itertools.count(int(time.time()))

    def write_feed_file(name: str, records: list[dict]) -> Feed:
        mtime = next(clock)
        # Spark ignores dot-prefixed file names, so it never reads a partially written file.
        file = tmp_path / "feeds" / name / ".landing"
        write_parquet(file, records, SOURCES[name].schema)
        os.utime(file, (mtime, mtime))
        file.rename(file.with_name(f"{mtime}.parquet"))
        return Feed(str(file.parent), files_per_batch=1)

    return write_feed_file


def make_edge_case_batches(
    name: str, order_by: str, num_batches: int
) -> list[list[dict]]:
    records = sorted(
        generate_edge_case_tables()[f"raw_{name}"], key=lambda record: record[order_by]
    )
    return list(itertools.batched(records, len(records) // num_batches + 1))


def test_streamed_orders_match_reconciled_orders(spark, warehouse, land, odd_dir):
    first_batch, *other_batches = make_edge_case_batches("orders", "source_row", 3)
    loads.stream_orders(warehouse, land("orders", first_batch)).awaitTermination()
    *_, feed = [land("orders", batch) for batch in (*other_batches, first_batch)]
    loads.stream_orders(warehouse, feed).awaitTermination()
    expected = reconcile_folder(spark, odd_dir)["orders"]
    actual = warehouse.reconciled()["orders"]
    assert_same_rows(rows_of(actual, *expected.columns), rows_of(expected))


def test_only_first_row_per_order_is_loaded_into_fact(spark, warehouse, land):
    order_overrides = [{"order_id": order_id} for order_id in "abc"]
    run_validated_load(
        warehouse,
        make_source_dfs(
            spark, orders=[], order_items=order_overrides, payments=order_overrides
        ),
    )
    orders = make_source_records(
        "orders",
        [
            {"order_id": "a"},
            {"order_id": "b", "order_status": "shipped"},
            {"order_id": "b"},
            {"order_id": "c", "order_purchase_timestamp": "2018-05-05 05:00:00"},
        ],
    )
    for batch in (orders[:2], orders):
        loads.stream_sales(warehouse, land("orders", batch)).awaitTermination()
    sales = StoredStar(warehouse.star()).sales("time")
    expected = [("a", date(2017, 3, 1)), ("c", date(2018, 5, 5))]
    assert_same_rows(rows_of(sales, "order_id", "order_date"), expected)
    assert len(set(rows_of(sales, "sales_key"))) == 2
    statuses = dict(rows_of(warehouse.reconciled()["orders"], "order_id", STATUS))
    assert statuses == {"a": "processed", "b": "new", "c": "processed"}


def test_late_order_is_counted_on_its_purchase_date(warehouse, land):
    orders = make_source_records(
        "orders",
        [
            {"landed_at": datetime(2017, 3, 31, 23), "order_status": "shipped"},
            {"landed_at": datetime(2019, 1, 1)},
            {"landed_at": datetime(2019, 1, 1), "order_id": "o2"},
        ],
    )
    for batch in (orders[:1], orders[1:]):
        totals.stream_daily_orders(warehouse, land("orders", batch)).awaitTermination()
    assert rows_of(totals.read_daily_orders(warehouse)) == [(date(2017, 3, 1), 2, 1, 1)]
    assert "None" not in warehouse.table(totals.DAILY_ORDERS).read().first().last_batch


def test_polling_job_picks_up_new_files_while_running(warehouse, land):
    first, second = make_source_records("orders", [{}, {"order_id": "o2"}])
    feed = dataclasses.replace(land("orders", [first]), poll_every="100 milliseconds")
    query = totals.stream_daily_orders(warehouse, feed)
    try:
        query.processAllAvailable()
        land("orders", [second])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(totals.read_daily_orders(warehouse), "order_count") == [(2,)]


def test_batch_replay_is_idempotent(spark, warehouse, monkeypatch):
    batch = source(spark, "orders", {})
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Table, "append", lambda *_: 1 / 0)
        totals.count_orders(warehouse, batch, "job/0")
    for batch_label in ("job/0", "job/0", "job/1"):
        totals.count_orders(warehouse, batch, batch_label)
    assert rows_of(totals.read_daily_orders(warehouse), "order_count") == [(1,)]


def test_category_totals_weight_ratings_by_fact_rows_across_batches(
    spark, warehouse, land
):
    order_overrides = [{}, {"order_id": "o2"}]
    reviews = [{}, {"review_id": "r2", "order_id": "o2", "review_score": 2}]
    run_validated_load(
        warehouse,
        make_source_dfs(
            spark,
            orders=order_overrides,
            payments=order_overrides,
            reviews=reviews,
            order_items=[],
        ),
    )
    items = make_source_records(
        "order_items",
        [{}, {"order_item_id": 2}, {"price": Decimal(500)}, {"order_id": "o2"}],
    )
    for batch in (items[:2], items[2:]):
        totals.stream_category_totals(
            warehouse, land("order_items", batch)
        ).awaitTermination()
    assert rows_of(totals.read_category_summary(warehouse)) == [
        ("cestos", "baskets", 3, 30, 4.0)
    ]


def test_daily_quality_matches_batch_after_mid_day_restart(
    spark, warehouse, land, odd_dir
):
    for batch in make_edge_case_batches("orders", "source_row", 2):
        quality_monitor.stream_order_quality(
            warehouse, land("orders", batch)
        ).awaitTermination()
    expected = quality_monitor.compute_daily_quality(
        read_exports(spark, odd_dir)["orders"]
    )
    actual = warehouse.table(quality_monitor.DAILY_QUALITY).read()
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_payments_match_within_thirty_days_and_expired_state_is_evicted(
    warehouse, land
):
    # This 30-day window spans a daylight saving transition in the session time zone.
    start = datetime(2017, 10, 1)
    window = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    offsets = (-window - epsilon, -window, timedelta(0), window, window + epsilon)
    payments = make_source_records(
        "payments", [{"landed_at": start + offset} for offset in offsets]
    )
    orders = make_source_records("orders", [{"landed_at": start}, {"landed_at": start}])
    unmatched_orders = make_source_records(
        "orders", [{"order_id": "x", "landed_at": start + 9 * window}], 9
    )
    unmatched_payments = make_source_records(
        "payments", [{"order_id": "y", "landed_at": start + 9 * window}], 9
    )
    batches = [
        (orders[:1], payments[:3]),
        (orders[1:], payments[3:]),
        (unmatched_orders, unmatched_payments),
    ]
    for order_batch, payment_batch in batches:
        query = payment_match.stream_payment_matches(
            warehouse,
            land("orders", order_batch),
            land("payments", payment_batch),
            splits=2,
        )
        assert monitor_query(warehouse, query) == 0
    matches = rows_of(
        payment_match.read_payment_matches(warehouse), "order_row", "payment_row"
    )
    assert_same_rows(matches, itertools.product((1, 2), (2, 3, 4)))
    # Only the last two rows remain in the state store, each once per split.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2 * 2

    late_data_query = payment_match.stream_payment_matches(
        warehouse, land("orders", []), land("payments", payments[:1]), splits=2
    )
    assert monitor_query(warehouse, late_data_query) == 2
    assert rows_of(warehouse.table(PROCESS_LOG).read(), "records_rejected") == [(2,)]
