"""The cost of loading a small batch scales with the batch size, not with the stored history."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    rows_of,
    make_source_dfs,
    source,
    unreadable,
    collect_column,
)
from vendamart.model.reconciled import STATUS
from vendamart.model.spec import Field, TableSpec
from vendamart.model.star import DIMENSIONS
from vendamart.plans.nightly_load import run_nightly_load
from vendamart.plans.promotion import PromotionResult, promote_new_rows
from vendamart.plans.reconciled_load import load_delivery, reject_reused_source_rows
from vendamart.plans.validated_load import run_validated_load
from vendamart.runtime import map_concurrently, settings
from vendamart.storage import clustering
from vendamart.storage.status import PARKED, mark_processed
from vendamart.storage.warehouse import Warehouse
from vendamart.streaming import loads, totals

TAGS_SPEC = TableSpec(
    "dw", "tags", "Labels", (Field("tag", "string"),), ("tag",), clustered_by="tag"
)
SHORT, LONG = 40_000, 400_000


def measure_bytes_read(spark, job: Callable[[], object]) -> int:
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    # Disable vectored reads because they bypass the bytesRead counter.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        job()
    return statistics.getLong("bytesRead") - bytes_before


def sales(spark, start: int, stop: int) -> dict:
    """Generate one complete sale per number in the range, with hashed IDs and a unique customer."""
    id_columns = {
        f"{entity}_id": F.expr(f"md5(id || '{entity}')")
        for entity in ("order", "customer", "review")
    }
    sources = {}
    for name in ("orders", "order_items", "payments", "reviews", "customers"):
        template_df = source(spark, name, {})
        numbered_df = (
            spark.range(start, stop)
            .join(template_df)
            .withColumn("source_row", F.col("id"))
        )
        sources[name] = numbered_df.withColumns(id_columns).select(*template_df.columns)
    return sources


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory) -> dict[int, Warehouse]:
    def build_warehouse(num_sales: int) -> Warehouse:
        warehouse = Warehouse(spark, str(base_dir / str(num_sales)))
        run_nightly_load(
            warehouse, make_source_dfs(spark) | sales(spark, -num_sales, 0)
        )
        return warehouse

    base_dir = tmp_path_factory.mktemp("histories")
    return map_concurrently(spark, build_warehouse, (SHORT, LONG))


def test_small_batch_of_random_ids_reads_fraction_of_stored_keys(spark, histories):
    customers = histories[LONG].table(DIMENSIONS["dim_customer"])
    batch_df = sales(spark, -5, 5)["customers"]
    new_rows = []
    lookup_bytes = measure_bytes_read(
        spark,
        lambda: new_rows.extend(
            collect_column(customers.unseen(batch_df), "source_row")
        ),
    )
    assert new_rows == [0, 1, 2, 3, 4]
    full_scan_bytes = measure_bytes_read(
        spark, customers.read().agg(F.max(F.hash("customer_id"))).collect
    )
    assert lookup_bytes < full_scan_bytes / 10


@pytest.mark.parametrize(
    ("job", "number"),
    [
        (run_nightly_load, 10),
        (lambda warehouse, batch: loads.store_sales(warehouse, batch["orders"]), 20),
        (
            lambda warehouse, batch: totals.add_category_sales(
                warehouse, batch["order_items"], "one"
            ),
            30,
        ),
    ],
    ids=["nightly load", "stream of sales", "stream of items"],
)
def test_10x_history_does_not_double_bytes_read_per_batch(
    spark, histories, job, number
):
    new_sales = sales(spark, number, number + 2)
    duplicate_sales = sales(spark, -1, 0)
    batch = {name: df.union(duplicate_sales[name]) for name, df in new_sales.items()}
    map_concurrently(spark, totals._sync_order_scores, histories.values())
    short_bytes, long_bytes = (
        measure_bytes_read(spark, lambda: job(warehouse, batch))
        for warehouse in histories.values()
    )
    assert long_bytes < 2 * short_bytes


@pytest.mark.parametrize(
    "most_keys", [clustering.MOST_KEYS, 3], ids=["looked up", "scanned"]
)
def test_insert_if_absent_matches_edge_case_keys_exactly(
    spark, warehouse, monkeypatch, most_keys
):
    monkeypatch.setattr(clustering, "MOST_KEYS", most_keys)
    edge_cases = [
        None,
        "",
        " ",
        "it's",
        "\\",
        "${spark.app.name}",
        "é🙂",
        "\0",
        "x" * 5000,
    ]
    stored = edge_cases + list(map(str, range(3000)))
    incoming = edge_cases + list(map(str, range(2700, 3300)))
    table = warehouse.table(TAGS_SPEC)
    for tags, expected_inserts in (
        (stored, len(stored)),
        ([*incoming, "x" * 4999], 301),
    ):
        assert (
            table.insert_if_absent(make_df(spark, "tag string", *zip(tags)))["rows"]
            == expected_inserts
        )


def test_table_sees_all_versions_written_by_another_instance(spark, warehouse):
    reader = warehouse.table(TAGS_SPEC)
    writer = Warehouse(spark, warehouse.root).table(TAGS_SPEC)
    total_writes = 0
    for burst in range(10):
        for _ in range(burst):
            writer.recreate(burst=burst)
        total_writes += burst
        assert (reader.last_write(), reader.last_metrics().get("burst", 0)) == (
            total_writes,
            burst,
        )


def test_compaction_merges_small_appends_and_skips_large_write(spark, warehouse):
    table = warehouse.table(TAGS_SPEC)
    table.append(spark.range(1000).selectExpr("string(-1 - id) AS tag"))
    (large_write,) = table.version().writes
    for i in range(20):
        previous_write = table.last_write()
        table.append(make_df(spark, "tag string", (str(i),)), note=i)
        # Expect the large write, one compacted write and up to eight uncompacted writes.
        assert len(table.version().writes) <= 10
        assert rows_of(table.appended_since(previous_write)) == [(str(i),)]
    assert table.version().writes[0] == large_write
    assert table.read().distinct().count() == table.read().count() == 1020
    assert table.appended_since(3) is None


def test_concurrent_appends_are_all_committed(spark, warehouse):
    table = warehouse.table(TAGS_SPEC)
    map_concurrently(
        spark,
        lambda n: table.append(make_df(spark, "tag string", (str(n),))),
        range(24),
    )
    assert sorted(int(tag) for (tag,) in rows_of(table.read())) == list(range(24))


def test_compaction_preserves_row_statuses(spark, warehouse):
    sellers = warehouse.reconciled_table("sellers")
    for i in range(18):
        sellers.append(source(spark, "sellers", {"seller_id": str(i)}, first_row=i))
        if i == 7:
            mark_processed(sellers, F.col("source_row") != 3)
    assert len(sellers.version().writes) < 8
    unprocessed_df = sellers.read().filter(F.col(STATUS) == "new")
    assert collect_column(unprocessed_df, "source_row") == [3, *range(8, 18)]


def test_source_row_reuse_check_skips_non_overlapping_files(spark, warehouse):
    def make_customers_df(first_row: int):
        overrides = ({"customer_id": f"c{first_row}{suffix}"} for suffix in "ab")
        return source(spark, "customers", *overrides, first_row=first_row)

    table = warehouse.reconciled_table("customers")
    load_delivery(warehouse, {"customers": make_customers_df(1)})
    first_write_files = list(Path(table.path).rglob("*.parquet"))
    load_delivery(warehouse, {"customers": make_customers_df(10)})
    with unreadable(Path(table.path).rglob("*.parquet")):
        reject_reused_source_rows(table, make_customers_df(5))
    with unreadable(first_write_files), pytest.raises(
        ValueError, match="c11a has the source_row"
    ):
        reject_reused_source_rows(table, make_customers_df(11))


def test_promotion_counts_unloadable_rows_without_reading_them(spark, warehouse):
    null_id_order = {
        "order_id": None,
        "order_purchase_timestamp": "2018-01-01 00:00:00",
    }
    orders = [{}, {"order_id": "off", "order_status": "canceled"}, null_id_order]
    customers = [{}, {"customer_id": "lost", "customer_state": "ZZ"}]
    initial_sources = make_source_dfs(
        spark, orders=orders, customers=customers, payments=[]
    )
    run_validated_load(warehouse, initial_sources).raise_on_failure()
    load_delivery(warehouse, {"payments": source(spark, "payments", {})})
    with unreadable(Path(warehouse.root).rglob(f"{STATUS}={PARKED}/*.parquet")):
        results = promote_new_rows(warehouse)
    assert results["orders"] == PromotionResult(marked=1, still_new=2, rows_added=1)
    assert results["customers"] == PromotionResult(marked=0, still_new=1, rows_added=0)
    assert warehouse.star()["dim_time"].count() == 2
    table = warehouse.reconciled_table("orders")
    assert collect_column(table.read(), STATUS) == ["processed", "new", "new"]
    assert mark_processed(table) == {"matched": 2, "marked": 2, "still_new": 0}
