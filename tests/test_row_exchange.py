"""Merging a late row with an existing key rewrites only the affected file, not the whole table."""

from __future__ import annotations

import operator
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows_of, make_source_dfs, source, unreadable
from vendamart.model.reconciled import STATUS
from vendamart.model.spec import Field, TableSpec
from vendamart.plans import backfill as backfill_module
from vendamart.plans.backfill import backfill
from vendamart.plans.promotion import promote_orders
from vendamart.plans.validated_load import run_validated_load
from vendamart.runtime import settings
from vendamart.star.views import StoredStar
from vendamart.storage.merge import MergeResult, merge_rows
from vendamart.storage.table import Table

FIELDS = (Field("tag", "string"), Field("source_row", "bigint"))
TAGS_SPEC = TableSpec("dw", "tags", "Labels", FIELDS, key=("tag",), clustered_by="tag")
EXISTING_ROWS = {None if number == 0 else str(number): number for number in range(4000)}


@pytest.fixture
def table(spark, warehouse) -> Table:
    """Return a table containing `EXISTING_ROWS` in a single write of eight files."""
    table = warehouse.table(TAGS_SPEC)
    df = spark.range(len(EXISTING_ROWS)).selectExpr(
        "string(nullif(id, 0)) AS tag", "id AS source_row"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(df)
    assert len(table.read().inputFiles()) == 8
    return table


def merge_late_rows(table: Table, late_rows: dict) -> MergeResult:
    (key,) = table.spec.key
    late_df = make_df(table.spark, f"{key} string, source_row int", *late_rows.items())
    return merge_rows(table, late_df, [key], operator.lt)


def assert_table_contents(table: Table, expected: dict) -> None:
    rows = rows_of(table.read())
    assert dict(rows) == expected
    assert (
        len(rows)
        == len(expected)
        == sum(write.rows for write in table.version().writes)
    )


def test_merge_rewrites_only_affected_file_and_reads_skip_retired_file(table):
    previous_write = table.last_write()
    snapshot_df = table.read()
    assert merge_late_rows(table, {"7": -1, "8": 9000, "new": 9001}) == MergeResult(
        inserted=1, updated=1
    )
    initial_write, rewrite, _ = table.version().writes
    (retired_file,) = initial_write.retired_files
    assert rewrite.rows < len(EXISTING_ROWS) / 4
    assert dict(rows_of(snapshot_df)) == EXISTING_ROWS
    with unreadable(Path(table.path).rglob(retired_file)):
        assert_table_contents(table, EXISTING_ROWS | {"7": -1, "new": 9001})
    assert dict(rows_of(table.written_after(previous_write))) == {"7": -1, "new": 9001}
    assert table.appended_since(previous_write) is None


def test_repeated_merges_update_rows_in_any_write_and_survive_compaction(table):
    assert merge_late_rows(table, {"7": -1}) == MergeResult(inserted=0, updated=1)
    _, *added_writes = table.version().writes
    # The first two keys each hit one of the added single-file writes; the rest hit the initial one.
    updates = {"7": -2, "70": -3, None: -4, "2000": -5}
    assert merge_late_rows(table, updates) == MergeResult(inserted=0, updated=4)
    assert_table_contents(table, EXISTING_ROWS | updates)
    retired_write_names = {
        folder.rpartition("=")[2] for folder in table.retired_folders()
    }
    assert retired_write_names == {write.name for write in added_writes}
    table.compact()
    assert_table_contents(table, EXISTING_ROWS | updates)


def test_failed_merge_leaves_table_unchanged(table, monkeypatch):
    monkeypatch.setattr(Table, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge_late_rows(table, {"7": -1})
    assert_table_contents(table, EXISTING_ROWS)


def test_merge_preserves_other_statuses_and_removes_replaced_rows_from_ledger(
    spark, warehouse
):
    def append_sellers(first_row: int, *kinds: str) -> None:
        overrides = (
            {"seller_id": kind + suffix} for kind in kinds for suffix in ("", "*")
        )
        df = source(spark, "sellers", *overrides, first_row=first_row)
        sellers.append(
            df.withColumn("rdl_is_valid", ~F.col("seller_id").startswith("parked"))
        )

    sellers = warehouse.reconciled_table("sellers")
    kinds = ("done", "waiting", "parked", "unseen")
    append_sellers(1, *kinds[:3])
    sellers.mark_where(F.col("seller_id").startswith("done"))
    append_sellers(7, "unseen")
    merge_late_rows(
        sellers, {f"{kind}*": -index for index, kind in enumerate(kinds, 1)}
    )

    still_new = [-4, -3, -2, -1, 3, 5, 7]
    statuses = rows_of(sellers.read(), "source_row", STATUS)
    assert sorted(statuses) == sorted(
        [(1, "processed"), *((row, "new") for row in still_new)]
    )
    assert sorted(rows_of(sellers.new_rows(), "source_row")) == list(zip(still_new))
    assert sellers.mark_waiting() == {"marked": 6, "still_new": 1}


def test_replaced_order_is_not_duplicated_when_promotion_interrupts_backfill(
    spark, warehouse, monkeypatch
):
    sources = make_source_dfs(
        spark, customers=[{}, {"customer_id": "c2"}, {"customer_id": "c3"}]
    )
    run_validated_load(warehouse, sources).raise_on_failure()
    customers = [
        {"customer_state": "RJ"},
        {"customer_id": "c2", "customer_state": "ZZ"},
    ]
    late_sources = {
        "orders": source(spark, "orders", {}, first_row=0),
        "customers": source(spark, "customers", *customers, first_row=-2),
    }
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(backfill_module, "_last_in_step", lambda *_: 1 / 0)
        backfill(warehouse, late_sources)
    assert promote_orders(warehouse) == (1, 0, 0)

    backfill(warehouse, {})
    star = StoredStar(warehouse.star())
    assert rows_of(star.sales("customer"), "order_id", "customer_state") == [
        ("o1", "RJ")
    ]
    customer_keys = rows_of(star.dimension("customer"), "customer_id", "customer_key")
    assert sorted(customer_keys) == [("c1", -2), ("c3", 3)]
    assert star.sales().count() == 1
