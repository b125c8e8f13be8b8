"""Table writes are atomic and rewrite only the affected data."""

from __future__ import annotations

import operator
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows_of
from vendamart.model.spec import Field, TableSpec
from vendamart.runtime import new_scratch_path
from vendamart.storage.catalog import read_catalog
from vendamart.storage.merge import MergeResult, merge_rows
from vendamart.storage.table import Table
from vendamart.storage.warehouse import Warehouse

STOCK_SPEC = TableSpec(
    "dw",
    "stock",
    "Goods on shelves",
    (
        Field("sku", "string", "The article"),
        Field("source_row", "bigint"),
        Field("unit", "string", default="'piece'"),
        Field("shelf", "int"),
    ),
    key=("sku",),
    partition="shelf",
)


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table(STOCK_SPEC)


def make_stock_df(spark, *rows):
    return make_df(
        spark, "sku string, shelf int, source_row int, undeclared string", *rows
    )


def content(table: Table) -> dict:
    pairs = rows_of(table.read(), "sku", "shelf")
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_append_conforms_rows_to_declared_schema(spark, table):
    assert (table.read().columns, content(table)) == (STOCK_SPEC.columns, {})
    assert table.append(make_stock_df(spark, ("a", 1, 7, "dropped"))) == {"rows": 1}
    assert rows_of(table.read()) == [("a", 7, "piece", 1)]
    assert table.read().schema["sku"].metadata["comment"] == "The article"


def test_catalog_reads_empty_table_metadata_from_storage(spark, warehouse, table):
    table.recreate()
    catalog = read_catalog(Warehouse(spark, warehouse.root))
    assert set(rows_of(catalog, "layer", "table_name", "table_comment")) == {
        ("dw", "stock", "Goods on shelves")
    }
    assert [row[3:] for row in rows_of(catalog)] == [
        (1, "sku", "string", True, "NULL", "The article"),
        (2, "source_row", "bigint", False, "NULL", ""),
        (3, "unit", "string", False, "'piece'", ""),
        (4, "shelf", "int", False, "NULL", ""),
    ]
    table.append(make_stock_df(spark, ("a", 1)))
    assert rows_of(read_catalog(warehouse)) == rows_of(catalog)


def test_replace_from_same_table_keeps_old_snapshots_readable(spark, table):
    table.append(make_stock_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("shelf", F.lit(2)))
    assert content(table) == {"a": 2}
    assert rows_of(snapshot_df, "shelf") == [(1,)]
    table.recreate()
    assert content(table) == {}


def test_uncommitted_write_leaves_table_unchanged(spark, table, monkeypatch):
    table.append(make_stock_df(spark, ("a", 1)))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Table, "_publish", lambda *_: 1 / 0)
        table.replace(make_stock_df(spark, ("lost", 1)))
    assert content(table) == {"a": 1}
    table.append(make_stock_df(spark, ("b", 1)))
    assert content(table) == {"a": 1, "b": 1}
    table.append(make_stock_df(spark))
    (orphaned_folder,) = table.retired_folders()
    assert rows_of(spark.read.parquet(orphaned_folder), "sku") == [("lost",)]


def test_replacing_partitions_can_empty_one_and_add_to_another(spark, table):
    table.append(make_stock_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.replace_partitions(make_stock_df(spark, ("a", 3), ("d", 2)), [1, 2])
    assert content(table) == {"a": 3, "c": 3, "d": 2}
    table.append(make_stock_df(spark, ("e", 1)))
    table.replace_partitions(make_stock_df(spark), [2])
    assert content(table) == {"a": 3, "c": 3, "e": 1}

    assert rows_of(table.read_partition("2")) == []
    assert rows_of(table.read_partition("1"), "sku", "shelf") == [("e", 1)]
    assert len(table.read_partition("3").inputFiles()) == 2

    table.compact()
    assert content(table) == {"a": 3, "c": 3, "e": 1}
    assert len(table.retired_folders()) == 4
    assert all(Path(folder).exists() for folder in table.retired_folders())


def test_insert_if_absent_uses_null_safe_key_comparison(spark, table):
    assert (
        table.insert_if_absent(make_stock_df(spark, ("a", 1), (None, 1)))["rows"] == 2
    )
    assert (
        table.insert_if_absent(make_stock_df(spark, ("a", 2), (None, 2), ("b", 2)))[
            "rows"
        ]
        == 1
    )
    assert content(table) == {"a": 1, None: 1, "b": 2}


def test_merge_moves_updated_rows_and_rewrites_only_affected_partitions(spark, table):
    def merge(*rows) -> MergeResult:
        return merge_rows(
            table, make_stock_df(spark, *rows), STOCK_SPEC.key, operator.gt
        )

    assert merge(("a", 1, 10), ("b", 2, 10)) == MergeResult(inserted=2, updated=0)
    assert merge(("a", 3, 11), ("b", 3, 9), ("c", 3, 1)) == MergeResult(
        inserted=1, updated=1
    )
    assert merge(("a", 4, 11)) == MergeResult(inserted=0, updated=0)
    assert content(table) == {"a": 3, "b": 2, "c": 3}
    assert len(list(Path(table.path).glob("*/shelf=2"))) == 1


def test_warehouse_root_accepts_uri_with_spaces(spark, tmp_path):
    table = Warehouse(spark, f"file:{tmp_path}/my shop/").table(STOCK_SPEC)
    table.append(make_stock_df(spark, ("a", 1)))
    assert content(table) == {"a": 1}
    assert table.read_partition("1").count() == 1


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "step")
