"""Loading a source shuffles its rows only once, even when broadcast joins are not possible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_single_shuffle_bytes,
    rows_of,
    source,
)
from vendamart.plans.backfill import _merge_sources
from vendamart.plans.reconciled_load import load_delivery, replace_layer
from vendamart.plans.strict_load import load_with_retry
from vendamart.reconcile.layer import reconcile
from vendamart.runtime import materialize, settings
from vendamart.sources.parquet_exports import read_exports
from vendamart.storage.export import export_tables

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "20k"}


def generate_source_df(spark, name: str, start: int, stop: int):
    """Generate one valid source row per number in the range, with hashed IDs."""
    template_df = source(spark, name, {})
    entities = ("order", "customer", "review", "product", "seller")
    id_columns = {
        f"{entity}_id": F.expr(f"md5(id || '{entity}')") for entity in entities
    }
    numbered_df = (
        spark.range(start, stop).join(template_df).withColumn("source_row", F.col("id"))
    )
    return materialize(numbered_df.withColumns(id_columns).select(*template_df.columns))


@pytest.mark.parametrize("name", ["order_items", "payments"])
def test_table_overwrite_shuffles_once(spark, warehouse, name):
    raw_df = generate_source_df(spark, name, 0, 20_000)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: replace_layer(warehouse, {name: raw_df})
        )
    assert shuffle_bytes < 1.3 * measure_single_shuffle_bytes(raw_df)
    assert warehouse.reconciled()[name].count() == 20_000


def test_large_batch_is_deduplicated_against_history_without_extra_shuffle(
    spark, warehouse
):
    load_delivery(
        warehouse, {"order_items": generate_source_df(spark, "order_items", 0, 20_000)}
    )
    raw_df = generate_source_df(spark, "order_items", 19_990, 40_000)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: load_delivery(warehouse, {"order_items": raw_df})
        )
    assert shuffle_bytes < 1.6 * measure_single_shuffle_bytes(raw_df)
    stored_rows = rows_of(warehouse.reconciled()["order_items"], "source_row")
    assert sorted(stored_rows) == list(zip(range(40_000)))


def test_hot_key_is_deduplicated_before_shuffle(spark, warehouse):
    raw_df = materialize(
        generate_source_df(spark, "order_items", 0, 200_000).withColumn(
            "order_id", F.lit("o1")
        )
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: replace_layer(warehouse, {"order_items": raw_df})
    )
    assert shuffle_bytes < 50_000
    assert rows_of(warehouse.reconciled()["order_items"], "source_row") == [(0,)]


def test_stored_payment_totals_match_derived_totals(spark, warehouse, odd_dir):
    sources = {"payments": read_exports(spark, odd_dir)["payments"]}
    replace_layer(warehouse, sources)
    derived_df = reconcile(sources)["payments"]
    stored_df = warehouse.reconciled()["payments"]
    assert_same_rows(rows_of(stored_df, *derived_df.columns), rows_of(derived_df))


def test_late_rows_are_shuffled_only_for_reconciliation_and_write(spark, warehouse):
    replace_layer(
        warehouse, {"order_items": generate_source_df(spark, "order_items", 0, 20_000)}
    )
    late_df = generate_source_df(spark, "order_items", 19_990, 40_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: _merge_sources(warehouse, {"order_items": late_df})
        )
    assert shuffle_bytes < 2.8 * measure_single_shuffle_bytes(late_df)
    assert warehouse.reconciled()["order_items"].count() == 40_000


def test_export_shuffles_only_unprocessed_rows(spark, warehouse, tmp_path):
    raw_df = generate_source_df(spark, "order_items", 0, 20_000)
    items_table = warehouse.reconciled_table("order_items")
    replace_layer(warehouse, {"order_items": raw_df})
    items_table.mark_where(F.col("source_row") >= 100)
    export_dir = str(tmp_path / "export")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: export_tables(warehouse, export_dir, ["order_items"])
        )
    assert shuffle_bytes < measure_single_shuffle_bytes(raw_df) / 5
    exported_df = spark.read.parquet(f"{export_dir}/rdl/order_items")
    assert sorted(rows_of(exported_df)) == sorted(rows_of(items_table.read()))


def test_retried_load_shuffles_full_rows_once(spark, warehouse):
    raw_df = generate_source_df(spark, "order_items", 0, 20_000)
    raw_df = raw_df.union(
        raw_df.filter("source_row = 0").withColumn("source_row", F.lit(20_000))
    )
    sources = {"order_items": raw_df}
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_with_retry(warehouse, sources, sources)
    )
    # Allow for the key check that runs in each of the two attempts.
    assert shuffle_bytes < 1.3 * measure_single_shuffle_bytes(
        raw_df
    ) + 2 * measure_single_shuffle_bytes(raw_df.select("order_id"))
    assert warehouse.reconciled()["order_items"].count() == 20_000
