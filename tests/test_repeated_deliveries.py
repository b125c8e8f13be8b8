"""Tests for batches that contain too many already-loaded keys to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_single_shuffle_bytes,
    rows_of,
)
from tests.test_load_shuffles import LOW_BROADCAST_THRESHOLD_CONF, generate_source_df
from vendamart.model.reconciled import RECONCILED
from vendamart.operators import sieve
from vendamart.plans.reconciled_load import load_delivery
from vendamart.runtime import settings
from vendamart.sources.parquet_exports import find_exports
from vendamart.storage import clustering, table
from vendamart.storage.warehouse import Warehouse


def test_only_duplicate_rows_are_reshuffled(spark, warehouse):
    load_delivery(
        warehouse, {"order_items": generate_source_df(spark, "order_items", 0, 100_000)}
    )
    raw_df = generate_source_df(spark, "order_items", 91_000, 200_000)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: load_delivery(warehouse, {"order_items": raw_df})
        )
    assert shuffle_bytes / measure_single_shuffle_bytes(raw_df) < 1.8
    stored_df = warehouse.reconciled()["order_items"]
    assert rows_of(stored_df.agg(F.count("*"), F.count_distinct("order_id"))) == [
        (200_000, 200_000)
    ]


def test_large_batch_skips_same_rows_as_small_batch(spark, odd_dir, monkeypatch):
    sources = find_exports(spark, odd_dir)
    initial_sources = {
        name: df.filter("source_row % 3 = 0") for name, df in sources.items()
    }

    def load_and_collect() -> dict[str, list[tuple]]:
        warehouse = Warehouse.scratch(spark)
        load_delivery(warehouse, initial_sources)
        load_delivery(warehouse, sources)
        layer = warehouse.reconciled()
        return {name: rows_of(layer[name].drop("rdl_load_timestamp")) for name in layer}

    key_lookup_rows = load_and_collect()
    monkeypatch.setattr(clustering, "MOST_KEYS", 1)
    monkeypatch.setattr(table, "MOST_BROADCAST_KEYS", 0)
    # Undersize the Bloom filter so that it produces false positives.
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)
    bloom_filter_rows = load_and_collect()
    for name in RECONCILED:
        assert_same_rows(bloom_filter_rows[name], key_lookup_rows[name])
