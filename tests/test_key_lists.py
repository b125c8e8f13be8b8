"""Tests for detecting whether a batch has few enough distinct keys for an IN-list pruning filter."""

from __future__ import annotations

from tests.support import measure_shuffle_bytes, rows_of
from vendamart.storage.clustering import build_pruning_filter


def test_detects_high_cardinality_batch_without_shuffle(spark):
    batch_df = spark.range(100_000).selectExpr("md5(string(id)) AS tag")
    assert (
        measure_shuffle_bytes(spark, lambda: build_pruning_filter(batch_df, "tag")) == 0
    )


def test_pruning_filter_includes_rare_key_after_many_duplicates(spark):
    batch_df = spark.range(100_000).selectExpr("if(id = 99999, 5L, 3L) AS id")
    assert sorted(
        rows_of(spark.range(10).filter(build_pruning_filter(batch_df, "id")))
    ) == [(3,), (5,)]
