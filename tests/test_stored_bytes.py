"""Tests for the on-disk size of id columns."""

from __future__ import annotations

from vendamart.runtime import write_with_metrics


def test_hex_ids_compress_to_under_two_thirds_of_raw_size(spark, tmp_path):
    ids = spark.range(50_000).selectExpr("md5(string(id)) AS order_id")
    write_with_metrics(ids, str(tmp_path / "ids"))
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 50_000 * 32 * 2 / 3
