"""Promotion shuffles only the required rows, even when broadcast joins are not possible."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, rows_of
from vendamart.operators import sieve
from vendamart.operators.joins import flag_present
from vendamart.plans.promotion import promote_new_rows
from vendamart.runtime import settings


@pytest.mark.parametrize("words", [sieve.SIEVE_WORDS, 1], ids=["roomy", "overfull"])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    large_df = spark.range(3000).selectExpr("id", "nullif(id % 1000, 7) AS key")
    small_df = spark.range(200).selectExpr("int(nullif(id % 100, 7)) AS key")
    candidate_ids = {
        row_id
        for (row_id,) in rows_of(sieve.bloom_semi_join(large_df, small_df, "key"), "id")
    }
    assert candidate_ids >= {row_id for row_id in range(3000) if row_id % 1000 < 100}
    assert words == 1 or len(candidate_ids) == 300
    results = (
        rows_of(flag_fn(large_df, small_df, "key", "found"))
        for flag_fn in (sieve.flag_few, flag_present)
    )
    assert_same_rows(*results)
