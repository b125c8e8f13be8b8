"""Verify that only texts with a near-duplicate candidate are shuffled for comparison."""

from __future__ import annotations

from tests.support import measure_shuffle_bytes, measure_single_shuffle_bytes, rows_of
from vendamart.llm.near_dedup import find_near_duplicates
from vendamart.runtime import materialize


def test_texts_without_a_candidate_are_not_shuffled(spark):
    # Synthetic texts of pseudorandom words; the last five duplicate the first five.
    words_expr = "transform(sequence(1, 600), n -> md5(id % 500 || ':' || n))"
    docs = materialize(
        spark.range(505).selectExpr("id doc_id", f"array_join({words_expr}, ' ') text")
    )
    duplicates = []

    def collect_duplicates() -> None:
        duplicates.extend(
            rows_of(
                find_near_duplicates(docs).filter("NOT kept"), "doc_id", "component_id"
            )
        )

    assert (
        measure_shuffle_bytes(spark, collect_duplicates)
        < measure_single_shuffle_bytes(docs) / 4
    )
    assert sorted(duplicates) == [(500 + doc_id, doc_id) for doc_id in range(5)]
