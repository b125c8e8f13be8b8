"""Validate the report queries on the sample corpus against SQL, the tokenizers library and labels."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.support import to_sorted_tuples, sha256
from tests.support import assert_same_rows, rows_of, run_sql
from vendamart.definitions import build_definition_sql
from vendamart.llm import queries


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_copies, queries.repeated_passages]
)
def test_report_matches_sql_definition(spark, sample_dir, query):
    columns, expected = run_sql(sample_dir, build_definition_sql(query.__name__))
    result_df = query(spark, sample_dir)
    assert result_df.columns == columns
    assert_same_rows(rows_of(result_df), expected)


def test_quality_report_matches_sql_statistics_and_labels(spark, sample_dir):
    columns, expected = run_sql(sample_dir, build_definition_sql("text_statistics"))
    result = queries.document_quality(spark, sample_dir).collect()
    assert_same_rows([row[: len(columns)] for row in result], expected)
    labels = dict(run_sql(sample_dir, "SELECT doc_id, quality = 1 FROM labels")[1])
    eval_rows = [row for row in result if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(run_sql(larger_sample_dir, "SELECT doc_id, toxic FROM labels")[1])
    held_out = (
        queries.document_toxicity(spark, larger_sample_dir).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )


def test_token_round_trip_matches_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = []
    for doc_id, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents")[1]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert to_sorted_tuples(
        queries.token_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(expected)
