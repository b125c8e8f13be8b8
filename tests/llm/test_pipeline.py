from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import make_documents_df, generate_words, text
from vendamart.runtime import materialize

CLEAN_DOCS = [(n, text(n, 100), "a" if n < 60 else None) for n in range(90)]
# Synthetic rows that each filtering stage should remove.
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": [
        (-1, None, None),
        (-2, "", "a"),
        (-3, " | ".join(generate_words("junk", 300)), "a"),
    ],
    "exact_dedup": [
        (-4, text(1, 100).replace("w", "W", 1), "a"),
        CLEAN_DOCS[2],
        (None, *CLEAN_DOCS[3][1:]),
    ],
    "near_dedup": [(200, text(4, 99), "a")],
}


def write_corpus(spark, data_dir, rows) -> str:
    docs = make_documents_df(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id BETWEEN 10 AND 80) AS quality")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def ids(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rows = CLEAN_DOCS + [
        row for stage_rows in REJECTED_DOCS_BY_STAGE.values() for row in stage_rows
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    stages = dict(corpus_pipeline.STAGES)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, rejected_rows in REJECTED_DOCS_BY_STAGE.items():
        ids_before = ids(docs)
        docs = materialize(stages[name](spark, docs, data_dir))
        assert ids_before == ids(docs) + Counter(row[0] for row in rejected_rows)

    mixed = materialize(stages["source_mixing"](spark, docs, data_dir))
    support.assert_extra_columns_intact(mixed, input_df)
    assert dict(mixed.groupBy("source").count().collect()) == {"a": 30, None: 60}
    assert ids(
        stages["bpe_encoding"](spark, mixed, data_dir).filter("n_tokens > 100")
    ) == ids(mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result.count() == 0


def test_pipeline_tokenizes_only_clean_documents(spark, tmp_path):
    rows = CLEAN_DOCS + [
        row for stage_rows in REJECTED_DOCS_BY_STAGE.values() for row in stage_rows
    ]
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    copy_counts = ids(result.filter("n_tokens > 100"))
    assert copy_counts.total() == result.count() == 90
    assert all(copy_counts[doc_id] == 2 for doc_id in range(60, 90))
    assert copy_counts.keys() <= set(range(90))


@pytest.mark.parametrize(
    ("stage", "left"),
    [
        ("quality_rules", [103, 104, 104, 105]),
        ("exact_dedup", [102, 103, 105]),
        ("near_dedup", [101, 102, 103, 104, 104]),
        ("source_mixing", [103, 104, 104, 105]),
        ("bpe_encoding", [101, 102, 103, 104, 104, 105]),
    ],
)
def test_each_stage_handles_null_long_tied_and_duplicate_rows(
    spark, tmp_path, stage, left
):
    edge_case_rows = [(101, None), (102, ""), (103, text("long", 100_000))]
    edge_case_rows += [(doc_id, text("same", 100)) for doc_id in (104, 104, 105)]
    data_dir = write_corpus(
        spark, tmp_path, [row[:2] for row in CLEAN_DOCS] + edge_case_rows
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert ids(result.filter("doc_id > 100")) == Counter(left)
