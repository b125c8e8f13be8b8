from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples, generate_words, text
from vendamart.llm.quality import (
    NUM_BUCKETS,
    assess_quality,
    drop_low_quality,
    fit_ngram_ratios,
)

CLEAN_DOCS = [(doc_id, text(doc_id, 200)) for doc_id in range(120)]
# Synthetic low-quality documents: ordinary words separated by markup and symbols.
JUNK_DOCS = [
    (1000 + i, separator.join(generate_words(i + 0.5, 150)))
    for i, separator in enumerate([" | ", "!! ", "$$$ ", " <td> "] * 3)
]


def compute_expected_stats(doc_text: str | None) -> tuple:
    words = support.split_words(doc_text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (doc_text or "").split("\n") if support.split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in doc_text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_brute_force(spark):
    unique_words = [f"u{n}" for n in range(50)]
    texts = [
        None,
        "",
        " \n\t\n \n",
        "one",
        "a a a",
        "a a a a",
        "a b\nc\x0ba\x0cb\rc",
        "x\n\nx\n x\nx\r\nx\n",
        "🙂\xa0é <b>#1 & 100%</b> $*|",
        "ab c d a bc d",
        " ".join(unique_words[:49]),
        " ".join(unique_words + generate_words(1, 25) * 2),
        " ".join(unique_words[1:] + [f"v{n}" for n in range(25)] * 2),
        " ".join(generate_words("long", 150_000, vocabulary=300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    result_df = assess_quality(
        make_documents_df(spark, rows), spark.sql("SELECT 0 AS bucket, 0 AS log_ratio")
    )
    support.assert_no_python_udfs(result_df)
    expected = [
        (
            i,
            *compute_expected_stats(doc_text),
            not compute_expected_stats(doc_text)[-1],
            0.0,
        )
        for i, doc_text in rows
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


@pytest.fixture(scope="module")
def fitted(spark):
    docs_df = make_documents_df(
        spark, [*CLEAN_DOCS, *JUNK_DOCS, (2000, None), (2001, "too short")]
    )
    trusted_df = make_documents_df(
        spark, [(n, "") for n in (*range(50), 0, 0, None, 77_777)]
    )
    return docs_df, fit_ngram_ratios(docs_df, trusted_df)


def test_drops_junk_and_keeps_clean_docs_outside_trusted_set(fitted):
    docs_df, model_df = fitted
    assessments = assess_quality(docs_df, model_df).collect()
    assert sorted(row.doc_id for row in assessments if row.kept) == [
        doc_id for doc_id, _ in CLEAN_DOCS
    ]
    assert all(row.score < -0.5 for row in assessments if row.doc_id in dict(JUNK_DOCS))
    filtered_df = drop_low_quality(docs_df, model_df)
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        CLEAN_DOCS
    )
    support.assert_extra_columns_intact(filtered_df, docs_df)


def test_score_is_mean_log_ratio_of_smoothed_multinomials(fitted):
    docs_df, model_df = fitted
    hashed_df = (
        docs_df.dropna(subset="text")
        .selectExpr("doc_id", "split(text, ' ') AS w")
        .selectExpr(
            "doc_id",
            """flatten(transform(w, (word, at) ->
            array(hash(0, word), hash(1, word, get(w, at + 1)), hash(2, right(word, 2)))))""",
        )
    )
    buckets_by_doc = {
        doc_id: [value % NUM_BUCKETS for value in hashes]
        for doc_id, hashes in hashed_df.collect()
    }
    corpus_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    trusted_counts = Counter(
        bucket for doc_id in range(50) for bucket in buckets_by_doc[doc_id]
    )
    smoothing_weight = 5 * NUM_BUCKETS / (trusted_counts.total() + 5 * NUM_BUCKETS)

    def log_likelihood(counts: Counter, buckets: list[int]) -> float:
        scale = (1 - smoothing_weight) / counts.total()
        return sum(
            math.log(counts[b] * scale + smoothing_weight / NUM_BUCKETS)
            for b in buckets
        )

    scores = dict(assess_quality(docs_df, model_df).select("doc_id", "score").collect())
    for doc_id, buckets in buckets_by_doc.items():
        expected = (
            log_likelihood(trusted_counts, buckets)
            - log_likelihood(corpus_counts, buckets)
        ) / len(buckets)
        assert scores[doc_id] == pytest.approx(expected, abs=1e-5)


def test_log_ratios_are_zero_without_trusted_docs(spark):
    model_df = fit_ngram_ratios(
        make_documents_df(spark, JUNK_DOCS), make_documents_df(spark, [])
    )
    assert {row.log_ratio for row in model_df.collect()} == {0}


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert assess_quality(docs_df, fit_ngram_ratios(docs_df, docs_df)).count() == 0
