from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples
from vendamart.llm.corpus import sha256
from vendamart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = "Ab " * 400_000
# doc_id, text, keep_id, group_size
CASES = [
    (1, "Hello World", 3, 3),
    (3, "hello WORLD", 3, 3),
    (None, "HELLO world", 3, 3),
    (2, "hello  world", 2, 1),
    (4, "École A", 6, 2),
    (5, "école a", 5, 1),
    (6, "ÉCOLE a", 6, 2),
    (7, None, 8, 2),
    (8, "", 8, 2),
    (9, "twice", 9, 2),
    (9, "twice", 9, 2),
    (None, "alone", None, 1),
    (10, LONG_TEXT, 11, 2),
    (11, LONG_TEXT.lower(), 11, 2),
    (12, LONG_TEXT[:-1] + "!", 12, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, [case[:2] for case in CASES])


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_groups_by_content_despite_hash_collisions(docs, digest):
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in CASES
    ]
    assert to_sorted_tuples(
        find_exact_duplicates(docs, digest=digest).drop("digest")
    ) == to_sorted_tuples(expected)


def test_digest_uses_normalized_text(docs):
    result = find_exact_duplicates(docs)
    support.assert_no_python_udfs(result)
    expected = [
        (doc_id, support.sha256(support.lower_ascii(text)))
        for doc_id, text, *_ in CASES
    ]
    assert to_sorted_tuples(result.select("doc_id", "digest")) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_keeps_one_unmodified_row_per_text(docs, digest):
    deduped_df = drop_exact_duplicates(docs, digest=digest)
    expected = {
        (doc_id, text) for doc_id, text, keep_id, _ in CASES if doc_id == keep_id
    }
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )
    support.assert_extra_columns_intact(deduped_df, docs)


def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(30_000, numPartitions=12).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    groups = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert to_sorted_tuples(groups) == [(29_997, 10_000, 10_000)]


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_random_texts_match_reference_grouping(spark):
    rng, groups = random.Random(1), defaultdict(list)
    rows = [(n, "".join(rng.choices("aAéÉ ", k=n % 5)) or None) for n in range(3000)]
    for doc_id, value in rows:
        groups[support.lower_ascii(value)].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), support.sha256(value))
        for value, ids in groups.items()
        for doc_id in ids
    ]
    assert to_sorted_tuples(
        find_exact_duplicates(make_documents_df(spark, rows))
    ) == to_sorted_tuples(expected)
