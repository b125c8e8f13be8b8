from __future__ import annotations

import itertools
import random

import pytest

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples, generate_words, text
from vendamart.llm.substring_dedup import find_maximal_repeats, remove_repeated_passages
from vendamart.runtime import settings


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, support.split_words(doc_text)) for doc_id, doc_text in rows
    ]
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, words in sorted(
        (row for row in tokenized_docs if row[0] is not None), reverse=True
    ):
        first_doc_by_ngram |= {
            tuple(words[i : i + window]): doc_id for i in range(len(words) - window + 1)
        }
    result = []
    for doc_id, words in tokenized_docs:
        removal_mask = [False] * len(words)
        for i in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[i : i + window])] < doc_id
            ):
                removal_mask[i : i + window] = [True] * window
        boundaries = [
            i
            for i, (a, b) in enumerate(itertools.pairwise([0, *removal_mask, 0]))
            if a != b
        ]
        deduped_text = " ".join(
            word
            for word, is_removed in zip(words, removal_mask, strict=True)
            if not is_removed
        )
        result.append(
            (
                doc_id,
                len(words),
                sum(removal_mask),
                deduped_text,
                list(itertools.batched(boundaries, 2)),
            )
        )
    return result


def assert_equals_brute_force(spark, rows, window=13, rows_per_batch=1000, **options):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        result_df = remove_repeated_passages(
            make_documents_df(spark, rows, partitions=5), window, **options
        )
    actual = [(*row[:-1], list(map(tuple, row.removed))) for row in result_df.collect()]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_dedup(rows, window))


@pytest.mark.parametrize(
    "group_words", [2**19, 300], ids=["short prefixes", "long prefixes"]
)
def test_deduplicates_shared_passages_of_varying_length(spark, group_words):
    rng = random.Random(8)
    shared_words = generate_words("common", 400)
    rows = []
    for doc_id in rng.sample(range(-200, 200), 150):
        words = generate_words(doc_id, rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            start = rng.choice([0, rng.randrange(380)])
            words += shared_words[start : start + rng.randint(11, 30)] + generate_words(
                rng.random(), 2
            )
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", "\t "]) for word in words))
        )
    assert_equals_brute_force(spark, rows, group_words=group_words)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices(["a", "aa"], k=60))) for n in range(60)]
    assert_equals_brute_force(spark, rows, window, group_words=2000)


def test_repeats_within_documents_and_across_batches(spark):
    rows = [(1, text("refrain", 15)), (2, " and ".join([text("refrain", 15)] * 3))]
    rows += [(doc_id, " ".join(generate_words("loop", 5) * 9)) for doc_id in (3, 4)]
    assert_equals_brute_force(spark, rows, rows_per_batch=1)


@pytest.mark.parametrize(
    "group_words", [2**19, 400], ids=["short prefixes", "long prefixes"]
)
def test_maximal_repeats_and_lengths_match_brute_force(spark, group_words):
    rng = random.Random(2)
    shared_words = generate_words("common", 70, vocabulary=30)
    rows = [(-1, " ".join(["la"] * 30)), (-2, " ".join(["la", "di"] * 12 + ["la"] * 9))]
    for doc_id in range(60):
        start = rng.choice([0, 0, rng.randrange(50)])
        padding = [rng.choices("abc", k=rng.randrange(8)) for _ in range(2)]
        words = [
            *padding[0],
            *shared_words[start : rng.choice([70, start + 20])],
            *padding[1],
        ]
        rows += [
            (doc_id + 100 * copy_idx, " ".join(words))
            for copy_idx in range(rng.choice([1, 1, 3]))
        ]
    tokenized_docs = [(doc_id, tuple(doc_text.split())) for doc_id, doc_text in rows]
    expected = [
        (" ".join(repeat), len(repeat), len(occurrences), min(occurrences)[0])
        for repeat, occurrences in support.brute_force_maximal_repeats(
            tokenized_docs, 5
        ).items()
    ]
    assert to_sorted_tuples(
        find_maximal_repeats(make_documents_df(spark, rows), 5, group_words)
    ) == to_sorted_tuples(expected)
    assert_equals_brute_force(spark, rows, 5, group_words=group_words)


def test_adjacent_repeats_from_different_documents_are_not_merged(spark):
    passage_a = text("one", 13)
    passage_b = text("other", 20)
    docs_df = make_documents_df(
        spark, [(1, passage_a), (2, passage_b), (3, f"{passage_a} {passage_b}")]
    )
    assert to_sorted_tuples(find_maximal_repeats(docs_df)) == to_sorted_tuples(
        [(passage_a, 13, 2, 1), (passage_b, 20, 2, 2)]
    )


def test_edge_case_rows(spark):
    passage = text("passage", 13)
    long_doc_words = generate_words("long", 300_000)
    rows = [(1, None), (2, ""), (3, " \n"), *[(4, f"{passage} {passage}")] * 2]
    rows += [
        (5, passage),
        (5, passage),
        (5, "short"),
        (6, passage.upper()),
        (None, passage),
    ]
    rows += [
        (7, passage.rpartition(" ")[0]),
        (8, "é\xa0🙂 " * 14),
        (9, "x " + "é\xa0🙂\r\n" * 13),
    ]
    rows += [
        (2**62, " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[1000:250_000])),
        (11, "y" * 100_000),
    ]
    rows += [
        (5, text("found nowhere else", 30)),
        (12, "ha " * 50_000),
        (13, "ha " * 20),
    ]
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, text(1, 40)), (2, text(2, 40))]], ids=["empty", "clean"]
)
def test_input_without_duplicates(spark, rows):
    assert_equals_brute_force(spark, rows)
