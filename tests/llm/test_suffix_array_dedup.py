from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples, text
from tests.support import run_sql
from vendamart.llm.queries import repeated_bytes
from vendamart.llm.suffix_array_dedup import (
    remove_repeated_bytes,
    find_repeat_occurrences,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def hash_windows(doc_bytes: bytes) -> list[int]:
        return [
            hash(doc_bytes[i : i + window]) for i in range(len(doc_bytes) - window + 1)
        ]

    encoded_docs = [(doc_id, (doc_text or "").encode()) for doc_id, doc_text in rows]
    hash_counts = Counter(
        itertools.chain.from_iterable(
            hash_windows(doc_bytes) for _, doc_bytes in encoded_docs
        )
    )
    result = []
    for doc_id, doc_bytes in encoded_docs:
        removal_mask = bytearray(len(doc_bytes))
        for i, window_hash in enumerate(hash_windows(doc_bytes)):
            if hash_counts[window_hash] > 1:
                removal_mask[i : i + window] = b"\1" * window
        boundaries = [
            i
            for i, (a, b) in enumerate(itertools.pairwise([0, *removal_mask, 0]))
            if a != b
        ]
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(doc_bytes, removal_mask, strict=True)
            if not is_removed
        )
        result.append(
            (
                doc_id,
                len(doc_bytes),
                sum(removal_mask),
                deduped_bytes,
                list(itertools.batched(boundaries, 2)),
            )
        )
    return result


def assert_equals_brute_force(spark, rows, window=400, **options):
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (*row[:3], bytes(row.kept), list(map(tuple, row.removed))) for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_dedup(rows, window))


def generate_overlapping_texts() -> list[tuple]:
    """Generate duplicates, excerpts and periodic texts over a small alphabet so repeats nest deeply."""
    rng = random.Random(4)
    shared_text = "".join(rng.choices("abcé", k=90))
    texts = ["a" * 40, "ab" * 15 + "a" * 12, "abc" * 9]
    for _ in range(70):
        start = rng.choice([0, 0, rng.randrange(60)])
        prefix, suffix = (
            "".join(rng.choices("abx", k=rng.randrange(9))) for _ in range(2)
        )
        excerpt = shared_text[start : rng.choice([90, start + 25])]
        texts += [prefix + excerpt + suffix] * rng.choice([1, 1, 3])
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [2**20, 1200], ids=["whole", "divided"])
def test_finds_all_occurrences_of_maximal_repeats(spark, block_bytes):
    rows = generate_overlapping_texts()
    groups = defaultdict(list)
    for *repeat, doc_id, start in find_repeat_occurrences(
        make_documents_df(spark, rows), 8, block_bytes
    ).collect():
        groups[tuple(repeat)].append((doc_id, start))
    actual = [
        (length, count, sorted(occurrences))
        for (_, length, count), occurrences in groups.items()
    ]
    expected = support.brute_force_maximal_repeats(
        [(i, doc_text.encode()) for i, doc_text in rows], 8
    )
    assert sorted(actual) == sorted(
        (len(r), len(occurrences), occurrences) for r, occurrences in expected.items()
    )
    assert_equals_brute_force(spark, rows, 8, block_bytes=block_bytes)


@pytest.mark.parametrize("window", [1, 2, 12])
def test_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    assert_equals_brute_force(spark, [*rows, (60, "c")], window)


def test_edge_case_rows_and_window_size_boundary(spark):
    passage = text("passage", 200)[:400]
    long_text = text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{passage}>"),
        (4, f"[{passage}]"),
        (5, passage[:399]),
    ]
    rows += [(6, f"{text(6, 120)}|{text(6, 120)}"), (7, "z" * 400), (8, "y" * 401)]
    rows += [
        *[(9, text(9, 120))] * 2,
        (9, text("own", 120)),
        (None, passage),
        (None, text(0, 120)),
    ]
    rows += [
        (10, "🙂é" * 70 + "á"),
        (11, "ha" * 30_000),
        (2**62, long_text),
        (-3, long_text[999:500_000]),
    ]
    assert_equals_brute_force(spark, rows)


def test_invalid_utf8_becomes_replacement_character(spark):
    docs_df = make_documents_df(spark, [(1, "")]).withColumn(
        "text", F.unhex(F.lit("61FF")).cast("string")
    )
    assert (
        remove_repeated_bytes(docs_df).first().kept
        == "a\N{REPLACEMENT CHARACTER}".encode()
    )


def test_empty_table(spark):
    assert_equals_brute_force(spark, [])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents")[1]
    expected = [
        (*counts, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for *counts, deduped_bytes, spans in brute_force_dedup(rows, 400)
    ]
    assert to_sorted_tuples(repeated_bytes(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
