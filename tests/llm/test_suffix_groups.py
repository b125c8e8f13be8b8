from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, text
from vendamart.llm.extensions import LongestCommonExtensions
from vendamart.llm.passages import WordAlphabet, find_passages
from vendamart.llm.suffix_groups import SuffixGroups


def test_bucket_size_stays_bounded_as_skewed_corpus_grows(spark):
    def compute_bucket_sizes(suffixes):
        _, start_indices, sizes = np.unique(
            suffixes.bucket, return_index=True, return_counts=True
        )
        yield suffixes.rows(
            start_indices,
            size=sizes,
            copies=np.add.reduceat(suffixes.copies, start_indices),
        )

    for num_docs in (1000, 8000):
        rows = [
            (n, f"{text(n, 9)} {text('notice', 40)} {text(-n - 1, 9)}")
            for n in range(num_docs)
        ]
        groups = SuffixGroups(
            find_passages(make_documents_df(spark, rows), WordAlphabet(13)),
            WordAlphabet(13),
            20_000,
        )
        buckets_df = groups.map(compute_bucket_sizes, "size long, copies long")
        max_size, max_copies = buckets_df.agg(F.max("size"), F.max("copies")).first()
        assert max_copies == num_docs
        assert max_size <= 20_000 / 40


def test_extensions_match_brute_force_on_hash_collision_input():
    # The Thue-Morse sequence, whose halves collide under any polynomial hash modulo 2^64.
    sequence = "".join("ab"[i.bit_count() % 2] for i in range(2**13))
    rng = random.Random(1)
    offsets_a, offsets_b = (
        np.array(rng.choices(range(0, 2**13, 64), k=2000)) for _ in range(2)
    )
    extensions = LongestCommonExtensions(
        np.frombuffer(sequence.encode(), np.uint8).astype(np.uint64) * 2**20
    )
    pairs = list(zip(offsets_a, offsets_b, strict=True))
    expected_forward = [
        len(os.path.commonprefix([sequence[a:], sequence[b:]])) for a, b in pairs
    ]
    expected_backward = [
        len(os.path.commonprefix([sequence[:a][::-1], sequence[:b][::-1]]))
        for a, b in pairs
    ]
    assert (
        extensions.forwards(
            offsets_a, offsets_b, 2**13 - np.maximum(offsets_a, offsets_b)
        ).tolist()
        == expected_forward
    )
    assert (
        extensions.backwards(
            offsets_a, offsets_b, np.minimum(offsets_a, offsets_b)
        ).tolist()
        == expected_backward
    )
