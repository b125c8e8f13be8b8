from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples, generate_words, text
from vendamart.llm import crowded_areas
from vendamart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_min_max_signatures,
    find_near_duplicates,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def brute_force_near_duplicates(
    rows: list[tuple], config: SimilarityConfig
) -> list[tuple]:
    shingles = {}
    for doc_id, value in rows:
        words = support.split_words(support.lower_ascii(value))
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + config.shingle_words]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= config.percent * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [(i, len(shingles[i]), components[i], components[i] == i) for i, _ in rows]


def generate_near_duplicate_clusters() -> list[tuple]:
    """Generate clusters of edited copies, many just above or below the similarity threshold."""
    rng = random.Random(3)
    texts = []
    for cluster_id, (cluster_size, max_edits) in enumerate(
        [(2, 2)] * 10 + [(6, 6)] * 6 + [(90, 5)]
    ):
        for _ in range(cluster_size):
            words = generate_words(cluster_id, 120)
            for _ in range(rng.randint(0, max_edits)):
                words[rng.randrange(120)] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    chain_words = generate_words("chain", 300)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("rule", "part_shingles"),
    [
        (TRIGRAM_SIMILARITY, 1_000_000),
        (TRIGRAM_SIMILARITY, 3_000),
        (SimilarityConfig(), 1_000_000),
    ],
    ids=["whole areas", "crowded areas", "five words"],
)
def test_clusters_match_brute_force(spark, rule, part_shingles):
    rows = generate_near_duplicate_clusters()
    result = find_near_duplicates(make_documents_df(spark, rows), rule, part_shingles)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_near_duplicates(rows, rule)
    )


@pytest.fixture
def copies_compared(monkeypatch) -> list[int]:
    """Record the input row count of each partition comparison call."""
    row_counts = []
    original_compare = crowded_areas._compare
    monkeypatch.setattr(
        crowded_areas,
        "_compare",
        lambda df: row_counts.append(df.count()) or original_compare(df),
    )
    return row_counts


def generate_templated_pages(count: int) -> list[tuple]:
    """Generate pages with template slots filled from a small pool, so none has a unique shingle."""
    rng, rows = random.Random(count), []
    for doc_id in range(count):
        words = [f"t{position}" for position in range(100)]
        words[5::12] = [f"slot{rng.randrange(12)}" for _ in words[5::12]]
        rows.append((doc_id, " ".join(words)))
    return rows


def test_templated_pages_are_not_replicated_to_every_partition(spark, copies_compared):
    rows = generate_templated_pages(1000)
    result = to_sorted_tuples(
        find_near_duplicates(
            make_documents_df(spark, rows), TRIGRAM_SIMILARITY, part_shingles=10_000
        )
    )
    assert result == to_sorted_tuples(
        brute_force_near_duplicates(rows, TRIGRAM_SIMILARITY)
    )
    assert not all(is_kept for *_, is_kept in result)
    # The pages span fifty partitions, so full replication would exceed this bound.
    assert sum(copies_compared) < 10 * len(rows)


def test_large_cluster_with_outliers_needs_no_partition_comparison(
    spark, copies_compared
):
    rows = [
        (
            n,
            " ".join(
                [
                    text("base", 100),
                    *(f"own{n}-{k}" for k in range(30 if n % 5 == 0 else 2)),
                ]
            ),
        )
        for n in range(400)
    ]
    result = find_near_duplicates(
        make_documents_df(spark, rows), TRIGRAM_SIMILARITY, part_shingles=10_000
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_near_duplicates(rows, TRIGRAM_SIMILARITY)
    )
    assert copies_compared == [0]


def test_edge_case_rows_and_threshold_boundary(spark):
    unique_words = [f"u{n}" for n in range(102)]
    long_doc_words = generate_words("long", 200_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a b",
        "a\nB",
        "b a",
        "É",
        "é",
        "x x x",
        "x x x x x",
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:87]),
        " ".join(unique_words[16:]),
    ]
    texts += [" ".join(long_doc_words), " ".join(long_doc_words[500:])]
    rows = [*enumerate(texts, -4), (0, "A")]
    result = find_near_duplicates(
        make_documents_df(spark, [*rows, (None, "a")]), TRIGRAM_SIMILARITY
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [*brute_force_near_duplicates(rows, TRIGRAM_SIMILARITY), (None, 1, None, True)]
    )


def test_keeps_unmodified_row_with_smallest_id_per_cluster(spark):
    rows = [(5, text(1, 200)), (2, text(1, 199)), (7, text(2, 200))]
    rows += [(None, text(1, 200)), (9, None)]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        rows[1:]
    )
    support.assert_extra_columns_intact(deduped_df, docs)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingles = np.random.default_rng(1).integers(2**63, size=1000, dtype=np.uint64)
    shingle_sets = np.concatenate([shingles[:800], shingles[200:]])
    signature_a, signature_b = compute_min_max_signatures(
        shingle_sets, np.array([0, 800]), 4000
    ).T
    assert (signature_a == signature_b)[0::2].mean() == pytest.approx(0.6, abs=0.03)
    assert (signature_a == signature_b)[1::2].mean() == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, None)]], ids=["no rows", "no words"]
)
def test_empty_input(spark, rows):
    assert to_sorted_tuples(find_near_duplicates(make_documents_df(spark, rows))) == [
        (i, 0, i, True) for i, _ in rows
    ]
