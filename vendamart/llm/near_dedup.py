"""Near-duplicate detection by min-max hashing (Ji et al., 2013).

1. Each permutation of a document's shingles yields two signature values, the minimum and the
   maximum. LSH banding of the signature hashes similar documents into the same buckets.
2. Overlapping buckets are merged into candidate groups ("areas"), so each text is shuffled about
   once rather than once per band.
3. Tasks compare the full shingle sets in an area and return a spanning forest, never all pairs.
   A skewed area is first split into overlapping partitions, which connects a large duplicate
   cluster at linear cost. If several components remain, `crowded_areas` splits the area on the
   shingles that are not common to all its texts. In both cases, two texts are linked if and only
   if they share an area and meet the similarity threshold.
4. The connected components of the forests are the duplicate clusters.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.llm.batches import (
    extend_hashes,
    hash_windows,
    hash_words,
    find_run_starts,
    slice_batches,
    get_utf8_texts,
    get_window_positions,
)
from vendamart.llm.corpus import shuffle_cleanup, select_texts
from vendamart.llm.crowded_areas import find_links_within_areas, merge_linked_components
from vendamart.operators.components import connected_components
from vendamart.operators.joins import semi_join, skew_join
from vendamart.operators.sieve import bloom_semi_join
from vendamart.runtime import materialize, materialize_with_metrics

_PERMUTATIONS_PER_BAND = 4
# Small enough to keep a slice's shingles in the CPU cache across all permutations.
_SLICE_BYTES = 2**19
# Short documents count as this many shingles, which also bounds the documents per partition.
_MIN_LOAD = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Match sets of `shingle_words`-word shingles with a Jaccard similarity of at least `percent`.

    `miss_chance` is the false negative rate: the probability that a pair exactly at the threshold
    shares no bucket. It drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-4

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** (2 * _PERMUTATIONS_PER_BAND)
        return (
            math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    part_shingles: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept` per row.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle. Texts
    with no words and rows with a null id match nothing and are kept. Rows with the same id belong
    to the same cluster. Each task holds about twice `part_shingles` shingles in memory at a time;
    this setting does not affect the result.
    """
    texts = select_texts(docs)
    with shuffle_cleanup(docs.sparkSession):
        signatures = materialize(
            texts.mapInArrow(
                functools.partial(_compute_batch_signatures, rule),
                "doc_id long, n_shingles long, buckets array<long>",
            )
        )
        area_members, metrics = materialize_with_metrics(
            _seats(signatures, part_shingles), crowded=F.count_if(F.col("parts") > 1)
        )
        components = connected_components(
            _verify_candidates(
                _assign_overlapping_partitions(area_members), texts, rule
            )
        )
        if metrics["crowded"]:
            components = _resolve_skewed_areas(
                area_members.filter("parts > 1"), components, texts, rule, part_shingles
            )
    return _with_component(
        signatures.select("doc_id", "n_shingles"), components
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, including all rows with a kept id."""
    duplicate_ids = find_near_duplicates(docs, rule).filter("NOT kept").select("doc_id")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def compute_min_max_signatures(
    shingles: np.ndarray, starts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return a signature matrix with one column per set and a min and a max row per permutation.

    `starts` holds the offset of each set in the hashed `shingles`. The probability that two sets
    match in a given row equals their Jaccard similarity.
    """
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.RandomState(0).randint(2**32, size=num_permutations, dtype=np.uint32)
        | 1
    )
    values = shingles.astype(np.uint32)
    signatures = np.empty((2 * num_permutations, len(starts)), np.uint32)
    for index, multiplier in enumerate(multipliers):
        permuted = values * multiplier
        signatures[2 * index] = np.minimum.reduceat(permuted, starts)
        signatures[2 * index + 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def _compute_batch_signatures(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingles, sizes = _hash_shingle_sets(batch, rule)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        signatures = compute_min_max_signatures(
            shingles, starts, rule.bands * _PERMUTATIONS_PER_BAND
        )
        bands = signatures.reshape(rule.bands, 2 * _PERMUTATIONS_PER_BAND, len(starts))
        band_ids = np.arange(rule.bands, dtype=np.uint64)[:, None].repeat(
            len(starts), axis=1
        )
        buckets = functools.reduce(extend_hashes, bands.swapaxes(0, 1), band_ids)
        offsets = np.concatenate([[0], np.cumsum(sizes > 0) * rule.bands])
        bucket_lists = pa.ListArray.from_arrays(
            offsets, buckets.T.ravel().view(np.int64)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "buckets": bucket_lists}
        )


def _hash_shingle_sets(
    batch: pa.RecordBatch, rule: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    hashes, word_counts = hash_words(
        [_split_and_pad_words(text, rule) for text in get_utf8_texts(batch)]
    )
    text_indices, _, positions = get_window_positions(word_counts, rule.shingle_words)
    shingles = hash_windows(hashes, rule.shingle_words)[positions]
    for text_shingles in np.split(shingles, find_run_starts(text_indices)[1:]):
        text_shingles.sort()
    distinct = find_run_starts(text_indices, shingles)
    return shingles[distinct], np.bincount(
        text_indices[distinct], minlength=len(word_counts)
    )


def _split_and_pad_words(text: bytes, rule: SimilarityConfig) -> list[bytes]:
    words = text.lower().split()
    if words:
        words += [b""] * (rule.shingle_words - len(words))
    return words


def _seats(signatures: DataFrame, part_shingles: int) -> DataFrame:
    """Return one row per area and member document, with the area's partition count in `parts`.

    A bucket's area is the smallest document id within two hops, so no bucket is split across areas.
    """
    doc_buckets = signatures.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load"),
        F.explode("buckets").alias("bucket"),
    )
    collisions = materialize(
        skew_join(
            doc_buckets,
            _find_multi_valued_keys(doc_buckets, "bucket", "doc_id"),
            "bucket",
        )
    )
    min_neighbors = collisions.groupBy("doc_id").agg(F.min("lowest").alias("home"))
    areas = (
        collisions.join(min_neighbors, "doc_id")
        .groupBy("bucket")
        .agg(F.min("home").alias("area"))
    )
    area_members = materialize(
        skew_join(collisions, areas, "bucket")
        .groupBy("area", "doc_id")
        .agg(F.expr("max(load) load"))
    )
    partition_counts = area_members.groupBy("area").agg(
        F.ceil(F.sum("load") / part_shingles).alias("parts")
    )
    return skew_join(area_members, partition_counts, "area")


def _find_multi_valued_keys(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the keys with multiple distinct values of `column`, with the minimum as `lowest`."""
    return (
        df.groupBy(key)
        .agg(F.min(column).alias("lowest"), F.max(column).alias("highest"))
        .filter("lowest < highest")
        .drop("highest")
    )


def _assign_overlapping_partitions(area_members: DataFrame) -> DataFrame:
    """Hash each document to up to two partitions of its area, so clusters connect across them."""
    partitions = F.array(
        *(F.pmod(F.xxhash64("doc_id", F.lit(salt)), "parts") for salt in range(2))
    )
    tile = F.explode(F.array_distinct(partitions)).alias("tile")
    return area_members.select(
        "area", tile, "doc_id", F.col("doc_id").alias("component")
    )


def _resolve_skewed_areas(
    area_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    part_shingles: int,
) -> DataFrame:
    """Find matches in areas that still have multiple components, and merge the linked ones."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingles, sizes = _hash_shingle_sets(batch, rule)
            shingle_lists = pa.ListArray.from_arrays(
                np.cumsum([0, *sizes]), shingles.view(np.int64)
            )
            yield batch.drop_columns("text").append_column(
                "shingles", shingle_lists
            ).filter(sizes > 0)

    area_members = materialize(_with_component(area_members, components))
    unresolved_areas, metrics = materialize_with_metrics(
        _find_multi_valued_keys(area_members, "area", "component")
    )
    if not metrics["rows"]:
        return components
    shingle_sets = (
        _with_texts(semi_join(area_members, unresolved_areas, "area"), texts)
        .select("area", "component", "text")
        .mapInArrow(shingle_batches, "area long, component long, shingles array<long>")
    )
    return connected_components(
        find_links_within_areas(shingle_sets, rule.percent, part_shingles).union(
            components
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    # A shuffle hash join avoids sorting the texts. Don't broadcast `df`: it grows with the corpus.
    return df.hint("shuffle_hash").join(bloom_semi_join(texts, df, "doc_id"), "doc_id")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return spanning forest edges (`a`, `b`) between similar components within each `tile`."""
    return (
        _with_texts(candidates, texts)
        .select("area", "tile", "component", "text")
        .repartition("area", "tile")
        .sortWithinPartitions("area", "tile")
        .mapInArrow(functools.partial(_verify_tile_batches, rule), "a long, b long")
    )


def _verify_tile_batches(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = itertools.chain.from_iterable(
        zip(
            *batch.drop_columns("text").to_pydict().values(),
            get_utf8_texts(batch),
            strict=True,
        )
        for batch in slice_batches(batches, _SLICE_BYTES)
    )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_rows in itertools.groupby(rows, key=lambda row: row[:2]):
            *_, components, texts = zip(*tile_rows, strict=True)
            merged = _merge_similar_components(
                np.array(components), texts, rule
            ).tolist()
            yield from {
                (a, b) for a, b in zip(components, merged, strict=True) if a != b
            }

    for edges in itertools.batched(iter_edges(), 100_000):
        yield pa.record_batch(list(np.array(edges).T), names=["a", "b"])


def _merge_similar_components(
    labels: np.ndarray, texts: Sequence[bytes], rule: SimilarityConfig
) -> np.ndarray:
    """Relabel each group of directly or transitively similar texts with its smallest label."""
    text_indices, shingles = _build_shingle_sets(texts, rule)
    # Count an empty text as one shingle so that empty texts do not match each other.
    thresholds = rule.percent * np.maximum(
        np.bincount(text_indices, minlength=len(texts)), 1
    )
    return merge_linked_components(
        labels,
        thresholds,
        text_indices,
        shingles,
        np.full(len(text_indices), 100 + rule.percent),
    )


def _build_shingle_sets(
    texts: Sequence[bytes], rule: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle id) pairs as two arrays. The ids are collision-free."""
    words = [_split_and_pad_words(text, rule) for text in texts]
    word_ids = _dictionary_encode(
        pa.array(itertools.chain.from_iterable(words), pa.large_binary())
    )
    text_indices, _, positions = get_window_positions(
        np.array([len(w) for w in words]), rule.shingle_words
    )
    base = max(len(word_ids), 1)
    shingle_ids = word_ids[positions]
    for offset in range(1, rule.shingle_words):
        shingle_ids = _dictionary_encode(
            pa.array(shingle_ids * base + word_ids[positions + offset])
        )
    return np.divmod(
        pa.array(text_indices * base + shingle_ids).unique().to_numpy(), base
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
