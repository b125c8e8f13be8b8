"""Extract the distinct passages that may contain long repeats, and remove repeats from a corpus.

Texts are sequences of symbols (words or bytes), and the window size is the minimum repeat length.
Winnowing (Schleimer et al., 2003) gives equal windows the same anchor (fingerprint), so a window
whose anchor occurs only once is unique. Passages are the spans covered by the remaining windows.
Every long repeat lies within passages, and is maximal among them if and only if it is maximal in
the corpus.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.llm.batches import (
    Batches,
    hash_windows,
    hash_words,
    merge_ranges,
    find_run_starts,
    slice_batches,
    get_utf8_texts,
)
from vendamart.llm.corpus import select_texts
from vendamart.runtime import materialize

# `version` (the text hash) distinguishes rows with the same id. A struct key makes joins null-safe.
_ROW_KEY_EXPR = "struct(doc_id, version) AS row"
_SLICE_BYTES = 2**20
_BYTE_HASHES = np.random.RandomState(0).randint(2**64, size=256, dtype=np.uint64)


@dataclass(frozen=True)
class WordAlphabet:
    """Word-level tokenization, for repeats of at least `window` words."""

    window: int
    # Small enough to keep a slice's hashes in the CPU cache.
    slice_bytes = 2**19
    separator = b" "

    def split(self, batch: pa.RecordBatch) -> list[list[bytes]]:
        return [text.split() for text in get_utf8_texts(batch)]

    def join(self, words: list[bytes]) -> bytes:
        return b" ".join(words)

    def hashed(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        return hash_words(texts)


@dataclass(frozen=True)
class Bytes:
    """Byte-level tokenization of UTF-8 text, for repeats of at least `window` bytes."""

    window: int
    slice_bytes = 2**16
    separator = b""

    def split(self, batch: pa.RecordBatch) -> list[bytes]:
        return get_utf8_texts(batch)

    def join(self, text: bytes) -> bytes:
        return text

    def hashed(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _BYTE_HASHES.take(
            np.frombuffer(b"".join(texts), np.uint8)
        ), _text_lengths(texts)


type Alphabet = WordAlphabet | Bytes


class Passages(NamedTuple):
    """Distinct passages and their occurrences, both keyed by the `passage` digest.

    `distinct` has `text`, `size` in symbols, `copies` and `first_doc`, the smallest id of a
    document containing the passage.
    `places` has one row per occurrence, with `doc_id`, `version` and the `offset` in that text.
    """

    distinct: DataFrame
    places: DataFrame


def find_passages(docs: DataFrame, alphabet: Alphabet) -> Passages:
    """Find the passages that may contain repeats.

    Anchors and copies are both reduced by aggregation, so frequent passages do not cause skew.
    """
    texts = _select_versioned_texts(docs)
    anchors = texts.mapInArrow(
        functools.partial(_list_anchors, alphabet),
        "doc_id long, version long, key long, start long, length long",
    )
    unique_anchors = (
        anchors.groupBy("key")
        .agg(
            F.count("*").alias("uses"),
            *(F.max(c).alias(c) for c in anchors.drop("key").columns),
        )
        .filter("uses = 1")
    )
    occurrences = materialize(
        _with_ranges(texts, unique_anchors)
        .mapInArrow(
            functools.partial(_extract_passages, alphabet),
            "doc_id long, version long, offset long, size long, text binary",
        )
        .withColumn("passage", F.unhex(F.left(F.sha2("text", 256), F.lit(32))))
    )
    distinct = occurrences.groupBy("passage", "size", "text").agg(
        F.count("*").alias("copies"), F.zeroifnull(F.min("doc_id")).alias("first_doc")
    )
    return Passages(materialize(distinct), occurrences.drop("size", "text"))


def remove_ranges(docs: DataFrame, ranges: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Remove possibly overlapping `ranges` (`doc_id`, `version`, `start`, `length`) from texts.

    Each output row has `doc_id`, the original `size`, `n_removed`, the remaining bytes in `kept`
    and the merged ranges in `removed`.
    """
    return _with_ranges(_select_versioned_texts(docs), ranges).mapInArrow(
        functools.partial(_remove_batch_ranges, alphabet),
        "doc_id long, size long, n_removed long, kept binary, "
        "removed array<struct<start: int, stop: int>>",
    )


def find_anchor_runs(
    batch: pa.RecordBatch, alphabet: Alphabet
) -> tuple[np.ndarray, ...]:
    """Return runs of windows that share an anchor: row, start, stop, anchor offset and anchor hash.

    A window's anchor is its leftmost minimum-hash k-gram, where k is just over half the window.
    """
    hashes, counts = alphabet.hashed(alphabet.split(batch))
    text_ends = np.cumsum(counts)
    kgrams_per_window = (alphabet.window + 1) // 2
    kgram_hashes = hash_windows(hashes, alphabet.window - kgrams_per_window + 1).view(
        np.int64
    )
    rolling_min = kgram_hashes << 32 | np.arange(len(kgram_hashes))
    width = 1
    while width < kgrams_per_window:
        step = min(width, kgrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    text_starts = text_ends - counts
    start = np.union1d(
        find_run_starts(rolling_min), text_starts[text_starts < len(rolling_min)]
    )
    row = np.searchsorted(text_ends, start, side="right")
    stop = np.minimum(
        np.append(start, len(rolling_min))[1:], text_ends[row] - alphabet.window + 1
    )
    # Exclude windows that cross into the next text.
    row, start, stop = (values[start < stop] for values in (row, start, stop))
    anchor = rolling_min[start] & (2**32 - 1)
    return (
        row,
        start - text_starts[row],
        stop - text_starts[row],
        anchor - text_starts[row],
        kgram_hashes[anchor],
    )


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("version", F.xxhash64("text"))


def _with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    packed_range = F.expr("shiftleft(bigint(start), 32) + length AS range")
    ranges_by_row = (
        ranges.select(F.expr(_ROW_KEY_EXPR), packed_range)
        .repartition("row")
        .groupBy("row")
        .agg(F.collect_list("range").alias("ranges"))
    )
    # A shuffle hash join avoids sorting texts. Don't broadcast ranges: they grow with the corpus.
    joined = texts.select("*", F.expr(_ROW_KEY_EXPR)).join(
        ranges_by_row.hint("shuffle_hash"), "row", "left"
    )
    return joined.drop("row")


def _merge_batch_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    row = pc.list_parent_indices(batch["ranges"]).to_numpy()
    start, length = np.divmod(batch["ranges"].flatten().to_numpy(), 2**32)
    first_indices, stop = merge_ranges(row, start, start + length)
    return row[first_indices], start[first_indices], stop


def _iter_gaps(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray, lengths: np.ndarray
) -> Iterator[list[tuple[int, int]]]:
    """Yield, for each row, the intervals of [0, length) that its ranges do not cover."""
    row_offsets = np.searchsorted(row, np.arange(len(lengths) + 1)).tolist()
    starts, stops = start.tolist(), stop.tolist()
    for length, (lo, hi) in zip(
        lengths.tolist(), itertools.pairwise(row_offsets), strict=True
    ):
        gaps = zip([0, *stops[lo:hi]], [*starts[lo:hi], length], strict=True)
        yield [(a, b) for a, b in gaps if a < b]


def _text_lengths(texts: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _list_anchors(alphabet: Alphabet, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, alphabet.slice_bytes):
        row, start, stop, _, anchor_hash = find_anchor_runs(batch, alphabet)
        id_columns = {name: batch[name].take(row) for name in ("doc_id", "version")}
        yield pa.record_batch(
            id_columns | {"key": anchor_hash, "start": start, "length": stop - start}
        )


def _extract_passages(alphabet: Alphabet, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by the windows in each gap between ranges of unique windows."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = alphabet.split(batch)
        gaps_by_row = _iter_gaps(
            *_merge_batch_ranges(batch), _text_lengths(texts) - alphabet.window + 1
        )
        occurrences = [
            (row, start, texts[row][start : stop + alphabet.window - 1])
            for row, gaps in enumerate(gaps_by_row)
            for start, stop in gaps
        ]
        if occurrences:
            rows, offsets, passages = zip(*occurrences, strict=True)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(list(rows))
                        for name in ("doc_id", "version")
                    },
                    "offset": offsets,
                    "size": _text_lengths(passages),
                    "text": pa.array(map(alphabet.join, passages), pa.binary()),
                }
            )


def _remove_batch_ranges(
    alphabet: Alphabet, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = alphabet.split(batch)
        row, start, stop = _merge_batch_ranges(batch)
        remaining_texts = [
            alphabet.separator.join(alphabet.join(text[a:b]) for a, b in gaps)
            for text, gaps in zip(
                texts, _iter_gaps(row, start, stop, _text_lengths(texts)), strict=True
            )
        ]
        row_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        spans = pa.StructArray.from_arrays(
            [start.astype(np.int32), stop.astype(np.int32)], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": _text_lengths(texts),
                "n_removed": np.bincount(row, stop - start, len(texts)).astype(
                    np.int64
                ),
                "kept": pa.array(remaining_texts, pa.binary()),
                "removed": pa.ListArray.from_arrays(row_offsets, spans),
            }
        )
