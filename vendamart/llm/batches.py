"""Executor-side array helpers for Arrow batches of `doc_id` and `text`."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

type Batches = Iterable[pa.RecordBatch]

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _text_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def slice_batches(
    batches: Batches,
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], pa.Array] = _text_bytes,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `target_size` to bound memory usage.

    By default, size is measured in bytes of text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        end_offsets = np.cumsum(size_fn(batch).to_numpy(), dtype=np.int64)
        num_slices = max(1, round(end_offsets[-1] / target_size))
        split_points = (
            np.searchsorted(
                end_offsets, np.arange(1, num_slices) * end_offsets[-1] / num_slices
            )
            + 1
        )
        for start, stop in itertools.pairwise(
            np.unique([0, *split_points, batch.num_rows])
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_group(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `column` so that no group is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[column]
        last_run_start = find_run_starts(keys.to_numpy())[-1]
        if last_run_start or (buffer and buffer[-1][column][0] != keys[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_run_start)])
            buffer = []
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield pa.concat_batches(buffer)


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return texts as bytes, so `split` matches our word definition and `lower` is ASCII-only."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def hash_words(texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the word count of each text."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = map(xxhash.xxh3_64_intdigest, itertools.chain.from_iterable(texts))
    return np.fromiter(hashes, np.uint64, counts.sum()), counts


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the corresponding element of `following`."""
    mixed = hashes * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed += following
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` items."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = extend_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def get_window_positions(
    counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, offset in that text and offset in the flat word array."""
    text_idx, start = expand_counts(np.maximum(counts - window_size + 1, 0))
    return text_idx, start, start + (np.cumsum(counts) - counts)[text_idx]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position in the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the start and exclusive stop index of its run of equal rows."""
    starts = find_run_starts(*columns)
    sizes = np.diff(starts, append=len(columns[0]))
    return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)


def merge_ranges(
    group_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each group.

    For each merged range, return the index of its first input range and the merged stop position.
    """
    # Offset each group past the previous one so that a single running maximum covers all groups.
    offset = group_ids.astype(np.int64) << 32
    order = np.argsort(offset + start)
    is_start = np.ones(len(group_ids), bool)
    is_start[1:] = (offset + start)[order][1:] > np.maximum.accumulate(
        (offset + stop)[order]
    )[:-1]
    return order[is_start], np.maximum.reduceat(stop[order], np.flatnonzero(is_start))


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index and per-text word offsets."""
    # Splitting would produce empty words for empty texts and for leading or trailing whitespace.
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        words.offsets.to_numpy(),
    )
