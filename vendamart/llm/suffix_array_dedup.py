"""Byte-level deduplication using the LCP interval tree of an enhanced suffix array.

After Abouelhoda, Kurtz and Ohlebusch (2004). The array is built in blocks, one per group in
`SuffixGroups`, and holds only the suffixes that can begin a maximal repeat.

1. Each task sorts its block's suffixes and records the longest common prefix (LCP) of neighbours.
2. A single stack-based scan turns the LCP array into the tree of LCP intervals.
3. A left-diverse interval (whose suffixes are not all preceded by the same byte) is a maximal
   repeat. The whole interval, not just an adjacent pair, lists its occurrences.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vendamart.llm.batches import expand_counts, find_run_bounds, find_run_starts
from vendamart.llm.corpus import shuffle_cleanup
from vendamart.llm.passages import Bytes, remove_ranges, find_passages
from vendamart.llm.suffix_groups import EDGE, Suffixes, SuffixGroups
from vendamart.runtime import materialize

_OCCURRENCES_PER_BATCH = 2**18


class _LcpIntervals(NamedTuple):
    """Suffix array intervals, each with its own LCP `length` and that of its parent interval."""

    first: np.ndarray
    stop: np.ndarray
    length: np.ndarray
    parent_length: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, block_bytes: int = 2**20
) -> DataFrame:
    """Remove every occurrence of each maximal repeat of at least `window` bytes.

    Returns `doc_id`, `n_bytes`, `n_removed`, the `kept` bytes and the `removed` byte ranges for
    each row. The first occurrence is removed too, whether the others are in the same text, overlap
    it or are in other texts. Removal may split a multi-byte character, so `kept` is binary. A task
    holds about `block_bytes` of text at a time, or two of the longest texts.

    Nothing is removed from null, empty or short texts. Ids do not affect matching: duplicate rows
    and rows with a null id count as ordinary copies. Extra columns are ignored, and empty input
    gives empty output.
    """
    with shuffle_cleanup(docs.sparkSession):
        blocks = _build_suffix_groups(docs, window, block_bytes)
        covered = blocks.map(
            functools.partial(_find_covered_ranges, window), "length long"
        )
        ranges = materialize(blocks.locate_ranges(covered))
    return remove_ranges(docs, ranges, Bytes(window)).withColumnRenamed(
        "size", "n_bytes"
    )


def find_repeat_occurrences(
    docs: DataFrame, window: int = 400, block_bytes: int = 2**20
) -> DataFrame:
    """Find every occurrence of each maximal repeat that `remove_repeated_bytes` removes.

    Each row has `repeat` (a hash of the repeated bytes), its `length` and `n_occurrences`, and the
    occurrence's `doc_id` and `start`. Output size is quadratic for a text with a short period.
    """
    blocks = _build_suffix_groups(docs, window, block_bytes)
    extra_schema = "repeat string, length long, n_occurrences long"
    occurrences = blocks.locate(
        blocks.map(functools.partial(_iter_occurrences, window), extra_schema)
    )
    return occurrences.select("repeat", "length", "n_occurrences", "doc_id", "start")


def _build_suffix_groups(
    docs: DataFrame, window: int, block_bytes: int
) -> SuffixGroups:
    return SuffixGroups(find_passages(docs, Bytes(window)), Bytes(window), block_bytes)


def _find_covered_ranges(window: int, suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    """Yield the ranges covered by the longest repeat at each position, which spans shorter ones.

    The intervals enclosing a maximal repeat's interval are also maximal, so its length is the sum
    of `length - parent_length` over all these nested intervals.
    """
    suffix_array, repeats = _find_maximal_repeats(suffixes, window)
    deltas = np.zeros(len(suffix_array) + 1, np.int64)
    np.add.at(deltas, repeats.first, repeats.length - repeats.parent_length)
    np.add.at(deltas, repeats.stop, repeats.parent_length - repeats.length)
    yield suffixes.ranges(suffix_array, np.cumsum(deltas)[:-1])


def _iter_occurrences(window: int, suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    suffix_array, (first, stop, length, _) = _find_maximal_repeats(suffixes, window)
    cumulative_copies = np.concatenate([[0], np.cumsum(suffixes.copies[suffix_array])])
    batch_starts = find_run_starts(np.cumsum(stop - first) // _OCCURRENCES_PER_BATCH)
    for batch in np.split(np.arange(len(first)), batch_starts[1:]):
        spans = zip(
            suffixes.start[suffix_array[first[batch]]], length[batch], strict=True
        )
        digests = [
            xxhash.xxh3_128_hexdigest(suffixes.text.symbols[pos : pos + n])
            for pos, n in spans
        ]
        idx_in_batch, offset = expand_counts((stop - first)[batch])
        repeat_idx = batch[idx_in_batch]
        suffix_idx = suffix_array[first[repeat_idx] + offset]
        yield suffixes.rows(
            suffix_idx,
            repeat=pa.array(digests, pa.string()).take(idx_in_batch),
            length=length[repeat_idx],
            n_occurrences=cumulative_copies[stop[repeat_idx]]
            - cumulative_copies[first[repeat_idx]],
        ).filter(suffixes.copies[suffix_idx] > 0)


def _find_maximal_repeats(
    suffixes: Suffixes, window: int
) -> tuple[np.ndarray, _LcpIntervals]:
    """Return the suffix array and its left-diverse intervals with an LCP of at least `window`."""
    suffix_array, lcp = _build_enhanced_suffix_array(suffixes)
    lcp[lcp < window] = 0
    intervals = _find_left_diverse_intervals(
        lcp.tolist(), suffixes.before[suffix_array].tolist()
    )
    return suffix_array, _LcpIntervals(*np.fromiter(intervals, (np.int64, 4)).T)


def _build_enhanced_suffix_array(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted within each bucket, and each suffix's LCP with the next.

    Runs a string quicksort on all unsorted ranges at once. Suffixes are partitioned by the depth
    and symbol at which they diverge from their range's pivot. The longest suffix is used as the
    pivot because most others are prefixes of it.
    """
    length = suffixes.end - suffixes.start
    suffix_array = np.lexsort((-length, suffixes.bucket))
    lcp = np.zeros(len(suffix_array), np.int64)
    positions, (pivots, stops) = np.arange(len(suffix_array)), find_run_bounds(
        suffixes.bucket[suffix_array]
    )
    while (is_unsorted := stops - pivots > 1).any():
        positions, pivots = positions[is_unsorted], positions[pivots[is_unsorted]]
        suffix_idx = suffix_array[positions]
        pivot_idx = suffix_array[pivots]
        depth = suffixes.common_length(suffix_idx, pivot_idx)
        symbol = suffixes.symbol_at(suffix_idx, depth)
        side = np.where(symbol > suffixes.symbol_at(pivot_idx, depth), 1, -1)
        order = np.lexsort((symbol, -side * depth, side, pivots))
        suffix_array[positions], depth, symbol = (
            suffix_idx[order],
            depth[order],
            symbol[order],
        )
        has_next = pivots[:-1] == pivots[1:]
        lcp[positions[:-1][has_next]] = np.minimum(depth[:-1], depth[1:])[has_next]
        # Exhausted suffixes are already in their final order, even if they end at the same depth.
        pivots, stops = find_run_bounds(
            pivots, depth, np.where(symbol == EDGE, ~positions, symbol)
        )
    return suffix_array, lcp


def _find_left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield the left-diverse LCP intervals in a single scan, keeping open intervals on a stack.

    Each interval tracks its preceding byte, which becomes `EDGE` once two suffixes disagree on it.
    """
    stack = [(0, 0, EDGE)]
    for pos, (next_lcp, prev_byte) in enumerate(zip(lcp, prev_bytes, strict=True)):
        first = pos
        while stack and stack[-1][0] >= next_lcp:
            length, first, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = EDGE
            if length > next_lcp and prev_byte == EDGE:
                yield first, pos + 1, length, max(next_lcp, stack[-1][0])
        stack.append((next_lcp, first, prev_byte))
