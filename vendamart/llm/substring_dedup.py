"""Substring deduplication with prefix-partitioned suffix trees (after Mansour et al., 2011).

The tree is a generalized word-level suffix tree over all documents. Only nodes at least one window
deep are needed, and only left-diverse subtrees (whose suffixes are not all preceded by one word).

1. `SuffixGroups` partitions the suffixes by variable-length prefix into groups that fit in memory.
2. Each task builds its groups' subtrees top-down, one path at a time, to their full depth.
3. A left-diverse internal node is a maximal repeat. Every occurrence outside the first document
   that contains it is removed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.llm.batches import find_run_bounds, find_run_starts
from vendamart.llm.corpus import shuffle_cleanup
from vendamart.llm.passages import WordAlphabet, remove_ranges, find_passages
from vendamart.llm.suffix_groups import EDGE, Suffixes, SuffixGroups
from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize

_ROOT = 0


class _InternalNodes(NamedTuple):
    """Internal nodes, root first. `leaf` is a descendant suffix used to recover the path label."""

    parent: np.ndarray
    depth: np.ndarray
    leaf: np.ndarray
    occurrences: np.ndarray
    first_doc: np.ndarray
    is_left_diverse: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, group_words: int = 2**19
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, the remaining `text` and the `removed` word ranges for
    each row. A word is removed if it is part of `window` consecutive words that also occur in the
    original text of such a document. Repeats within one document are kept. The remaining words are
    joined by single spaces. A task holds about `group_words` words at a time, or two of the longest
    texts.

    Nothing is removed from null, empty or short texts. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Extra columns are
    ignored, and empty input gives empty output.
    """
    with shuffle_cleanup(docs.sparkSession):
        passages = find_passages(
            docs.filter("doc_id IS NOT NULL"), WordAlphabet(window)
        )
        groups = SuffixGroups(passages, WordAlphabet(window), group_words)
        repeats = groups.map(
            functools.partial(_find_longest_repeats, window),
            "length long, seen_by long",
        )
        ranges = materialize(groups.locate_ranges(repeats).filter("doc_id > seen_by"))
    return remove_ranges(docs, ranges, WordAlphabet(window)).selectExpr(
        "doc_id", "size AS n_words", "n_removed", "string(kept) AS text", "removed"
    )


def find_maximal_repeats(
    docs: DataFrame, window: int = 13, group_words: int = 2**19
) -> DataFrame:
    """Find repeats of at least `window` words that cannot be extended without losing an occurrence.

    Returns each repeat's `text`, `n_words`, `n_occurrences` and `first_doc_id`. Edge cases are
    handled as in `remove_repeated_passages`. Sort by occurrences to find a corpus's boilerplate.
    """
    passages = find_passages(docs.filter("doc_id IS NOT NULL"), WordAlphabet(window))
    repeats = SuffixGroups(passages, WordAlphabet(window), group_words).map(
        functools.partial(_find_repeat_nodes, window),
        "n_words long, n_occurrences long, first_doc_id long",
    )
    words = passages.distinct.selectExpr("passage", "split(string(text), ' ') AS words")
    text = F.expr("concat_ws(' ', slice(words, int(start) + 1, int(n_words))) AS text")
    return skew_join(repeats, words, "passage").select(text, *repeats.columns[-3:])


def _find_repeat_nodes(window: int, suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    nodes, _ = _build_subtrees(suffixes)
    is_repeat = nodes.is_left_diverse & (nodes.depth >= window)
    yield suffixes.rows(
        nodes.leaf[is_repeat],
        n_words=nodes.depth[is_repeat],
        n_occurrences=nodes.occurrences[is_repeat],
        first_doc_id=nodes.first_doc[is_repeat],
    )


def _find_longest_repeats(window: int, suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    """Yield the longest maximal repeats at each leaf, to be removed where `doc_id > seen_by`.

    Copies of a leaf in later documents have the longest repeat removed. Copies in its first
    document only have the longest repeat shared with an earlier document removed.
    """
    nodes, leaf_parent = _build_subtrees(suffixes)
    length = nodes.depth[
        _find_nearest_ancestors(
            nodes.parent, nodes.is_left_diverse & (nodes.depth >= window)
        )
    ]
    earlier_doc_node = nodes.parent[
        _find_nearest_ancestors(
            nodes.parent, nodes.first_doc[nodes.parent] < nodes.first_doc
        )
    ]
    match_node = np.where(
        nodes.first_doc[leaf_parent] < suffixes.first_doc,
        leaf_parent,
        earlier_doc_node[leaf_parent],
    )
    leaves = np.arange(len(leaf_parent))
    duplicated = np.flatnonzero(suffixes.copies > 1)
    yield suffixes.ranges(
        duplicated, length[leaf_parent[duplicated]], seen_by=suffixes.first_doc
    )
    yield suffixes.ranges(leaves, length[match_node], seen_by=suffixes.first_doc - 1)


def _build_subtrees(suffixes: Suffixes) -> tuple[_InternalNodes, np.ndarray]:
    """Build all buckets' subtrees under one root. Return the internal nodes and each leaf's parent.

    Each iteration adds the path of the longest suffix (the pivot) in every unfinished branch. Nodes
    are created where the other suffixes diverge from that path, and suffixes that diverge at the
    same node with the same word form a new branch.
    """
    doc_ids, doc_rank = np.unique(suffixes.first_doc, return_inverse=True)
    leaves = np.lexsort((suffixes.start - suffixes.end, suffixes.bucket))
    first, stop = find_run_bounds(suffixes.bucket[leaves])
    leaf_parent = np.full(len(leaves), _ROOT)
    paths = [
        _InternalNodes([_ROOT], [0], [0], [suffixes.copies.sum()], doc_ids[:1], [True])
    ]
    while (is_active := stop - first > 1).any():
        leaves, pivots = leaves[is_active], leaves[first[is_active]]
        depth = suffixes.common_length(leaves, pivots)
        word = suffixes.symbol_at(leaves, depth)
        # Sort each path deepest first so that running totals aggregate over subtrees.
        bottom_up = np.lexsort((word, -depth, first[is_active]))
        leaves = leaves[bottom_up]
        depth = depth[bottom_up]
        word = word[bottom_up]
        first, stop = find_run_bounds(pivots)
        # The pivot sorts first. Attach it to the deepest node created by another leaf.
        depth[first] = depth[first + 1]
        starts = find_run_starts(first, depth)
        sizes = np.diff(starts, append=len(leaves))
        last = starts + sizes - 1
        node_ids = sum(len(p.depth) for p in paths) + np.arange(len(starts))
        prev_word = suffixes.before[leaves]
        differs = (prev_word != suffixes.before[pivots]) | (prev_word == EDGE)
        min_doc_rank = np.minimum.accumulate(
            doc_rank[leaves] - first * len(doc_ids)
        ) % len(doc_ids)
        paths.append(
            _InternalNodes(
                parent=np.where(
                    last + 1 < stop[last], node_ids + 1, leaf_parent[leaves[last]]
                ),
                depth=depth[last],
                leaf=leaves[last],
                occurrences=_segmented_cumsum(suffixes.copies[leaves], first)[last],
                first_doc=doc_ids[min_doc_rank[last]],
                is_left_diverse=_segmented_cumsum(differs, first)[last] > 0,
            )
        )
        leaf_parent[leaves] = np.repeat(node_ids, sizes)
        first, stop = find_run_bounds(
            leaf_parent[leaves], np.where(word == EDGE, ~leaves, word)
        )
    return _InternalNodes(*map(np.concatenate, zip(*paths, strict=True))), leaf_parent


def _segmented_cumsum(values: np.ndarray, segment_start: np.ndarray) -> np.ndarray:
    """Return the cumulative sum within each segment, given each value's `segment_start` index."""
    sums = np.cumsum(values)
    return sums - (sums - values)[segment_start]


def _find_nearest_ancestors(parent: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return each node's nearest marked ancestor (including itself), falling back to the root."""
    nearest = np.where(is_marked, np.arange(len(parent)), parent)
    while ((next_nearest := nearest[nearest]) != nearest).any():
        nearest = next_nearest
    return nearest
