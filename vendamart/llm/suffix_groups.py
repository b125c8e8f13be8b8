"""Partition passage suffixes by variable-length prefix into groups that fit in memory.

A suffix is represented by its position in a passage and shuffled as part of a run of consecutive
positions. A passage is sent to a group once, however many of its suffixes belong there, so suffix
text is never materialized.

1. Runs are keyed by their anchor, which co-locates all suffixes that begin with the same window.
   Each key is assigned to the group of its leader: the longest passage that contains the key.
2. If a leader's followers (the other passages in its group) do not fit in memory, each prefix is
   extended to one symbol past the point where it diverges from the leader. The extended prefixes
   become new keys with their own leaders, and this repeats until every group fits.
3. The text shared with the leader up to those points is the trunk. It consists of slices of the
   leader, so all followers that diverge at the same position are aggregated into one weighted cell.

Every repeat of at least one window thus appears in exactly one group, with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.batches import (
    Batches,
    expand_counts,
    extend_hashes,
    hash_windows,
    merge_ranges,
    find_run_starts,
    slice_batches,
    rebatch_by_group,
)
from vendamart.llm.extensions import LongestCommonExtensions
from vendamart.llm.passages import Alphabet, Passages, find_anchor_runs
from vendamart.operators.joins import find_orphans, semi_join, skew_join, union_all
from vendamart.runtime import materialize, materialize_with_metrics

# Sentinel before a piece's first symbol and after its last. Treated as unequal even to itself.
EDGE = -1

# A run holds the suffixes starting in [`start`, `stop`) of a piece: a whole passage or, if `cell`
# is not 0, its slice from `begin` to `end`. `lead` is the anchor's position in the leader.
_RUN_COLUMNS = (
    "key",
    "start",
    "stop",
    "anchor",
    "lead",
    "cell",
    "begin",
    "end",
    "copies",
    "first_doc",
)
_SLICE_SYMBOLS = 2**18


class Suffixes(NamedTuple):
    """Suffixes that can begin a maximal repeat, from a batch of complete groups, sorted by bucket.

    A bucket holds the suffixes that begin with the same window, provided they are not all preceded
    by the same symbol. `start`, `end` and the passage's `origin` are offsets into `text`. A suffix
    represents `copies` occurrences, the first in `first_doc`. `piece` is its row index in `pieces`.
    """

    text: LongestCommonExtensions
    bucket: np.ndarray
    start: np.ndarray
    end: np.ndarray
    origin: np.ndarray
    before: np.ndarray
    copies: np.ndarray
    first_doc: np.ndarray
    piece: np.ndarray
    pieces: pa.RecordBatch

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each pair of suffixes."""
        left_start = self.start[left]
        right_start = self.start[right]
        limit = np.minimum(self.end[left] - left_start, self.end[right] - right_start)
        return self.text.forwards(left_start, right_start, limit)

    def symbol_at(self, indices: np.ndarray, depth: np.ndarray) -> np.ndarray:
        pos = self.start[indices] + depth
        return np.where(
            pos < self.end[indices], self.text.symbols.take(pos, mode="clip"), EDGE
        )

    def rows(
        self, indices: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build rows for `SuffixGroups.locate`: each suffix's start position, plus `columns`."""
        piece_keys = {
            name: self.pieces[name].take(self.piece[indices])
            for name in ("passage", "cell")
        }
        return pa.record_batch(
            piece_keys | {"start": self.start[indices] - self.origin[indices]} | columns
        )

    def ranges(
        self, indices: np.ndarray, length: np.ndarray, **suffix_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build `rows` for prefixes of the given `length`, merging those that touch within a piece.

        `suffix_columns` are extra columns with one value per suffix, constant within each piece.
        """
        indices, length = indices[length > 0], length[length > 0]
        start = self.start[indices]
        first, stop = merge_ranges(self.piece[indices], start, start + length)
        columns = {
            name: values[indices[first]] for name, values in suffix_columns.items()
        }
        return self.rows(indices[first], length=stop - start[first], **columns)


class SuffixGroups:
    """The suffixes of `passages` in groups of about `capacity` symbols, excluding the leader's."""

    def __init__(self, passages: Passages, alphabet: Alphabet, capacity: int):
        self._passages = passages
        self._alphabet = alphabet
        self._capacity = capacity
        self._seats: list[DataFrame] = []
        texts = passages.distinct
        # Maps each piece to the passages that contain it (`holder`) and its offset there (`shift`).
        self._holders = [
            texts.selectExpr("passage", "0L cell", "passage holder", "0L shift")
        ]
        runs = materialize(_build_initial_runs(texts, alphabet))
        while (oversized := self._seat(runs)) is not None:
            texts = materialize(
                semi_join(texts, oversized.select("passage").distinct(), "passage")
            )
            branch_points = materialize(_find_branch_points(oversized, texts, alphabet))
            self._seat_trunk(branch_points)
            runs = _extend_runs(branch_points)

    def map(
        self, func: Callable[[Suffixes], Iterable[pa.RecordBatch]], extra_schema: str
    ) -> DataFrame:
        """Apply `func` to all groups. It must yield `Suffixes.rows` with `extra_schema` columns."""
        alphabet = self._alphabet

        def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for groups in _load_groups(batches, alphabet):
                if len((suffixes := groups.suffixes()).start):
                    yield from func(suffixes)

        group_texts = _gather_group_texts(
            union_all(self._seats), self._passages.distinct
        )
        return group_texts.mapInArrow(
            process_partition, f"passage binary, cell long, start long, {extra_schema}"
        )

    def locate(self, matches: DataFrame) -> DataFrame:
        """Expand `map` output to one row per copy, with its `doc_id`, `version` and `start`."""
        return self._in_documents(self._held(matches))

    def locate_ranges(self, ranges: DataFrame) -> DataFrame:
        """Like `locate`, for `Suffixes.ranges`. Merges each passage's ranges before the fan-out."""
        group_keys = [
            "holder",
            *ranges.drop("passage", "cell", "start", "length").columns,
        ]
        window_spec = Window.partitionBy(*group_keys).orderBy("start", "length")
        stop = F.col("start") + F.col("length")
        prev_max_stop = F.max(stop).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._in_documents(
            self._held(ranges)
            .withColumn(
                "union", F.count_if(F.col("start") > prev_max_stop).over(window_spec)
            )
            .groupBy(*group_keys, "union")
            .agg(
                F.min("start").alias("start"),
                (F.max(stop) - F.min("start")).alias("length"),
            )
        )

    def _held(self, matches: DataFrame) -> DataFrame:
        joined = skew_join(union_all(self._holders), matches, ["passage", "cell"])
        return joined.withColumn("start", F.expr("start + shift")).drop(
            "passage", "cell", "shift"
        )

    def _in_documents(self, passage_matches: DataFrame) -> DataFrame:
        locations = self._passages.places.withColumnRenamed("passage", "holder")
        located = skew_join(locations, passage_matches, "holder")
        return located.withColumn("start", F.expr("start + offset")).drop(
            "holder", "offset"
        )

    def _seat(self, runs: DataFrame) -> DataFrame | None:
        """Assign runs to groups and store the assignments of groups that fit in memory.

        Returns the oversized groups, split into hash partitions that each include the leader, or
        None if every group fits.
        """
        longest = F.max(F.struct("end", "passage", F.expr("-anchor AS lead"))).alias(
            "longest"
        )
        leaders = runs.groupBy("key").agg(longest)
        assignments = materialize(
            skew_join(runs, leaders, "key")
            .selectExpr(
                "*",
                "longest.passage leader",
                "-longest.lead lead",
                "0L cell",
                "0L begin",
            )
            .groupBy("leader", "passage")
            .agg(F.max("end").alias("load"), _collect_runs())
        )
        follower_load = F.sum("load") - F.max("load")
        n_parts = F.ceil(
            follower_load / F.greatest(F.max("load"), F.lit(self._capacity))
        ).alias("parts")
        oversized, metrics = materialize_with_metrics(
            assignments.groupBy("leader").agg(n_parts).filter("parts > 1")
        )
        within_capacity = find_orphans(assignments, oversized, "leader")
        self._seats.append(
            within_capacity.selectExpr(
                "xxhash64(leader) group", "passage", "load", "runs"
            )
        )
        if not metrics["rows"]:
            return None
        salted = skew_join(assignments, oversized, "leader").selectExpr(
            "xxhash64(leader, pmod(xxhash64(passage), parts)) AS group",
            "passage",
            "load",
            "runs",
        )
        leader_replicas = oversized.selectExpr(
            "leader", "explode(sequence(0, parts - 1)) AS part"
        ).selectExpr(
            "xxhash64(leader, part) AS group", "leader AS passage", "0L AS load"
        )
        return salted.unionByName(leader_replicas, allowMissingColumns=True)

    def _seat_trunk(self, branch_points: DataFrame) -> None:
        """Truncate trunk suffixes at their branch points, aggregate them and assign them groups."""
        shift = F.col("anchor") - F.col("lead")
        bounds = {
            "start": F.greatest("start", "joins") - shift,
            "stop": F.least("stop", F.col("leaves") - self._alphabet.window + 1)
            - shift,
            "begin": F.col("joins") - shift,
            "end": F.col("leaves") - shift,
        }
        trunk_runs = (
            branch_points.withColumns(
                bounds | {"shift": shift, "anchor": F.col("lead")}
            )
            .filter("start < stop")
            .withColumn("cell", F.xxhash64("key", *bounds))
            .withColumnsRenamed({"passage": "holder", "leader": "passage"})
        )
        self._holders.append(trunk_runs.select("passage", "cell", "holder", "shift"))
        cells = trunk_runs.groupBy("passage", *_RUN_COLUMNS[:-2]).agg(
            F.sum("copies").alias("copies"), F.min("first_doc").alias("first_doc")
        )
        n_suffixes = F.expr("sum(stop - start)")
        capacity = F.greatest(F.max("end"), F.lit(self._capacity))
        part_counts = cells.groupBy("passage").agg(
            F.ceil(n_suffixes / capacity).alias("parts")
        )
        self._seats.append(
            skew_join(cells, part_counts, "passage")
            .groupBy(F.expr("xxhash64(passage, pmod(key, parts)) AS group"), "passage")
            .agg((n_suffixes + F.max("end")).alias("load"), _collect_runs())
        )


def _collect_runs() -> Column:
    return F.collect_list(F.struct(*_RUN_COLUMNS)).alias("runs")


def _build_initial_runs(texts: DataFrame, alphabet: Alphabet) -> DataFrame:
    passthrough = ("passage", "size", "copies", "first_doc")

    def extract_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, alphabet.slice_bytes):
            row_idx, *run_arrays = find_anchor_runs(batch, alphabet)
            run_columns = dict(
                zip(("start", "stop", "anchor", "key"), run_arrays, strict=True)
            )
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in passthrough} | run_columns
            )

    passthrough_schema = texts.select(*passthrough).schema.toDDL()
    schema = f"{passthrough_schema}, start long, stop long, anchor long, key long"
    return texts.mapInArrow(extract_runs, schema).withColumnRenamed("size", "end")


def _find_branch_points(
    assignments: DataFrame, texts: DataFrame, alphabet: Alphabet
) -> DataFrame:
    def compare(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (groups.branchings() for groups in _load_groups(batches, alphabet))

    long_fields = ", ".join(
        f"{name} long" for name in (*_RUN_COLUMNS, "joins", "before", "leaves", "after")
    )
    return _gather_group_texts(assignments, texts).mapInArrow(
        compare, f"leader binary, passage binary, {long_fields}"
    )


def _extend_runs(branch_points: DataFrame) -> DataFrame:
    """Re-key the runs that start before their match with the leader or diverge after it."""
    split_expr = """inline(array(
        struct(xxhash64(key, joins - 1 - anchor, before) AS key, start, least(stop, joins) AS stop),
        struct(
            xxhash64(key, leaves - anchor, after) AS key,
            greatest(start, joins) AS start,
            if(leaves < end, stop, 0) AS stop)))"""
    passthrough = ("passage", "end", "copies", "first_doc", "anchor")
    return branch_points.selectExpr(*passthrough, split_expr).filter("start < stop")


def _gather_group_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join assignments to their texts and partition by group. A leader without runs sorts first."""
    with_texts = assignments.join(texts.select("passage", "size", "text"), "passage")
    return with_texts.repartition("group").sortWithinPartitions("group", "load")


def _load_groups(batches: Batches, alphabet: Alphabet) -> Iterator[_GroupBatch]:
    def get_row_sizes(batch: pa.RecordBatch) -> pa.Array:
        return pc.max_element_wise(batch["load"], batch["size"])

    for assignments in rebatch_by_group(
        slice_batches(batches, _SLICE_SYMBOLS, get_row_sizes), "group"
    ):
        yield _GroupBatch(assignments, alphabet)


class _GroupBatch:
    """A batch of complete groups within a task, with their passages concatenated into one text."""

    def __init__(self, assignments: pa.RecordBatch, alphabet: Alphabet):
        self._seats = assignments
        self._window = alphabet.window
        self._hashes, counts = alphabet.hashed(alphabet.split(assignments))
        self._text = LongestCommonExtensions(self._hashes)
        self._origins = np.cumsum(counts) - counts
        self._seat = pc.list_parent_indices(assignments["runs"]).to_numpy()
        fields = (field.to_numpy() for field in assignments["runs"].flatten().flatten())
        self._runs = dict(zip(_RUN_COLUMNS, fields, strict=True))

    def branchings(self) -> pa.RecordBatch:
        """Return each run with the bounds of its match with the leader and the adjacent symbols.

        The match spans [`joins`, `leaves`), between the symbols `before` and `after`.
        """
        runs = self._runs
        text = self._text
        origin = self._origins[self._seat]
        groups = self._seats["group"].to_numpy()
        leader = np.searchsorted(groups, groups[self._seat])
        anchor = origin + runs["anchor"]
        leader_anchor = self._origins[leader] + runs["lead"]
        leader_remaining = self._seats["size"].to_numpy()[leader] - runs["lead"]
        # There is no need to match further back than one symbol before the run's first suffix.
        max_lookback = np.minimum(
            runs["anchor"] - np.maximum(runs["start"] - 1, 0), runs["lead"]
        )
        match_start = anchor - text.backwards(anchor, leader_anchor, max_lookback)
        match_end = anchor + text.forwards(
            anchor,
            leader_anchor,
            np.minimum(runs["end"] - runs["anchor"], leader_remaining),
        )
        return pa.record_batch(
            {
                "leader": self._seats["passage"].take(leader),
                "passage": self._seats["passage"].take(self._seat),
                **runs,
                "joins": match_start - origin,
                "before": text.symbols.take(match_start - 1, mode="clip"),
                "leaves": match_end - origin,
                "after": text.symbols.take(match_end, mode="clip"),
            }
        )

    def suffixes(self) -> Suffixes:
        runs = self._runs
        origins = self._origins[self._seat]
        run, offset = expand_counts(runs["stop"] - runs["start"])
        start = (origins + runs["start"])[run] + offset
        window_hashes = hash_windows(self._hashes, self._window)[start]
        bucket = extend_hashes(window_hashes, runs["key"].view(np.uint64)[run])
        order = np.argsort(bucket)
        run = run[order]
        start = start[order]
        bucket = bucket[order]
        is_piece_start = start == (origins + runs["begin"])[run]
        prev_symbol = np.where(is_piece_start, EDGE, self._text.symbols[start - 1])
        bucket_starts = find_run_starts(bucket)
        min_prev = np.minimum.reduceat(prev_symbol, bucket_starts)
        max_prev = np.maximum.reduceat(prev_symbol, bucket_starts)
        is_left_diverse = np.repeat(
            (min_prev < max_prev) | (min_prev == EDGE),
            np.diff(bucket_starts, append=len(run)),
        )
        # A piece with multiple copies is itself a repeat, so its first suffix is listed twice.
        is_duplicated = (prev_symbol == EDGE) & (runs["copies"] > 1)[run]
        selected, is_extra_entry = expand_counts(
            is_left_diverse.astype(np.int64) + is_duplicated
        )
        run = run[selected]
        pieces, piece_idx = np.unique(
            np.stack([self._seat, runs["cell"]]), return_inverse=True, axis=1
        )
        return Suffixes(
            text=self._text,
            bucket=bucket[selected],
            start=start[selected],
            end=(origins + runs["end"])[run],
            origin=origins[run],
            before=prev_symbol[selected],
            copies=np.where(is_extra_entry, 0, runs["copies"][run]),
            first_doc=runs["first_doc"][run],
            piece=piece_idx[run],
            pieces=pa.record_batch(
                {"passage": self._seats["passage"].take(pieces[0]), "cell": pieces[1]}
            ),
        )
