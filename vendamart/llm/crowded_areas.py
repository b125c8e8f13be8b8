"""Find all similar pairs in an area (a group of near-duplicates) that is too large for one task.

Such areas are mostly pages from one template, whose shingles do not help distinguish them. No step
introduces false negatives.

1. Replace each shingle set with its residual: the symmetric difference with the shingles found in
   most of the area's members. Two sets are similar if the weighted overlap of their residuals is at
   least the sum of their overlap thresholds (`need`).
2. Drop shingles unique to one residual, and merge those that always co-occur into one weighted
   feature (`trait`).
3. Recursively split each oversized candidate block (`cell`) by the rarest feature two members
   share. Prefix filtering (Chaudhuri et al., 2006) assigns a member only to the cells of features
   with enough suffix weight, and the member keeps only its more frequent features. Each split adds
   a little replication and yields much smaller cells.
4. When splitting would shuffle more data than it saves, partition the cell and compare the
   partitions pairwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.batches import (
    Batches,
    expand_counts,
    find_run_starts,
    rebatch_by_group,
)
from vendamart.operators.joins import find_orphans, semi_join, skew_join, union_all
from vendamart.runtime import materialize, materialize_with_metrics

# Fixed cost added to each member's feature count, which also bounds the members per partition.
_MEMBER_OVERHEAD = 200


def find_links_within_areas(
    sets_df: DataFrame, percent: int, partition_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the components that have similar members in the same area.

    `sets_df` has each member's `area`, `component` and hashed `shingles`. A task holds about twice
    `partition_size` features at a time.
    """
    members_df = _with_weighted_features(
        _compute_residuals(materialize(sets_df), percent), percent
    )
    edge_dfs = []
    while True:
        members_df = materialize(_with_cell_totals(members_df))
        # Members whose thresholds sum to <= 0 match with no shared feature, so also match `centre`.
        matches_centre = F.expr("need + least_need <= 0")
        edge_dfs.append(
            members_df.filter(matches_centre).selectExpr(
                "component AS a", "centre AS b"
            )
        )
        candidates_df = members_df.withColumn(
            "component",
            F.when(matches_centre, F.col("centre")).otherwise(F.col("component")),
        ).filter("get(traits, 0).rest >= need + least_need")
        split_cells_df, metrics = materialize_with_metrics(
            _find_cells_to_split(candidates_df, partition_size)
        )
        edge_dfs.append(
            _compare(
                _build_comparison_tiles(
                    find_orphans(candidates_df, split_cells_df, "cell"), partition_size
                )
            )
        )
        if not metrics["rows"]:
            return union_all(edge_dfs)
        members_df = _explode_prefix_features(
            semi_join(candidates_df, split_cells_df, "cell")
        ).selectExpr(
            "xxhash64(cell, trait.id) AS cell",
            "member",
            "component",
            "need - trait.weight DIV 2 AS need",
            "slice(traits, place + 2, size(traits)) AS traits",
        )


def merge_linked_components(
    labels: np.ndarray,
    thresholds: np.ndarray,
    member_ids: np.ndarray,
    feature_ids: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Assign each member the smallest label in its connected component.

    Two members are linked if the weight of their shared features is at least the sum of their
    thresholds. Feature ids must be small integers, with entries sorted by `member_ids`.
    """
    unique_labels, components = np.unique(labels, return_inverse=True)
    postings = member_ids[np.argsort(feature_ids, kind="stable")]
    counts = np.bincount(feature_ids)
    posting_offsets = np.cumsum(counts) - counts
    member_offsets = np.searchsorted(member_ids, np.arange(len(labels) + 1))
    is_pending = (
        np.bincount(member_ids, weights * (counts[feature_ids] > 1), len(labels))
        >= thresholds + thresholds.min()
    )
    while is_pending.any():
        # Members of the largest component never need to probe the inverted index themselves.
        is_eligible = is_pending & (
            components != np.bincount(components[is_pending]).argmax()
        )
        if not is_eligible[probe := is_eligible.argmax()]:
            break
        is_pending[probe] = False
        probe_slice = slice(member_offsets[probe], member_offsets[probe + 1])
        feature_idx, posting_idx = expand_counts(counts[feature_ids[probe_slice]])
        candidates = postings[
            posting_offsets[feature_ids[probe_slice]][feature_idx] + posting_idx
        ]
        overlap = np.bincount(
            candidates, weights[probe_slice][feature_idx], len(labels)
        )
        linked = np.append(
            components[overlap >= thresholds + thresholds[probe]], components[probe]
        )
        if linked.min() < linked.max():
            components[np.isin(components, linked)] = linked.min()
    return unique_labels[components]


def _compute_residuals(sets_df: DataFrame, percent: int) -> DataFrame:
    """Compute each member's residual against its area's template, and its overlap threshold.

    A template has at most twice as many shingles as its area's average member.
    """
    sizes_df = sets_df.groupBy("area").agg(F.count("*").alias("members"))
    by_shingle = sets_df.select("area", F.explode("shingles").alias("shingle")).groupBy(
        "area", "shingle"
    )
    templates_df = (
        skew_join(by_shingle.count().filter("count > 1"), sizes_df, "area")
        .filter("2 * count > members")
        .groupBy("area")
        .agg(F.collect_list("shingle").alias("template"))
    )
    added = F.array_except("shingles", "template")
    missing = F.array_except("template", "shingles")
    return materialize(
        skew_join(sets_df, templates_df, "area", "left")
        .withColumn("residue", F.coalesce(F.concat(added, missing), "shingles"))
        .selectExpr(
            "area AS cell",
            "monotonically_increasing_id() AS member",
            "component",
            f"{100 + percent}L * size(residue) - {100 - percent}L * size(shingles) AS need",
            "residue",
        )
    )


def _with_weighted_features(residuals_df: DataFrame, percent: int) -> DataFrame:
    """Add each member's features (`traits`), rarest first, with weight and suffix sum (`rest`)."""
    entries_df = residuals_df.select(
        "cell", "member", F.explode("residue").alias("shingle")
    )
    shared_df = (
        entries_df.groupBy("cell", "shingle")
        .agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("member")).alias("id"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("member").orderBy(F.desc("holders"), "id")
    features_df = (
        skew_join(entries_df, shared_df, ["cell", "shingle"])
        .groupBy("member", "holders", "id")
        .agg((F.count("*") * 2 * (100 + percent)).alias("weight"))
        .withColumn("rest", F.sum("weight").over(frequency_window))
        .groupBy("member")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rest, id, weight)), false) AS traits"
            )
        )
    )
    return residuals_df.drop("residue").join(features_df, "member", "left")


def _with_cell_totals(members_df: DataFrame) -> DataFrame:
    """Keep the members of cells with multiple components and add per-cell aggregates.

    `least_need` is the cell's lowest threshold, and `centre` is the component that has it.
    """
    cells_df = members_df.groupBy("cell").agg(
        F.min("need").alias("least_need"),
        F.min_by("component", "need").alias("centre"),
        _has_multiple_components(),
    )
    return skew_join(members_df, cells_df.filter("is_mixed").drop("is_mixed"), "cell")


def _explode_prefix_features(members_df: DataFrame) -> DataFrame:
    exploded_df = members_df.select("*", F.posexplode("traits").alias("place", "trait"))
    return exploded_df.filter("trait.rest >= need + least_need")


def _find_cells_to_split(members_df: DataFrame, partition_size: int) -> DataFrame:
    """Return the cells larger than one partition for which splitting reduces replication."""
    replication_cost = F.col("load") * F.ceil(F.col("load") / partition_size)
    oversized_df = (
        members_df.groupBy("cell")
        .agg(_total_load())
        .filter(F.col("load") > partition_size)
    )
    split_costs_df = (
        _explode_prefix_features(semi_join(members_df, oversized_df, "cell"))
        .groupBy("cell", "trait.id")
        .agg(_total_load("size(traits) - place - 1"), _has_multiple_components())
        .groupBy("cell")
        .agg(
            F.sum(
                F.when(F.col("is_mixed"), replication_cost).otherwise(F.col("load"))
            ).alias("if_divided")
        )
    )
    return (
        oversized_df.join(split_costs_df, "cell")
        .filter(F.col("if_divided") < replication_cost)
        .select("cell")
    )


def _total_load(feature_count_expr: str = "size(traits)") -> Column:
    return F.sum(F.expr(feature_count_expr) + _MEMBER_OVERHEAD).alias("load")


def _has_multiple_components() -> Column:
    return F.expr("min(component) < max(component) AS is_mixed")


def _build_comparison_tiles(members_df: DataFrame, partition_size: int) -> DataFrame:
    """Build tiles covering all member pairs in a cell, except within its largest component."""
    layout_df = (
        members_df.groupBy("cell", "component")
        .agg(_total_load())
        .groupBy("cell")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("largest"),
            F.ceil(F.max("load") / partition_size).alias("inner_parts"),
            F.ceil((F.sum("load") - F.max("load")) / partition_size).alias(
                "outer_parts"
            ),
        )
        .filter("outer_parts > 0")
    )
    in_largest = F.col("component") == F.col("largest")
    member_hash = F.xxhash64("member")
    outer_parts = F.col("outer_parts")
    total_parts = F.col("outer_parts") + F.col("inner_parts")
    part_id = F.when(
        in_largest, outer_parts + F.pmod(member_hash, "inner_parts")
    ).otherwise(F.pmod(member_hash, outer_parts))
    num_partners = F.when(in_largest, outer_parts).otherwise(total_parts)
    tile_id = F.least("own", "partner") * total_parts + F.greatest("own", "partner")
    return (
        skew_join(members_df, layout_df, "cell")
        .withColumn("own", part_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select("cell", tile_id.alias("tile"), "component", "need", "traits")
    )


def _compare(tiles_df: DataFrame) -> DataFrame:
    def find_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "route"):
            labels = batch["component"].to_numpy()
            thresholds = batch["need"].to_numpy()
            starts = find_run_starts(
                batch["cell"].to_numpy(), batch["route"].to_numpy()
            )
            merged = []
            for start, stop in itertools.pairwise([*starts, len(labels)]):
                features = batch["traits"][start:stop]
                _, ids, weights = features.flatten().flatten()
                entries = (
                    pc.list_parent_indices(features),
                    ids.dictionary_encode().indices,
                    weights,
                )
                arrays = (column.to_numpy() for column in entries)
                merged.append(
                    merge_linked_components(
                        labels[start:stop], thresholds[start:stop], *arrays
                    )
                )
            yield pa.record_batch({"a": labels, "b": np.concatenate(merged)})

    partitioned_df = tiles_df.withColumn(
        "route", F.xxhash64("cell", "tile")
    ).repartition("route")
    return partitioned_df.sortWithinPartitions("route", "cell").mapInArrow(
        find_edges, "a long, b long"
    )
