"""Build a prefix trie of conversations and compute subtree totals by time-forward processing.

Conversations that begin with the same turns share a path, and training or serving needs to encode
that path only once. The trie shows where they branch and how much each branch saves.

Time-forward processing (Chiang et al., 1995) avoids holding the tree in memory. Spark sorts the
nodes in reverse level order, and each node pops its children's totals from a priority queue and
pushes its own for its parent. This sweep runs within each shard and then across the shard roots.

A node's weight is the total number of turns in its conversations from that node onward. The trie is
split into shards where the weight crosses a multiple of the shard size (Gazit, Miller and Teng,
1988). Regardless of the trie's shape, each shard is then either a complete subtree (in the fringe)
or a linear chain (in the trunk). No shard has more nodes than the shard size, and the number of
chains is at most twice the total number of turns divided by the shard size.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.corpus import shuffle_cleanup, map_sorted_partition_rows
from vendamart.llm.spilling_queue import SpillingQueue
from vendamart.llm.turns import number_turns, turn_digest
from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize, materialize_with_metrics, new_scratch_path

NODE = ("conv_id", "depth")

_BLOCK_TURNS = 4096
_HASH_COLUMNS = ("high", "low")
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
# Input and output columns of a sweep: a node, the parent that receives its totals, and the totals.
_SWEEP_COLUMNS = (
    "shard",
    *NODE,
    "parent_conv_id",
    "parent_depth",
    "is_top",
    "n_convs",
    *_TOTAL_COLUMNS,
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by `conv_id` (smallest member id) and `depth` (turn count).

    `nodes` has `parent_conv_id` (null for the root), `n_convs`, `n_children` and the subtree totals
    `n_leaves` and `saved_bytes`. Each turn saves its size in UTF-8 bytes times `n_convs - 1`.
    `labels` has the `role` and `text` of the last turn of each non-root node. `ends` maps each
    conversation (`member`) to its terminal node.
    """

    nodes: DataFrame
    labels: DataFrame
    ends: DataFrame


def build_prefix_trie(
    df: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int | None = None,
    spill_threshold: int = 100_000,
) -> PrefixTrie:
    """Build a trie from rows of `conv_id`, `turn`, `role` and `text`, ordered by `number_turns`.

    `conversations` may supply additional `conv_id` values; those with no turns end at the root.
    `turns_per_shard` defaults to the square root of the total turn count, which balances the sweep
    across shards with the sweeps within them. Each queue spills at `spill_threshold` entries.
    Neither setting affects the result.

    Turns are equal if their role and full text match, treating null as empty. Duplicate rows count
    as separate turns. Extra columns and rows with a null id are ignored. If there are no
    conversations, the trie has no root.
    """
    with shuffle_cleanup(df.sparkSession):
        turns = number_turns(df)
        conv_ids = turns.select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
        prefixes, metrics = materialize_with_metrics(
            _hash_prefixes(turns, conv_ids.distinct())
        )
        node_members = materialize(
            _assign_nodes_and_tiers(
                prefixes, turns_per_shard or math.isqrt(metrics["rows"]) + 1
            )
        )
        nodes = _with_subtree_totals(
            materialize(_build_nodes(node_members)), spill_threshold
        )
    turn_labels = turns.selectExpr("conv_id", "position + 1 AS depth", "role", "text")
    return PrefixTrie(
        nodes=nodes.select(*NODE, "parent_conv_id", "n_convs", *_TOTAL_COLUMNS),
        labels=turn_labels.join(nodes, list(NODE), "left_semi"),
        ends=node_members.filter("turns_left = 0").select(*NODE, "member"),
    )


def _hash_prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per conversation and depth, with a 128-bit hash of the prefix in `path`.

    A prefix hash is the XOR of its turn hashes, which include their depths. It can therefore be
    computed as a running aggregate, first within blocks of turns and then across blocks.
    """
    roots = conv_ids.selectExpr(
        "conv_id", "0L AS depth", "0 AS bytes", "0L AS high", "0L AS low"
    )
    turn_hashes = turns.select(
        "conv_id",
        (F.col("position") + 1).alias("depth"),
        F.octet_length("text").alias("bytes"),
        *(
            F.xxhash64(F.lit(hash_col), "position", turn_digest()).alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
    )
    hashed = materialize(
        turn_hashes.union(roots).withColumn(
            "block", F.expr(f"depth DIV {_BLOCK_TURNS}")
        )
    )
    conv_window = Window.partitionBy("conv_id")
    prior_blocks_window = conv_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.max(F.max("depth")).over(conv_window).alias("length"),
        *(
            F.bit_xor(F.bit_xor(h)).over(prior_blocks_window).alias(f"{h}_before")
            for h in _HASH_COLUMNS
        ),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    prefix_hash_cols = (
        F.bit_xor(hash_col)
        .over(block_window)
        .bitwiseXOR(F.zeroifnull(f"{hash_col}_before"))
        .alias(hash_col)
        for hash_col in _HASH_COLUMNS
    )
    return hashed.join(blocks, ["conv_id", "block"]).select(
        F.col("conv_id").alias("member"),
        "depth",
        "bytes",
        F.expr("length - depth AS turns_left"),
        F.struct(*prefix_hash_cols).alias("path"),
    )


def _assign_nodes_and_tiers(prefixes: DataFrame, turns_per_shard: int) -> DataFrame:
    """Join each prefix to its node and the node's `tier` (weight floor-divided by shard size)."""
    nodes = prefixes.groupBy("path").agg(
        F.min("member").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.expr("bigint(max(turns_left) = 0) AS n_leaves"),
        F.expr(f"sum(turns_left + 1) DIV {turns_per_shard:d} AS tier"),
    )
    return skew_join(prefixes, nodes, "path").drop("path")


def _build_nodes(node_members: DataFrame) -> DataFrame:
    """Return each node with its own contribution to the totals, its parent and shard root (`top`).

    The parent and shard root both lie on the path of the node's smallest member. The part of that
    path within one tier is never longer than the shard size.
    """
    parents = node_members.selectExpr(
        "member", "depth + 1 AS depth", "conv_id AS parent_conv_id"
    )
    shard_root = F.first(F.struct(*NODE)).over(
        Window.partitionBy("member", "tier").orderBy("depth")
    )
    return (
        node_members.withColumn("top", shard_root)
        .filter("member = conv_id")
        .join(parents, ["member", "depth"], "left")
        .withColumns(
            {
                "shard": F.xxhash64("top"),
                "is_top": F.expr("depth = top.depth"),
                "parent_depth": F.col("depth") - 1,
                "n_children": F.lit(0).cast("long"),
                "saved_bytes": F.expr("(n_convs - 1) * bytes"),
            }
        )
        .select(*_SWEEP_COLUMNS, "top", "tier")
    )


def _with_subtree_totals(nodes: DataFrame, spill_threshold: int) -> DataFrame:
    """Compute subtree totals within fringe shards, then across chain roots, then within chains."""
    spill_path = new_scratch_path(nodes.sparkSession, "queue")
    accumulate = functools.partial(
        _accumulate_subtree_totals, spill_path, spill_threshold
    )

    def sweep_shards(df: DataFrame) -> DataFrame:
        df = df.select(*_SWEEP_COLUMNS)
        sort_cols = [F.desc("depth"), "conv_id"]
        return materialize(
            map_sorted_partition_rows(
                df, ["shard"], sort_cols, accumulate, df.schema.toDDL()
            )
        )

    fringe = sweep_shards(nodes.filter("tier = 0"))
    trunk = materialize(
        _add_child_shard_totals(nodes.filter("tier > 0"), fringe.filter("is_top"))
    )
    chain_totals = sweep_shards(_contract_chains(trunk)).select(*NODE, *_TOTAL_COLUMNS)
    chain_roots = trunk.drop(*_TOTAL_COLUMNS).join(chain_totals, list(NODE))
    return fringe.union(sweep_shards(_add_child_shard_totals(trunk, chain_roots)))


def _contract_chains(trunk: DataFrame) -> DataFrame:
    """Contract each chain into one node with its summed totals, and put all nodes in one shard."""
    parent_chains = trunk.selectExpr(
        "conv_id AS parent_conv_id", "depth AS parent_depth", "top AS above"
    )
    return (
        trunk.groupBy("top")
        .agg(
            F.min_by("parent_conv_id", "depth").alias("parent_conv_id"),
            F.min("parent_depth").alias("parent_depth"),
            F.max("n_convs").alias("n_convs"),
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        )
        .join(parent_chains, ["parent_conv_id", "parent_depth"], "left")
        .selectExpr(
            "0L AS shard",
            "top.*",
            "above.conv_id AS parent_conv_id",
            "above.depth AS parent_depth",
            "above IS NULL AS is_top",
            "n_convs",
            *_TOTAL_COLUMNS,
        )
    )


def _add_child_shard_totals(nodes: DataFrame, shard_roots: DataFrame) -> DataFrame:
    """Add the final totals of each child shard's root to its parent node."""
    child_totals = shard_roots.groupBy(
        F.expr("parent_conv_id AS conv_id"), F.expr("parent_depth AS depth")
    ).agg(
        F.count("*").alias("more_n_children"),
        *(F.sum(name).alias(f"more_{name}") for name in _TOTAL_COLUMNS[1:]),
    )
    updated_totals = {
        name: F.col(name) + F.zeroifnull(f"more_{name}") for name in _TOTAL_COLUMNS
    }
    return (
        nodes.join(child_totals, list(NODE), "left")
        .withColumns(updated_totals)
        .select(*nodes.columns)
    )


def _accumulate_subtree_totals(
    spill_path: str, spill_threshold: int, nodes: Iterable[tuple]
) -> Iterator[tuple]:
    """Roll up per-node values into subtree totals. Queue entries use the parent's sort key."""
    queue = SpillingQueue(spill_path, spill_threshold)
    for *node, n_children, n_leaves, saved_bytes in nodes:
        shard, conv_id, depth, parent_conv_id, parent_depth, is_shard_root, _ = node
        for *_, child_leaves, child_saved_bytes in queue.pop_below(
            (shard, -depth, conv_id + 1)
        ):
            n_children += 1
            n_leaves += child_leaves
            saved_bytes += child_saved_bytes
        if not is_shard_root:
            queue.push((shard, -parent_depth, parent_conv_id, n_leaves, saved_bytes))
        yield *node, n_children, n_leaves, saved_bytes
