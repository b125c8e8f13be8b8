"""Find all pairs of members that share several groups, without a full self-join of each group.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which is exact. With groups ordered by
size, two members that share `n` groups must share one that is not among the `n - 1` largest of
either. Those largest groups form a member's suffix and the rest its prefix. Only prefixes generate
candidates; suffixes are probed to verify them. A very large group falls in every member's suffix,
so it costs one lookup per candidate instead of the square of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize

BLOCK_MEMBERS = 256


def find_frequent_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs (`a` < `b`) sharing at least `min_shared` groups, with the count `shared`.

    `memberships` must contain distinct (`group`, `member`) rows and is read several times.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; 1 would list all pairs of every group"
        )
    suffix_length = min_shared - 1
    pairs = _generate_candidate_pairs(
        materialize(_build_prefixes(memberships, suffix_length))
    )
    membership_lookup = memberships.selectExpr(
        "group AS probed", "member AS b", "1 AS hit"
    )
    for i in range(suffix_length):
        remaining_probes = suffix_length - i - 1
        pairs_to_probe = pairs.withColumn("probed", F.col("held")[i])
        pairs = (
            skew_join(pairs_to_probe, membership_lookup, ["probed", "b"], "left")
            .selectExpr("a", "b", "held", "shared + coalesce(hit, 0) AS shared")
            .filter(F.col("shared") + remaining_probes >= min_shared)
        )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared")


def _build_prefixes(memberships: DataFrame, suffix_length: int) -> DataFrame:
    """Return prefix memberships with each member's suffix (`held`) and its start (`cutoff`)."""
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    with_sizes = skew_join(memberships, group_sizes, "group").withColumn(
        "place", F.struct("size", "group")
    )
    # Spark also applies the row_number limit before the shuffle, so a hot member causes no skew.
    size_desc_window = Window.partitionBy("member").orderBy(
        F.desc("size"), F.desc("group")
    )
    suffixes = (
        with_sizes.withColumn("number", F.row_number().over(size_desc_window))
        .filter(F.col("number") <= suffix_length)
        .groupBy("member")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .selectExpr("member", "places[0] AS cutoff", "places.group AS held")
    )
    return (
        skew_join(with_sizes, suffixes, "member").filter("place < cutoff").drop("place")
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Generate candidate pairs and count the groups common to both prefixes.

    `a` is the member whose prefix ends first, so any other shared group is in the suffix of `a`.
    Large groups are split into blocks to distribute their candidates across tasks.
    """
    num_blocks_sql = f"int(ceil(size / {BLOCK_MEMBERS}))"
    left = prefixes.selectExpr(
        "group",
        f"pmod(hash(member), {num_blocks_sql}) AS block",
        "member AS a",
        "cutoff AS a_ends",
        "held",
    )
    right = prefixes.selectExpr(
        "group",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS block",
        "member AS b",
        "cutoff AS b_ends",
    )
    return (
        left.join(right, ["group", "block"])
        .filter("a_ends < b_ends OR (a_ends = b_ends AND a < b)")
        .groupBy("a", "b", "held")
        .agg(F.count("*").alias("shared"))
    )
