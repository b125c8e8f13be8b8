"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target word count is first filled with full copies of all its documents. The remainder is
a fixed-size sample from each stratum (a length class of the source), weighted toward longer
documents. Documents are ranked by random odds divided by inclusion odds, and the lowest ranks are
selected. Lengths within a stratum differ by less than a factor of two, so fixing the sample size
nearly fixes the word count too.

The result is one cutoff rank per stratum. It is computed from a histogram of the ranks, so no task
sorts a whole source. Applying it shuffles no text unless the strata are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.corpus import text_or_empty, split_words
from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixConfig:
    """Sizes the mix at `share` times the corpus word count, with `max_copies` per document at most."""

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0


def assign_cyclic_weights(
    docs_df: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in name order with nulls last."""
    indexed_df = materialize(
        docs_df.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .selectExpr(
            "source",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS id",
        )
    )
    # Ids are consecutive only within a partition. Closing the gaps needs one row per partition.
    offset = F.sum(F.count("*")).over(Window.orderBy("task")) - F.max("id") - 1
    offsets_df = indexed_df.groupBy("task").agg(offset.alias("shift"))
    cycle_idx = ((F.col("id") + F.col("shift")) % len(cycle)).cast("int")
    weight = F.array(*map(F.lit, cycle))[cycle_idx]
    return indexed_df.join(offsets_df, "task").select("source", weight.alias("weight"))


def plan_mix(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` per row.

    Sizes are word counts. The mix is allocated by the `weight` column of `weights_df`. A target is
    capped at `max_copies` times the source size, and the excess is redistributed by weight.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words get zero copies. Randomness depends only on id and seed, so reruns are deterministic, and
    rows with the same id (including null), source and size are selected or dropped together.
    """
    return _with_copies(docs_df, weights_df, config).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each document by the number of `copies` that `plan_mix` assigns it."""
    repeated = F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias(
        "row"
    )
    return _with_copies(docs_df, weights_df, config).select(repeated).select("row.*")


def _with_copies(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    length_class = F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    # `explode` stops the optimizer from recomputing the word count for each use of `size`.
    word_count = F.explode(F.array(F.size(split_words(text_or_empty())).cast("long")))
    stratified_df = docs_df.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
    ).withColumn("stratum", F.struct("source", length_class.alias("length_class")))
    population_df = materialize(stratified_df.select("doc_id", "size", "stratum"))
    strata_df = materialize(_allocate_strata(population_df, weights_df, config))
    rank = _pareto_rank(config.seed)
    plan_df = materialize(
        strata_df.join(
            _compute_rank_cutoffs(population_df, strata_df, rank), "stratum", "left"
        )
    )
    is_sampled = F.when(F.col("drawn") > 0, rank <= F.col("cutoff")).otherwise(False)
    return skew_join(stratified_df, plan_df, "stratum").withColumn(
        "copies", F.col("certain") + is_sampled.cast("long")
    )


def _allocate_strata(
    population_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute per-stratum totals, source target, full copies (`certain`) and sample size (`drawn`)."""
    strata_df = materialize(
        population_df.groupBy("stratum")
        .agg(
            F.count("*").alias("documents"),
            F.sum("size").alias("words"),
            F.sum(F.expr("CAST(size * size AS DECIMAL(28))"))
            .cast("double")
            .alias("squares"),
        )
        .withColumn("origin", F.struct("stratum.source"))
    )
    plan_df = strata_df.join(
        _compute_source_targets(strata_df, weights_df, config), "origin"
    ).withColumns({"certain": F.lit(0).cast("long"), "drawn": F.lit(0).cast("long")})
    return plan_df.groupBy("origin").applyInArrow(_allocate_source, plan_df.schema)


def _compute_source_targets(
    strata_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target word count, proportional to weight up to its cap."""
    source_weights_df = (
        weights_df.filter("weight > 0")
        .groupBy(
            F.struct(F.col("source").cast("string").alias("source")).alias("origin")
        )
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sizes_df = strata_df.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources_df, metrics = materialize_with_metrics(
        sizes_df.join(source_weights_df, "origin", "left").fillna(0.0, "weight"),
        words=F.sum("source_size"),
    )
    cap = F.col("source_size") * config.max_copies
    words_per_weight = _solve_words_per_weight(
        sources_df, cap, (metrics["words"] or 0) * config.share
    )
    target = F.least(cap, F.col("weight") * words_per_weight)
    return sources_df.select("origin", "source_size", target.alias("target"))


def _solve_words_per_weight(
    sources_df: DataFrame, cap: Column, target_words: float
) -> float:
    """Solve for the words allocated per unit of weight by water-filling.

    Redistributes the excess of capped sources until no more reach their cap. Each iteration is one
    aggregation and one step of Newton's method, so a few are enough even for many sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (target_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (target_words - capped_words) / uncapped_weight


def _allocate_source(strata: pa.Table) -> pa.Table:
    """Allocate sample sizes in descending length class order, carrying rounding error forward."""
    rows = sorted(strata.to_pylist(), key=lambda row: -row["stratum"]["length_class"])
    word_deficit = 0.0
    for row in (row for row in rows if row["words"]):
        num_docs, words = row["documents"], row["words"]
        full_copies, remainder = divmod(row["target"] / row["source_size"], 1)
        word_deficit += remainder * words
        # Sampling a fraction f yields f * words + min(f, 1 - f) * length_bias words on average.
        length_bias = row["squares"] * num_docs / words - words
        fraction = max(
            word_deficit / (words + length_bias),
            (word_deficit - length_bias) / (words - length_bias),
        )
        sample_size = min(max(round(fraction * num_docs), 0), num_docs)
        word_deficit -= (
            sample_size * words + min(sample_size, num_docs - sample_size) * length_bias
        ) / num_docs
        row.update(
            certain=int(full_copies) + sample_size // num_docs,
            drawn=sample_size % num_docs,
        )
    return pa.Table.from_pylist(rows, strata.schema)


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _pareto_rank(seed: int) -> Column:
    """Return the Pareto ranking variable: random odds divided by inclusion odds.

    A stratum's inclusion probabilities sum to its sample size. They are proportional to length for
    sampling fractions up to one half, and flatten beyond that so that none reaches 1.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    fraction = F.col("drawn") / F.col("documents")
    relative_length = F.try_divide(
        F.col("size") * F.col("documents").cast("double"), "words"
    )
    inclusion_prob = fraction + F.least(fraction, 1 - fraction) * (relative_length - 1)
    return F.try_divide(_odds(uniform), _odds(inclusion_prob))


def _compute_rank_cutoffs(
    population_df: DataFrame, strata_df: DataFrame, rank: Column
) -> DataFrame:
    """Find the highest sampled rank per stratum. A task sorts only about sqrt(n) of n documents."""
    # Increases monotonically with rank and is approximately uniform on [0, 1].
    approx_quantile = 1 - 1 / (
        1 + F.col("rank") * _odds(F.col("drawn") / F.col("documents"))
    )
    ranked_df = (
        skew_join(population_df, strata_df.filter("drawn > 0"), "stratum")
        .withColumn("rank", rank)
        .select(
            "stratum",
            "drawn",
            "rank",
            F.floor(approx_quantile * F.sqrt("documents")).alias("cell"),
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("cell")
    ) - F.col("count")
    cutoff_bins_df = (
        ranked_df.groupBy("stratum", "drawn", "cell")
        .count()
        .withColumn("missing", F.col("drawn") - preceding_count)
        .filter("missing BETWEEN 1 AND count")
        .select("stratum", "cell", "missing")
    )
    return (
        skew_join(ranked_df, cutoff_bins_df, ["stratum", "cell"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("stratum").orderBy("rank"))
        )
        .filter("place = missing")
        .selectExpr("stratum", "rank AS cutoff")
    )
