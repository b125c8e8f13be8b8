from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples
from vendamart.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from vendamart.runtime import settings

DOC_COUNTS_BY_SOURCE = {"B": 1500, "a": 400, "b": 6, "c": 300, "é": 130, None: 250}


def generate_corpus() -> list[tuple]:
    rng = random.Random(5)
    sources = [
        source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
    ]
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]


def compute_water_filling_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(weights[s] for s in sizes if s not in capped)
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, generate_corpus())


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_cyclic_weights(docs)).collect()


def test_targets_are_capped_redistributed_and_met_within_tolerance(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert {row.doc_id: row.size for row in plan} == {
        i: len(t.split()) for i, t, _ in generate_corpus()
    }
    targets = compute_water_filling_targets(
        sizes, dict(zip(DOC_COUNTS_BY_SOURCE, [1, 2, 3] * 2, strict=True))
    )
    assert targets["b"] == 3 * sizes["b"] == sampled_sizes["b"]
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size
        assert row.copies <= 3
        assert abs(row.copies - row.target / row.source_size) < 1 or not row.size
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_weights_thousands_of_sources_across_multiple_tasks(spark):
    rng = random.Random(8)
    sources = [*sorted(f"site {n}" for n in range(2000)), None]
    sizes = {source: int(rng.lognormvariate(2, 1.5)) for source in sources}
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    docs = make_documents_df(
        spark, [(n, "w " * sizes[source], source) for n, source in enumerate(sources)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights_df = assign_cyclic_weights(docs)
    assert len(weights_df.inputFiles()) > 1
    assert dict(weights_df.collect()) == weights
    targets = dict(plan_mix(docs, weights_df).select("source", "target").collect())
    assert targets == pytest.approx(compute_water_filling_targets(sizes, weights))


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed = mix_sources(docs.repartition(7), assign_cyclic_weights(docs))
    expected = [(row.doc_id, row.copies) for row in plan if row.copies]
    assert to_sorted_tuples(mixed.groupBy("doc_id").count()) == to_sorted_tuples(
        expected
    )
    support.assert_extra_columns_intact(mixed, docs)


def test_sample_size_is_fixed_and_probability_is_proportional_to_length(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id % 2 = 0, 16, 24)) AS text",
        "'only' AS source",
    )
    sample_counts = []
    for seed in (1, 2):
        plan = plan_mix(
            docs, assign_cyclic_weights(docs), MixConfig(share=0.26, seed=seed)
        )
        sample_counts.append(dict(plan.groupBy("size").agg(F.sum("copies")).collect()))
    assert sample_counts[0] != sample_counts[1]
    for counts in sample_counts:
        assert counts[16] + counts[24] == 3000
        assert counts[24] / counts[16] == pytest.approx(1.5, rel=0.1)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "x y", "a"),
    ]
    rows += [(4, "w " * 300_000, "unlisted"), (5, "z", "zero"), (6, "z", None)]
    weights = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('empty', 2), ('zero', 0), (NULL, 1), ('absent', 5)"
        " AS given(source, weight)"
    )
    plan = plan_mix(make_documents_df(spark, rows), weights).select(
        "doc_id", "size", "target", "copies"
    )
    assert to_sorted_tuples(plan) == to_sorted_tuples(
        [
            (1, 0, 18.0, 0),
            (2, 0, 0.0, 0),
            (3, 2, 18.0, 3),
            (3, 2, 18.0, 3),
            (None, 2, 18.0, 3),
        ]
        + [(4, 300_000, 0.0, 0), (5, 1, 0.0, 0), (6, 1, 3.0, 3)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    docs = make_documents_df(spark, rows)
    assert to_sorted_tuples(plan_mix(docs, assign_cyclic_weights(docs))) == [
        (1, 0, 0, 0.0, 0, 0, None)
    ] * len(rows)


def test_samples_documents_with_lowest_pareto_ranks(docs, plan):
    hashes = dict(
        docs.select("doc_id", F.xxhash64("doc_id", F.lit(MixConfig().seed))).collect()
    )
    strata, num_sampled_strata = defaultdict(list), 0
    for row in plan:
        strata[row.source, row.size.bit_length()].append(row)
    for rows in strata.values():
        base_copies, total_words = min(row.copies for row in rows), sum(
            row.size for row in rows
        )
        if sampled_ids := {row.doc_id for row in rows if row.copies > base_copies}:
            fraction, ranks = len(sampled_ids) / len(rows), {}
            for row in rows:
                uniform = hashes[row.doc_id] % 2**64 / 2**64
                probability = fraction + min(fraction, 1 - fraction) * (
                    row.size * len(rows) / total_words - 1
                )
                ranks[row.doc_id] = (
                    uniform / (1 - uniform) / (probability / (1 - probability))
                )
            assert set(sorted(ranks, key=ranks.get)[: len(sampled_ids)]) == sampled_ids
            num_sampled_strata += 1
    assert num_sampled_strata > 20


def test_samples_all_rows_tied_at_cutoff(spark):
    docs = make_documents_df(spark, [(None, "w w", "a")] * 4 + [(7, "w w", "b")] * 4)
    weights = docs.selectExpr("source", "1 AS weight")
    plan = plan_mix(docs, weights, MixConfig(share=0.5))
    assert set(to_sorted_tuples(plan.select("target", "copies"))) == {(4.0, 1)}
