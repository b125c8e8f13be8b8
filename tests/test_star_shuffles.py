"""Shuffle size of star schema builds and checks when only small dimensions can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_single_shuffle_bytes,
    rows_of,
    make_source_dfs,
)
from tests.test_load_shuffles import LOW_BROADCAST_THRESHOLD_CONF, generate_source_df
from vendamart.model.raw import ORDER_CHILDREN
from vendamart.plans.enrichment import enrich_layer
from vendamart.plans.reconciled_load import load_delivery
from vendamart.plans.validated_load import run_validated_load
from vendamart.plans.wait_list import find_missing_dimension_rows
from vendamart.quality.key_audit import audit_natural_keys
from vendamart.runtime import materialize, settings
from vendamart.star.fact import build_fact_rows
from vendamart.star.queries import fact_sales_item_grain
from vendamart.storage.warehouse import Warehouse

NUM_ORDERS = 10_000


def generate_sales_sources(spark, start: int, stop: int) -> dict:
    """Generate one complete sale per id in the range, all with the same product and seller."""
    sources = make_source_dfs(spark)
    keys_df = sources["order_items"].select("product_id", "seller_id")
    for name in ("orders", "customers", "order_items", "payments", "reviews"):
        sources[name] = generate_source_df(spark, name, start, stop)
    sources["order_items"] = materialize(
        sources["order_items"].drop(*keys_df.columns).join(keys_df)
    )
    return sources


@pytest.fixture(scope="module")
def sources(spark) -> dict:
    return generate_sales_sources(spark, 100, 100 + NUM_ORDERS)


@pytest.fixture(scope="module")
def stored(spark, sources) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_validated_load(warehouse, sources).raise_on_failure()
    return warehouse


@pytest.fixture(scope="module")
def ids_shuffled(spark, sources):
    """Return a function measuring a job's shuffle bytes relative to one shuffle of order ids."""
    baseline_bytes = measure_single_shuffle_bytes(sources["orders"].select("order_id"))

    def measure_shuffle_ratio(job) -> float:
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
            return measure_shuffle_bytes(spark, job) / baseline_bytes

    return measure_shuffle_ratio


def test_unskewed_orders_join_child_tables_in_one_shuffle(stored, ids_shuffled):
    layer = stored.reconciled()
    dims = stored.star()
    results = []

    def measure_fact_shuffle(**kwargs) -> float:
        return ids_shuffled(
            lambda: results.append(materialize(build_fact_rows(layer, dims, **kwargs)))
        )

    assert measure_fact_shuffle(origin=layer) < 0.7 * measure_fact_shuffle()
    assert_same_rows(*(rows_of(result, *results[0].columns) for result in results))


@pytest.mark.parametrize("name", ORDER_CHILDREN)
def test_skewed_order_uses_splittable_joins(spark, stored, name):
    layer = dict(stored.reconciled())
    layer[name] = materialize(layer[name].withColumn("order_id", F.lit("o1")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales = build_fact_rows(layer, stored.star(), origin=layer)
        plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "Join [_route" in plan and "Join [order_id" not in plan


def test_waiting_orders_are_checked_without_shuffling_all_customers(
    spark, stored, ids_shuffled
):
    (known_id,) = stored.star()["dim_customer"].select("customer_id").first()
    orders = [
        {"order_id": "o1", "customer_id": known_id},
        {"order_id": "o2", "customer_id": "late"},
    ]
    waiting = make_source_dfs(spark, orders=orders)
    missing = []
    assert (
        ids_shuffled(
            lambda: missing.extend(
                find_missing_dimension_rows(waiting, stored.star()).collect()
            )
        )
        < 0.2
    )
    assert [row.order_id for row in missing] == ["o2"]


def test_enrichment_shuffles_review_text_once(spark, warehouse):
    # Synthetic titles of 640 hex digits each, and a comment on every other review.
    title = F.expr(
        "array_join(transform(sequence(1, 20), n -> md5(review_id || n)), '')"
    )
    message = F.expr("if(source_row % 2 = 0, 'chegou no prazo', NULL)")
    text_columns = {"review_comment_title": title, "review_comment_message": message}
    load_delivery(
        warehouse,
        {
            "reviews": generate_source_df(spark, "reviews", 0, 4000).withColumns(
                text_columns
            )
        },
    )
    before_df = warehouse.reconciled()["reviews"].drop(
        "rdl_sentiment_score", "rdl_review_category"
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: enrich_layer(warehouse, ["reviews"])
        )
    assert shuffle_bytes < 1.5 * measure_single_shuffle_bytes(before_df)
    after_df = warehouse.reconciled()["reviews"]
    assert sorted(rows_of(after_df, *before_df.columns)) == sorted(rows_of(before_df))
    categories = set(rows_of(after_df, F.expr("source_row % 2"), "rdl_review_category"))
    assert categories == {(0, "delivery"), (1, None)}


def test_key_audit_of_valid_star_does_not_shuffle_full_keys(stored, ids_shuffled):
    results = []
    assert (
        ids_shuffled(lambda: results.extend(audit_natural_keys(stored).collect())) < 1.5
    )
    assert [result.passed for result in results] == [True] * 7


def test_item_grain_fact_shuffles_each_order_once(
    spark, sources, ids_shuffled, tmp_path
):
    for name, df in sources.items():
        df.write.parquet(str(tmp_path / f"raw_{name}.parquet"))
    facts = []
    shuffle_ratio = ids_shuffled(
        lambda: facts.append(fact_sales_item_grain(spark, str(tmp_path)))
    )
    assert shuffle_ratio < 21.2
    assert facts[0].count() == NUM_ORDERS
