"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLEAN_ROWS,
    assert_same_rows,
    get_executed_plan,
    rows_of,
    make_source_dfs,
)
from vendamart.model.raw import LOOKUPS
from vendamart.model.reconciled import RECONCILED
from vendamart.operators.dedupe import dedupe_keep_first
from vendamart.operators.joins import skew_join, skew_left_join
from vendamart.reconcile.layer import reconcile
from vendamart.reports.over_time import sales_by_month
from vendamart.reports.suite import REPORTS
from vendamart.runtime import materialize, settings
from vendamart.star.store import rebuild_star
from vendamart.star.views import DerivedStar, StoredStar

# Lower the thresholds so that Spark plans small inputs as if they were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, how):
    items_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS seller", "md5(string(id)) AS line"
    )
    raw_sellers_df = spark.range(2000).selectExpr(
        "id % 900 AS seller", "id AS source_row"
    )
    sellers_df = dedupe_keep_first(raw_sellers_df, ["seller"])
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            skew_join(items_df, sellers_df, "seller", how)
        )
        assert "skew=true" not in get_executed_plan(
            items_df.join(sellers_df, "seller", how)
        )


def test_fact_join_splits_skewed_order_item_partitions(spark):
    sources = make_source_dfs(spark)
    items_df = spark.range(0, 60_000, numPartitions=8).withColumns(
        {
            name: F.lit(value)
            for name, value in sources["order_items"].first().asDict().items()
        }
    )
    numbered_df = items_df.withColumns(
        {"source_row": items_df.id, "order_item_id": items_df.id}
    )
    sources["order_items"] = materialize(numbered_df)
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(DerivedStar(sources).sales().select("order_item_id"))
    skew_join_keys = re.findall(r"Join\(skew=true\) \[_route#\w+, (\w+)#", plan)
    assert set(skew_join_keys) == {"order_id", "product_id", "seller_id"}


def test_skew_left_join_splits_skewed_right_side_and_matches_plain_join(spark):
    orders_df = spark.range(1100).selectExpr("nullif(id, 7) AS key", "id AS payment")
    reviews_df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 1000), 9) AS key", "md5(string(id)) AS review"
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skew_left_join(orders_df, reviews_df, "key")
        rows = rows_of(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in rows], rows_of(orders_df.join(reviews_df, "key", "left"))
    )
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 20


def test_fact_join_splits_skewed_review_partitions(spark):
    sources = make_source_dfs(spark)
    reviews_df = spark.range(0, 40_000, numPartitions=8).withColumns(
        {name: F.lit(value) for name, value in CLEAN_ROWS["reviews"].items()}
    )
    numbered_df = reviews_df.withColumns(
        {"source_row": reviews_df.id, "review_id": F.md5(reviews_df.id.cast("string"))}
    )
    with settings(spark, LARGE_TABLE_CONF):
        sales_df = DerivedStar(sources | {"reviews": materialize(numbered_df)}).sales()
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows_of(
                sales_df, F.spark_partition_id(), "review_id"
            )
        )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 10_000


def test_orders_are_reconciled_and_shuffled_once_for_reviewed_and_unreviewed_sales(
    spark, odd_dir
):
    with settings(spark, LARGE_TABLE_CONF):
        sales_df = DerivedStar.from_folder(spark, odd_dir, *LOOKUPS).sales()
        plan = get_executed_plan(sales_df.select("order_month", "review_score"))
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(_route#\w+, order_id#", final_plan
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(order_id#\w+, anonymous_row", final_plan
            )
        )
        == 1
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_need_no_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, name
):
    with settings(spark, LARGE_TABLE_CONF):
        report_df = REPORTS[name](DerivedStar.from_folder(spark, sample_dir, *LOOKUPS))
        plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian|Python", plan)
    assert "geolocation" not in plan and "review_comment_message" not in plan


def test_single_year_report_prunes_fact_table_and_has_no_joins(spark, warehouse):
    rebuild_star(warehouse, reconcile(make_source_dfs(spark)))
    plan = get_executed_plan(sales_by_month(StoredStar(warehouse.star())))
    assert re.search(r"PartitionFilters: \[[^\]]*year\(order_month", plan)
    assert "ReadSchema: struct<price:decimal(10,2)>" in plan
    assert "Join" not in plan


def test_small_batch_key_lookup_does_not_shuffle_history(spark, warehouse):
    history = warehouse.table(RECONCILED["sellers"])
    history.append(spark.range(100_000).selectExpr("concat('s', id) AS seller_id"))
    batch_df = make_source_dfs(
        spark, sellers=[{"seller_id": "s1"}, {"seller_id": "unseen"}]
    )["sellers"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_executed_plan(history.unseen(batch_df))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)
    assert "ReadSchema: struct<seller_id:string>" in plan


def test_status_ledger_is_joined_only_when_status_is_selected(spark, warehouse):
    sellers = warehouse.reconciled_table("sellers")
    sellers.append(make_source_dfs(spark, sellers=[{}, {"seller_id": "s2"}])["sellers"])
    sellers.mark_where(F.col("seller_id") == "s1")
    assert "Join" not in get_executed_plan(
        sellers.read().filter("rdl_is_valid").select("seller_id")
    )
    assert "Join" in get_executed_plan(sellers.read())
