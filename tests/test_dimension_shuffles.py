"""Tests that the initial promotion of large dimensions reuses the reconciled layer's key ranges."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_single_shuffle_bytes,
    rows_of,
    make_source_dfs,
)
from tests.test_load_shuffles import generate_source_df
from vendamart.plans.promotion import promote_new_rows
from vendamart.plans.reconciled_load import load_delivery
from vendamart.runtime import settings
from vendamart.star import store
from vendamart.star.dimensions import dimensions

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_initial_dimension_load_avoids_shuffle(spark, warehouse):
    master_dfs = {
        name: generate_source_df(spark, name, 0, 5000)
        for name in ("customers", "products", "sellers")
    }
    warehouse.create_layers()
    load_delivery(
        warehouse, make_source_dfs(spark) | master_dfs, [*master_dfs, "geolocation"]
    )
    with settings(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: promote_new_rows(warehouse)
        )
    assert shuffle_bytes < measure_single_shuffle_bytes(master_dfs["sellers"]) / 5
    star = warehouse.star()
    expected_dfs = dimensions(warehouse.reconciled(), star["dim_geography"])
    for name in ("dim_customer", "dim_product", "dim_seller"):
        stored_rows = rows_of(star[name], *expected_dfs[name].columns)
        assert len(stored_rows) == 5000
        assert_same_rows(stored_rows, rows_of(expected_dfs[name]))


@pytest.mark.parametrize("most_zips", [0, 100])
def test_dimension_files_have_disjoint_key_ranges(
    spark, warehouse, monkeypatch, most_zips
):
    monkeypatch.setattr(store, "MOST_BROADCAST_ZIPS", most_zips)
    zip_prefix = F.expr("1000 + source_row % 50")
    customers_df = generate_source_df(spark, "customers", 0, 5000).withColumn(
        "customer_zip_code_prefix", zip_prefix
    )
    sources = {
        "customers": customers_df,
        "geolocation": make_source_dfs(spark)["geolocation"],
    }
    with settings(
        spark,
        NO_BROADCAST_CONF
        | NO_COALESCE_CONF
        | {"spark.sql.files.minPartitionNum": "16"},
    ):
        load_delivery(warehouse, sources)
        promote_new_rows(warehouse)
    stored_df = warehouse.star()["dim_customer"]
    by_file = stored_df.withColumn("file", F.input_file_name()).groupBy("file")
    key_ranges = sorted(
        rows_of(by_file.agg(F.min("customer_id"), F.max("customer_id")).drop("file"))
    )
    assert len(key_ranges) > 1
    assert all(
        previous[1] < current[0] for previous, current in itertools.pairwise(key_ranges)
    )
    assert stored_df.filter("geography_key = 1001").count() == 100
