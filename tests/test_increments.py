"""Tests for incremental loads.

Stored results must not depend on batch boundaries, and load cost must not grow with history size.
"""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    rows_of,
    make_source_dfs,
    source,
    collect_column,
)
from vendamart.model.raw import LOOKUPS
from vendamart.model.reconciled import RECONCILED
from vendamart.plans.address_history import (
    ADDRESS_HISTORY,
    read_address_history,
    merge_addresses,
)
from vendamart.plans.backfill import backfill
from vendamart.plans.promotion import promote_new_rows
from vendamart.plans.reconciled_load import load_delivery, replace_layer
from vendamart.reconcile.layer import reconcile
from vendamart.sources.parquet_exports import read_exports
from vendamart.storage.table import Table


def list_data_files(warehouse, spec) -> list[Path]:
    table_dir = Path(warehouse.table(spec).path)
    return [
        file for file in table_dir.rglob("*.parquet") if "_ledger" not in file.parts
    ]


def test_later_batch_is_enriched_from_accumulated_lookups(spark, warehouse, sample_dir):
    sources = read_exports(spark, sample_dir, *LOOKUPS)
    in_first_batch = F.year("landed_at") < 2018
    enriched_tables = ("products", "customers", "sellers")
    for batch_filter in (in_first_batch, ~in_first_batch):
        batch = {name: df.filter(batch_filter) for name, df in sources.items()}
        load_delivery(warehouse, batch, enriched_tables)
    for name in enriched_tables:
        expected_df = reconcile(sources)[name]
        stored_df = warehouse.reconciled()[name].filter(~in_first_batch)
        matched_df = expected_df.join(
            stored_df, list(RECONCILED[name].key), "left_semi"
        )
        assert rows_of(stored_df)
        assert_same_rows(
            rows_of(stored_df, *expected_df.columns),
            rows_of(matched_df, *expected_df.columns),
        )


def test_backfill_uses_stored_lookups_or_falls_back_to_source_category(
    spark, warehouse
):
    def make_product_batch(row_number: int) -> dict:
        return {
            "products": source(
                spark,
                "products",
                {"product_id": f"p{row_number}"},
                first_row=row_number,
            )
        }

    sources = make_source_dfs(spark)
    backfill(warehouse, make_product_batch(1))
    replace_layer(warehouse, {name: sources[name] for name in LOOKUPS})
    backfill(warehouse, make_product_batch(2) | {"customers": sources["customers"]})
    products_df = warehouse.star()["dim_product"].orderBy("product_id")
    assert rows_of(products_df, "product_category_name_english") == [
        ("cestos",),
        ("baskets",),
    ]
    assert collect_column(warehouse.reconciled()["customers"], "rdl_latitude") == [
        Decimal("-23.5")
    ]


def build_expected_history(records: list[dict]) -> list[tuple]:
    valid_records = [
        row for row in records if row["customer_id"] and row["customer_state"] == "SP"
    ]
    deduplicated = {
        (row["customer_id"], row["landed_at"]): row for row in valid_records
    }
    history = []
    for customer_id, keys in itertools.groupby(
        sorted(deduplicated), key=lambda key: key[0]
    ):
        city_runs = itertools.groupby(
            map(deduplicated.get, keys), key=lambda row: row["customer_city"]
        )
        version_starts = [next(rows) for _, rows in city_runs]
        for version, (row, next_row) in enumerate(
            itertools.pairwise([*version_starts, {}]), 1
        ):
            validity = (row["landed_at"], next_row.get("landed_at"), not next_row)
            address = (1001, row["customer_city"], "SP")
            history.append((customer_id, version, *address, *validity))
    return history


def test_address_history_handles_out_of_order_batches_retries_and_replays(
    spark, warehouse, monkeypatch
):
    choice = random.Random(11).choice
    records = [
        {
            "source_row": row_number,
            "customer_id": choice(["a", "a", "a", "b", "B", None]),
            "customer_city": choice(["vila", "vila", "vila ", None]),
            "customer_state": choice(["SP"] * 9 + ["sp"]),
            "landed_at": datetime(2017, 12, 20, choice(range(5)))
            + timedelta(days=choice(range(20))),
        }
        for row_number in range(240)
    ]
    first_df, second_df = (
        source(spark, "customers", *records[start::2]) for start in (0, 1)
    )
    assert merge_addresses(warehouse, first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *_: 1 / 0)
        merge_addresses(warehouse, second_df)
    assert merge_addresses(warehouse, second_df)
    last_write = warehouse.table(ADDRESS_HISTORY).last_write()
    assert merge_addresses(warehouse, first_df) == 0
    assert warehouse.table(ADDRESS_HISTORY).last_write() == last_write
    history = rows_of(read_address_history(warehouse))
    assert_same_rows([row[1:] for row in history], build_expected_history(records))
    assert len({row[0] for row in history} - {None}) == len(history)


def test_version_key_is_stable_with_late_arriving_rows(spark, warehouse):
    def merge_and_get_keys(row_number: int, day: int, city: str) -> list[int]:
        row = {"landed_at": datetime(2018, 1, day), "customer_city": city}
        merge_addresses(
            warehouse, source(spark, "customers", row, first_row=row_number)
        )
        return collect_column(
            read_address_history(warehouse), "version_key", by="version"
        )

    (original_key,) = merge_and_get_keys(20, day=9, city="vila")
    assert merge_and_get_keys(21, day=3, city="vila") == [original_key]
    first_key, second_key, third_key = merge_and_get_keys(22, day=6, city="porto")
    assert first_key == original_key and len({first_key, second_key, third_key}) == 3
