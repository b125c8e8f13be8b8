"""Backfill the star schema with late-arriving rows, rebuilding only the affected orders' sales."""

from __future__ import annotations

import operator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import zero_if_null
from vendamart.functions.times import utc_now
from vendamart.model.logs import PROCESS_LOG
from vendamart.model.raw import ORDER_CHILDREN
from vendamart.model.reconciled import RECONCILED
from vendamart.model.spec import conform_to_schema
from vendamart.model.star import FACT_SALES
from vendamart.operators.increments import high_water_mark, incremental_rows
from vendamart.operators.joins import (
    anti_join_history,
    find_orphans,
    semi_join,
    union_all,
)
from vendamart.plans.lookups import merge_lookups
from vendamart.plans.reconciled_load import reject_reused_source_rows
from vendamart.plans.star_refresh import STAR_REFRESH
from vendamart.reconcile.keys import row_identity_columns
from vendamart.reconcile.layer import filter_keyed_rows, reconcile_for_storage
from vendamart.runtime import materialize, materialize_with_metrics, map_concurrently
from vendamart.star.dimensions import KEYED_BY_SOURCE_ROW
from vendamart.star.fact import build_fact_rows, prefilter_by_orders
from vendamart.star.store import get_pruned_dimensions, merge_dimensions, store_sales
from vendamart.storage.clustering import build_pruning_filter
from vendamart.storage.logs import COMPLETED, ProcessLog
from vendamart.storage.merge import merge_rows
from vendamart.storage.status import stamp_load_metadata
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import LazyTables, Tables

BACKFILL = "Backfill late rows"


def backfill(warehouse: Warehouse, late_sources: Tables) -> DataFrame:
    """Ingest late-arriving rows and update the fact table's sales to match a full refresh.

    Every reconciled row stored since the fact table was last in sync counts as late, so the next
    run completes an interrupted backfill. Unaffected orders keep their rows and keys, and a
    dimension is written only if its own source has late rows. Returns row counts and revenue before
    and after, by purchase month.
    """
    before = warehouse.table(FACT_SALES).read()
    old = new = before.limit(0)
    _merge_sources(warehouse, late_sources)
    with ProcessLog(warehouse) as log, log.step(BACKFILL, "transform") as step:
        layer = dict(warehouse.reconciled())
        late = _read_late_rows(warehouse, layer, _last_in_step(warehouse, before))
        merge_dimensions(warehouse, late)
        if affected_dfs := _find_affected_orders(layer, late, before):
            affected_ids = (
                union_all(rows.select("order_id") for rows in affected_dfs)
                .dropna()
                .distinct()
            )
            orders, metrics = materialize_with_metrics(affected_ids)
            old, new = _replace_sales(warehouse, layer, orders)
            step.records_processed = metrics["rows"]
    return _summarize_monthly_changes(before, old, new)


def _merge_sources(warehouse: Warehouse, sources: Tables) -> None:
    """Upsert rather than append: a late row replaces a stored one it precedes in export order."""
    late = reconcile_for_storage(merge_lookups(warehouse, sources))

    def merge_table(name: str) -> None:
        table = warehouse.table(RECONCILED[name])
        keyed_rows = filter_keyed_rows(name, sources[name])
        if name in KEYED_BY_SOURCE_ROW:
            new_rows = table.unseen(
                late[name], [*row_identity_columns(name), "source_row"], keyed_rows
            )
            reject_reused_source_rows(table, new_rows)
        rows = stamp_load_metadata(late[name], utc_now())
        merge_rows(table, rows, row_identity_columns(name), operator.lt, keyed_rows)

    map_concurrently(warehouse.spark, merge_table, late)


def _last_in_step(warehouse: Warehouse, fact: DataFrame) -> datetime | None:
    """Return when the fact last matched the reconciled layer: a refresh, backfill or first load."""
    runs = warehouse.table(PROCESS_LOG).read()
    is_completed_rebuild = F.col("process_name").isin(STAR_REFRESH, BACKFILL) & (
        F.col("status") == COMPLETED
    )
    last_rebuilt_at = high_water_mark(
        runs.filter(is_completed_rebuild), "start_timestamp"
    )
    return last_rebuilt_at or fact.agg(F.min("created_date")).first()[0]


def _read_late_rows(
    warehouse: Warehouse, layer: Tables, since: datetime | None
) -> Tables:
    """Read rows loaded after `since`, omitting empty tables. Parquet statistics skip old files."""
    late = {
        name: incremental_rows(layer[name], "rdl_load_timestamp", since)
        for name in layer
    }
    is_empty = map_concurrently(
        warehouse.spark, lambda name: late[name].isEmpty(), late
    )
    return {name: rows for name, rows in late.items() if not is_empty[name]}


def _find_affected_orders(
    layer: Tables, late: Tables, fact: DataFrame
) -> list[DataFrame]:
    """Return DataFrames whose `order_id` values identify the orders affected by the late rows."""
    referencing_tables = {
        "customers": (layer["orders"], "customer_id"),
        "products": (layer["order_items"], "product_id"),
        "sellers": (layer["order_items"], "seller_id"),
        # An overwritten review may have belonged to a different order.
        "reviews": (fact, "review_id"),
    }
    return [
        *(late[name] for name in ("orders", *ORDER_CHILDREN) if name in late),
        *(
            semi_join(rows, late[name], key)
            for name, (rows, key) in referencing_tables.items()
            if name in late
        ),
    ]


def _replace_sales(
    warehouse: Warehouse, layer: Tables, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace the fact rows of `orders` and return the old and new rows.

    The orders' rows and dimension rows are looked up by key, and only the month partitions that
    contain old sales are rewritten.
    """
    fact = warehouse.table(FACT_SALES)
    stored = fact.read()
    old, metrics = materialize_with_metrics(
        semi_join(
            stored.select(*FACT_SALES.key, "order_month", "price"), orders, "order_id"
        ),
        months=F.collect_set("order_month"),
    )
    pruning_filter = build_pruning_filter(orders, "order_id")
    filtered_layer = prefilter_by_orders(
        LazyTables(layer, lambda name: layer[name].filter(pruning_filter)), orders
    )
    sales = build_fact_rows(
        filtered_layer, get_pruned_dimensions(warehouse, filtered_layer)
    )
    new = materialize(conform_to_schema(sales, FACT_SALES))
    unaffected_sales = find_orphans(
        stored.filter(F.col("order_month").isin(metrics["months"])), orders, "order_id"
    )
    store_sales(fact, unaffected_sales.unionByName(new), metrics["months"])
    return old, new


def _summarize_monthly_changes(
    before: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compute monthly totals in one scan of the fact table, using after = before - old + new."""

    def with_weights(
        rows: DataFrame, before: int = 0, after: int = 0, removed: int = 0
    ) -> DataFrame:
        weights = (f"{before} AS before", f"{after} AS after", f"{removed} AS removed")
        return rows.selectExpr("order_month AS month", "price", *weights)

    weighted_dfs = [
        with_weights(before, before=1, after=1),
        with_weights(old, after=-1),
        with_weights(new, after=1),
        with_weights(anti_join_history(old, new, FACT_SALES.key), removed=1),
    ]
    row_counts = [
        F.sum(state).alias(f"rows_{state}") for state in ("before", "after", "removed")
    ]
    revenues = [
        zero_if_null(F.sum(F.col("price") * F.col(state))).alias(f"revenue_{state}")
        for state in ("before", "after")
    ]
    return union_all(weighted_dfs).groupBy("month").agg(*row_counts, *revenues)
