"""Promote new reconciled rows into the star schema.

Each step inserts only missing rows and statuses are updated last, so rerunning completes an
interrupted promotion. The order status update also checkpoints the versions of the other tables,
so the next promotion attempts only the orders affected by later writes. It looks up their pending
rows and dimension rows by key, and reads no old fact files.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.model.raw import ORDER_CHILDREN
from vendamart.model.reconciled import PROCESSED, RECONCILED, STATUS
from vendamart.model.star import DIMENSIONS, FACT_SALES
from vendamart.operators.joins import semi_join, union_all
from vendamart.operators.sieve import bloom_semi_join
from vendamart.plans.wait_list import (
    WAIT_LIST,
    find_missing_dimension_rows,
    find_orders_to_retry,
)
from vendamart.reconcile.layer import build_lookup
from vendamart.reconcile.orders import is_sale
from vendamart.runtime import materialize, map_concurrently
from vendamart.star.dimensions import DIMENSION_REFERENCED_BY, dim_geography
from vendamart.star.fact import build_fact_rows, prefilter_by_orders
from vendamart.star.store import get_pruned_dimensions, extend_dimensions, store_sales
from vendamart.storage.clustering import build_pruning_filter
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

logger = logging.getLogger(__name__)

_DIMENSION_BY_TABLE = {"customers": "dim_customer", "products": "dim_product"}
PROMOTED_TABLES = (*_DIMENSION_BY_TABLE, "orders")
# Rows of these tables can complete a sale; a review cannot.
_REQUIRED_SALE_TABLES = ("orders", "order_items", "payments")


class PromotionResult(NamedTuple):
    """Promotion counts for one reconciled table, including the star schema rows added."""

    marked: int
    still_new: int
    rows_added: int


def promote_new_rows(warehouse: Warehouse) -> dict[str, PromotionResult]:
    """Insert missing dimension rows, then new orders' sales, and mark loaded rows as processed."""
    layer = ChainMap(dict(warehouse.lookups()), warehouse.pending())
    rows_added = extend_dimensions(warehouse, layer, is_stored=True)

    def finalize_table(name: str) -> PromotionResult | None:
        table = warehouse.reconciled_table(name)
        if name in _DIMENSION_BY_TABLE:
            return PromotionResult(
                **table.mark_waiting(), rows_added=rows_added[_DIMENSION_BY_TABLE[name]]
            )
        return promote_orders(warehouse) if name == "orders" else table.mark_all()

    results = map_concurrently(
        warehouse.spark, finalize_table, (*PROMOTED_TABLES, "sellers", "geolocation")
    )
    return {name: results[name] for name in PROMOTED_TABLES}


def promote_orders(warehouse: Warehouse) -> PromotionResult:
    """Append the fact rows of new orders, whose dimension rows must already be stored.

    An order that yields no fact rows (e.g. its payment is missing) stays new and is retried when
    more of its data arrives. Adding fact rows to an order that already has some needs a backfill.
    """
    fact = warehouse.table(FACT_SALES)
    seen_versions = _get_last_seen_versions(warehouse)
    upstream_specs = [
        *(RECONCILED[name] for name in _REQUIRED_SALE_TABLES),
        *(DIMENSIONS[name] for name in DIMENSION_REFERENCED_BY),
    ]
    current_versions = {
        spec.name: warehouse.table(spec).last_write() for spec in upstream_specs
    }
    tables = {
        name: warehouse.reconciled_table(name) for name in ("orders", *ORDER_CHILDREN)
    }
    read_versions = {name: table.last_write() for name, table in tables.items()}
    candidates = (
        _find_candidate_orders(warehouse, seen_versions) if seen_versions else None
    )
    # With too many candidates to list, attempting all pending orders is cheaper than filtering.
    pruning_filter = (
        build_pruning_filter(candidates, "order_id") if seen_versions else None
    )
    layer = {name: table.waiting_rows(pruning_filter) for name, table in tables.items()}
    dims = (
        get_pruned_dimensions(warehouse, layer) if seen_versions else warehouse.star()
    )

    def read_promoted_ids() -> DataFrame:
        # Only writes after the last checkpoint can contain sales of an order that is still new.
        return fact.written_after(seen_versions.get(FACT_SALES.name, 0)).select(
            "order_id"
        )

    orders = layer["orders"].filter(is_sale())
    if any(
        write.last > seen_versions.get(FACT_SALES.name, 0)
        for write in fact.version().writes
    ):
        # After an interrupted run most orders are already promoted, so exclude them from the joins.
        remaining_ids = orders.select("order_id").join(
            read_promoted_ids().distinct(), "order_id", "left_anti"
        )
        fact_inputs = prefilter_by_orders(layer, materialize(remaining_ids))
    else:
        fact_inputs = {
            name: bloom_semi_join(layer[name], orders, "order_id")
            for name in ORDER_CHILDREN
        }
        fact_inputs["orders"] = orders
    rows_added = store_sales(fact, build_fact_rows(fact_inputs, dims, origin=layer))
    current_versions[FACT_SALES.name] = fact.last_write()

    non_sale_ids = (
        get_unattempted_orders(warehouse).filter(~is_sale()).select("order_id")
    )
    unpromoted = materialize(
        _find_unsold_orders(layer, read_promoted_ids(), non_sale_ids)
    )
    pending_ids = unpromoted.filter("NOT never_sold").select("order_id")
    missing_dim_rows = find_missing_dimension_rows(
        {name: bloom_semi_join(layer[name], pending_ids, "order_id") for name in layer},
        dims,
    )
    if seen_versions:
        retried_ids = bloom_semi_join(candidates, pending_ids, "order_id").distinct()
        warehouse.table(WAIT_LIST).append(
            semi_join(missing_dim_rows, retried_ids, "order_id")
        )
    else:
        # A full pass finds every missing row, so overwrite the wait list to drop resolved entries.
        warehouse.table(WAIT_LIST).replace(missing_dim_rows)
    status_counts = _mark_orders(
        warehouse,
        read_promoted_ids(),
        non_sale_ids,
        unpromoted,
        read_versions,
        pruning_filter,
        current_versions,
    )
    return PromotionResult(**status_counts, rows_added=rows_added)


def get_unattempted_orders(warehouse: Warehouse) -> DataFrame:
    """Return a superset of the orders stored since the last promotion."""
    orders = warehouse.reconciled_table("orders")
    return orders.written_after(_get_last_seen_versions(warehouse).get("orders", 0))


def _get_last_seen_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the last promotion's table versions; empty if every order must be attempted."""
    return warehouse.reconciled_table("orders").last_marking().get("seen", {})


def _find_candidate_orders(
    warehouse: Warehouse, seen_versions: dict[str, int]
) -> DataFrame:
    """Find orders with rows newer than `seen_versions`, and pending ones with a new dimension row.

    An order id appears once per such row; skipping deduplication avoids a shuffle on large batches.
    """
    order_specs = (FACT_SALES, *(RECONCILED[name] for name in _REQUIRED_SALE_TABLES))
    affected_dfs = [
        warehouse.table(spec).written_after(seen_versions[spec.name])
        for spec in order_specs
    ]
    affected_dfs.append(
        materialize(find_orders_to_retry(warehouse, seen_versions).distinct())
    )
    return union_all(rows.select("order_id") for rows in affected_dfs).dropna()


def _find_unsold_orders(
    layer: Tables, promoted_ids: DataFrame, non_sale_ids: DataFrame
) -> DataFrame:
    """Return the layer's order ids not in `promoted_ids`, flagging non-sales as `never_sold`."""

    def flag_ids(
        rows: DataFrame, is_promoted: bool = False, is_non_sale: bool = False
    ) -> DataFrame:
        return rows.selectExpr(
            "order_id", f"{is_promoted} AS sold", f"{is_non_sale} AS never_sold"
        )

    flagged_dfs = [
        *map(flag_ids, layer.values()),
        flag_ids(promoted_ids, True),
        flag_ids(non_sale_ids, False, True),
    ]
    flag_aggs = (F.expr(f"any({name}) AS {name}") for name in ("sold", "never_sold"))
    return (
        union_all(flagged_dfs)
        .groupBy("order_id")
        .agg(*flag_aggs)
        .filter("NOT sold")
        .drop("sold")
    )


def _mark_orders(
    warehouse: Warehouse,
    promoted_ids: DataFrame,
    non_sale_ids: DataFrame,
    unpromoted: DataFrame,
    read_versions: dict[str, int],
    pruning_filter: Column | None,
    seen_versions: dict[str, int],
) -> dict[str, int]:
    """Mark promoted orders, and the items, payments and reviews no longer needed, as processed."""

    def mark_table(name: str) -> dict[str, int]:
        table = warehouse.reconciled_table(name)
        processed = promoted_ids
        unprocessed = unpromoted
        if name != "orders":
            processed = promoted_ids.union(non_sale_ids)
            unprocessed = unpromoted.filter("NOT never_sold")
        # `unpromoted` does not cover rows written after the table was read.
        unprocessed = unprocessed if table.last_write() == read_versions[name] else None
        return table.mark_keys(
            processed, "order_id", pruning_filter, unprocessed, seen=seen_versions
        )

    return map_concurrently(warehouse.spark, mark_table, read_versions)["orders"]


def mark_late_child_rows(warehouse: Warehouse) -> dict[str, int]:
    """Mark and count the items, payments and reviews that arrived after their order was finalized.

    Distinguishing them from rows that arrived before their order requires a full scan of orders, so
    run this as periodic maintenance, not on every load. A backfill finds them regardless of status.
    """
    finalized_orders = warehouse.reconciled()["orders"].filter(
        (F.col(STATUS) == PROCESSED) | ~is_sale()
    )

    def mark_table(name: str) -> int:
        return warehouse.reconciled_table(name).mark_keys(finalized_orders, "order_id")[
            "marked"
        ]

    return map_concurrently(warehouse.spark, mark_table, ORDER_CHILDREN)


def add_new_zips(warehouse: Warehouse, raw_geolocation: DataFrame) -> int:
    """Insert a delivery's new zip prefixes into the geography dimension and return the count.

    Existing rows and their keys never change, even if the delivery has a point that sorts lower.
    """
    candidates = dim_geography(build_lookup("geolocation", raw_geolocation))
    inserted = warehouse.table(DIMENSIONS["dim_geography"]).insert_if_absent(
        candidates
    )["rows"]
    logger.info("Inserted %d zip prefixes", inserted)
    return inserted
