"""Incrementally update the sales summaries from fact rows appended since the last update.

Averages are not additive, so the sums and counts underlying both summaries are also stored, along
with the fact version they cover. This makes retried or resumed updates idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.model.spec import TableSpec
from vendamart.model.star import DIMENSIONS, FACT_SALES
from vendamart.model.summaries import (
    CATEGORY_PERFORMANCE,
    GEOGRAPHIC_SALES,
    SALES_TOTALS,
)
from vendamart.runtime import map_concurrently
from vendamart.star.store import get_pruned_dimensions
from vendamart.star.summaries import category_sums, rated_categories
from vendamart.star.views import star_join
from vendamart.storage.clustering import build_pruning_filter
from vendamart.storage.warehouse import Warehouse

_SUMMARY_DIMENSIONS = ("customer", "seller", "product")


def update_summaries(warehouse: Warehouse) -> None:
    """Update the geographic and category summaries to match the result of a full refresh."""
    _update_totals(warehouse)
    totals = warehouse.table(SALES_TOTALS)
    builders = {
        GEOGRAPHIC_SALES: _add_route_averages,
        CATEGORY_PERFORMANCE: rated_categories,
    }

    def update_summary(spec: TableSpec) -> None:
        summary = warehouse.table(spec)
        totals_version = totals.last_write()
        if summary.last_metrics().get("totals") != totals_version:
            summary.replace(
                builders[spec](_roll_up_totals(totals.read(), spec.key)),
                totals=totals_version,
            )

    map_concurrently(warehouse.spark, update_summary, builders)


def _update_totals(warehouse: Warehouse) -> None:
    """Add new fact rows to the totals, or recompute them if a backfill or refresh replaced rows."""
    totals = warehouse.table(SALES_TOTALS)
    fact = warehouse.table(FACT_SALES)
    dimensions = (
        warehouse.table(DIMENSIONS[f"dim_{dim_name}"])
        for dim_name in _SUMMARY_DIMENSIONS
    )
    current_versions = {
        "fact": fact.last_write(),
        "rewrites": [d.version().revised for d in dimensions],
    }
    processed_versions = totals.last_metrics()
    no_dimension_rewrites = (
        processed_versions.get("rewrites") == current_versions["rewrites"]
    )
    new_sales = (
        fact.appended_since(processed_versions["fact"])
        if no_dimension_rewrites
        else None
    )
    if new_sales is None:
        totals.replace(
            _aggregate_sales(
                star_join(fact.read(), warehouse.star(), *_SUMMARY_DIMENSIONS)
            ),
            **current_versions,
        )
    elif not new_sales.isEmpty():
        # Dimensions are clustered by natural key, so pruning needs the keys from orders and items.
        pruning_filter = build_pruning_filter(new_sales, "order_id")
        tables = {
            name: warehouse.reconciled_table(name) for name in ("orders", "order_items")
        }
        layer = {
            name: table.written_after(0).filter(pruning_filter)
            for name, table in tables.items()
        }
        delta_totals = _aggregate_sales(
            star_join(
                new_sales, get_pruned_dimensions(warehouse, layer), *_SUMMARY_DIMENSIONS
            )
        )
        totals.replace(
            _roll_up_totals(totals.read().unionByName(delta_totals), SALES_TOTALS.key),
            **current_versions,
        )


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SALES_TOTALS.key).agg(
        *category_sums(),
        F.count_if("is_cross_state_sale").alias("cross_state_sales"),
        F.sum("customer_seller_distance_km").alias("distance_sum"),
        F.count("customer_seller_distance_km").alias("distance_count"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_count"),
    )


def _roll_up_totals(totals: DataFrame, group_columns: tuple[str, ...]) -> DataFrame:
    measure_columns = [
        name for name in SALES_TOTALS.columns if name not in SALES_TOTALS.key
    ]
    return totals.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in measure_columns]
    )


def _add_route_averages(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*",
        "try_divide(distance_sum, distance_count) AS avg_distance",
        "try_divide(double(freight_sum), freight_count) AS avg_freight",
    )
