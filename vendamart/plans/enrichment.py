"""Populate the reconciled columns that depend on the full history rather than one delivery."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendamart.analytics.catalogue import build_category_hierarchy, item_profit_estimate
from vendamart.analytics.sellers import seller_activity, seller_metrics
from vendamart.learning.reviews import score_review_sentiment, classify_review_topics
from vendamart.model.reconciled import RECONCILED
from vendamart.operators.joins import skew_join
from vendamart.quality.completeness import column_completeness
from vendamart.reconcile.orders import aggregate_payments_by_order
from vendamart.runtime import map_concurrently
from vendamart.storage.logs import ProcessLog
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

# Each analysis returns some or all of the table's key columns, plus the `rdl_` columns to store.
ENRICHMENTS: dict[str, tuple[Callable[[Tables], DataFrame], ...]] = {
    "sellers": (seller_metrics, seller_activity),
    "products": (lambda layer: build_category_hierarchy(layer["products"]),),
    "order_items": (item_profit_estimate,),
    "payments": (lambda layer: aggregate_payments_by_order(layer["payments"]),),
    "reviews": (
        lambda layer: score_review_sentiment(layer["reviews"]),
        lambda layer: classify_review_topics(
            layer["reviews"], layer.get("labelled_comments")
        ),
    ),
}


def enrich_layer(
    warehouse: Warehouse, tables: Iterable[str] = ENRICHMENTS, **extras: DataFrame
) -> DataFrame:
    """Recompute the enrichment columns, rewrite the tables and return each column's completeness.

    No rows are added or removed, and load timestamps and statuses are preserved. `extras` are the
    optional tables of costs, commission rates and labelled comments.
    """
    layer = dict(warehouse.reconciled(), **extras)

    def enrich_table(name: str) -> list[str]:
        rows = layer[name]
        primary_key = RECONCILED[name].key
        enriched_columns = []
        row_level_results = []
        with log.step(f"Enrich rdl.{name}", "transform") as step:
            for analysis in ENRICHMENTS[name]:
                result = analysis(layer)
                join_key = [
                    column for column in primary_key if column in result.columns
                ]
                value_columns = [
                    column for column in result.columns if column.startswith("rdl_")
                ]
                rows, result = rows.drop(*value_columns), result.select(
                    *join_key, *value_columns
                )
                if len(join_key) == len(primary_key):
                    row_level_results.append(result)
                else:
                    rows = skew_join(rows, result, join_key, "left")
                enriched_columns += value_columns
            rows = _join_range_partitioned(rows, row_level_results, primary_key)
            step.records_processed = warehouse.table(RECONCILED[name]).replace(rows)[
                "rows"
            ]
        return enriched_columns

    with ProcessLog(warehouse) as log:
        columns_by_table = map_concurrently(warehouse.spark, enrich_table, tables)
    return column_completeness(warehouse.reconciled(), columns_by_table)


def _join_range_partitioned(
    rows: DataFrame, results: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Left join `results`, each unique on `key`, within the one shuffle the write already needs.

    A regular join would hash-partition the full rows for each result, then range-partition them.
    """
    if not results:
        return rows
    combined = rows.withColumn("_is_row", F.lit(True))
    for result in results:
        combined = combined.unionByName(
            result.dropna(subset=list(key)), allowMissingColumns=True
        )
    value_columns = [
        column for result in results for column in result.columns if column not in key
    ]
    window_exprs = {
        column: F.max(column).over(Window.partitionBy(*key)) for column in value_columns
    }
    return (
        combined.repartitionByRange(*key)
        .withColumns(window_exprs)
        .filter("_is_row")
        .drop("_is_row")
    )
