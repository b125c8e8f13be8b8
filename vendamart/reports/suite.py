"""Run reports against the stored star schema and save their results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import MONEY_TOTAL_TYPE, total
from vendamart.operators.joins import union_all
from vendamart.reports import by_place, by_product, over_time
from vendamart.runtime import map_concurrently
from vendamart.star.views import StoredStar
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

REPORTS = {
    report.__name__: report
    for report in (
        over_time.sales_by_month,
        over_time.sales_by_quarter,
        over_time.sales_by_year,
        by_place.sales_by_state,
        by_place.sales_by_city,
        by_product.season_slice,
        by_product.category_payment_dice,
        by_product.category_month_pivot,
        by_place.seller_ranking,
        by_place.cross_state_sales,
        over_time.monthly_growth,
        by_product.basket_sizes,
        over_time.weekend_vs_weekday,
    )
}

_REVENUE_COLUMNS = {
    "totale_vendite",
    "ricavo_totale",
    "totale",
    "totale_semestre",
    "vendite_totali",
}


def run_reports(warehouse: Warehouse, names: Iterable[str] = REPORTS) -> Tables:
    """Run each named report, overwrite `reports/<name>` and return the saved results.

    The star schema is opened once, so all reports read the same snapshot even during a load.
    """
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in REPORTS]:
        raise ValueError(f"Unknown reports {unknown}; choose from {list(REPORTS)}")
    star = StoredStar(dict(warehouse.star()))

    def save_report(name: str) -> DataFrame:
        return warehouse.save_result("reports", name, REPORTS[name](star))

    return map_concurrently(warehouse.spark, save_report, names)


def compute_report_totals(results: Tables) -> DataFrame:
    """Return each report's row count and total revenue, for cross-checking between reports."""

    def summarize_report(name: str, result: DataFrame) -> DataFrame:
        revenue_column = next(iter(_REVENUE_COLUMNS.intersection(result.columns)), None)
        return result.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            (
                total(revenue_column)
                if revenue_column
                else F.lit(None).cast(MONEY_TOTAL_TYPE)
            ).alias("revenue"),
        )

    return union_all(summarize_report(name, result) for name, result in results.items())
