"""Sales rollups over time and geography, and revenue inflation caused by the fact table grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.geo import map_region
from vendamart.functions.numbers import total
from vendamart.star.views import Star

TIME_COLUMNS = ("year", "quarter", "month_num")
GEO_COLUMNS = ("region", "state", "city")


def sales_hierarchy_cube(star: Star) -> DataFrame:
    """Aggregate fact rows, revenue and exact distinct customers at all 16 time/geography levels.

    Each customer belongs to one city, so distinct counts are additive across geography. Only the
    time rollup runs at customer grain; geography is rolled up afterwards from the city totals.
    """
    sum_exprs = (
        F.sum("fact_rows").alias("fact_rows"),
        total("revenue").alias("revenue"),
    )
    customer_periods = (
        star.sales("customer")
        .selectExpr(
            "customer_key",
            "customer_state AS state",
            "customer_city AS city",
            "year(order_month) AS year",
            "quarter(order_month) AS quarter",
            "month(order_month) AS month_num",
            "1 AS fact_rows",
            "price AS revenue",
        )
        .transform(
            _rollup_hierarchy,
            ("customer_key", "state", "city"),
            TIME_COLUMNS,
            *sum_exprs,
        )
        .withColumn("time_level", _rollup_level_name("month", "quarter", "year"))
    )
    city_periods = (
        customer_periods.groupBy("time_level", *TIME_COLUMNS, "state", "city")
        .agg(*sum_exprs, F.count("*").alias("customers"))
        .withColumn("region", map_region(F.col("state")))
    )
    customer_count = F.sum("customers").alias("customers")
    cube = _rollup_hierarchy(
        city_periods,
        ("time_level", *TIME_COLUMNS),
        GEO_COLUMNS,
        *sum_exprs,
        customer_count,
    )
    return cube.select(
        "time_level",
        _rollup_level_name("city", "state", "region").alias("geo_level"),
        *TIME_COLUMNS,
        *GEO_COLUMNS,
        "fact_rows",
        "revenue",
        "customers",
    )


def _rollup_hierarchy(
    rows: DataFrame,
    group_cols: tuple[str, ...],
    hierarchy: tuple[str, ...],
    *measures: Column,
) -> DataFrame:
    """Aggregate at each level of `hierarchy`; `rolled` is the number of rolled-up columns."""
    grouping_sets = [
        [*group_cols, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    rollup_depth = F.bit_count(F.grouping_id()).alias("rolled")
    return rows.groupingSets(grouping_sets, *group_cols, *hierarchy).agg(
        *measures, rollup_depth
    )


def _rollup_level_name(*levels_finest_first: str) -> Column:
    return F.get(F.lit([*levels_finest_first, "all"]), F.col("rolled"))


def fact_grain_inflation(star: Star) -> DataFrame:
    """Compare monthly revenue summed over fact rows with revenue counted once per item."""
    # Each item has a single price, so adding price to the grouping key does not change the grain.
    items = (
        star.sales()
        .groupBy("order_month", "order_id", "order_item_id", "price")
        .count()
    )
    return (
        items.groupBy(F.col("order_month").alias("month"))
        .agg(
            F.sum("count").alias("fact_rows"),
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            total(F.expr("price * count")).alias("reported_revenue"),
            total("price").alias("item_revenue"),
        )
        .withColumn(
            "inflation_ratio",
            F.expr("try_divide(double(reported_revenue), item_revenue)"),
        )
    )
