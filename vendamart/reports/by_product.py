"""Sales reports by product: slice, dice, pivot and basket size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions import calendar
from vendamart.functions.classes import bucketize
from vendamart.functions.numbers import mean, zero_if_null, rounded_mean, total
from vendamart.star.views import Star

CATEGORY = "product_category_name_english"

# Pivot column names: Italian abbreviations of January to December.
MONTH_COLUMNS = (
    "gen",
    "feb",
    "mar",
    "apr",
    "mag",
    "giu",
    "lug",
    "ago",
    "set",
    "ott",
    "nov",
    "dic",
)

# Basket size labels and their inclusive upper bounds on the distinct product count.
BASKET_BANDS = {
    "1 prodotto": 1,
    "2-3 prodotti": 3,
    "4-5 prodotti": 5,
    "6+ prodotti": float("inf"),
}


def season_slice(star: Star, year: int = 2017, season: str = "Verão") -> DataFrame:
    """Aggregate sales by category and month for the months of calendar `year` in `season`."""
    month = F.col("order_month")
    return (
        _filter_categorized(star.sales("product"))
        .filter((F.year(month) == year) & (calendar.season(month) == season))
        .groupBy("categoria", month.alias("mese"))
        .agg(
            F.count("*").alias("vendite"),
            total("price").alias("ricavo_totale"),
            mean("review_score").alias("rating_medio"),
        )
        .orderBy(F.desc_nulls_first("ricavo_totale"), "categoria", "mese")
        .withColumn("mese", calendar.month_name(F.col("mese")))
    )


def category_payment_dice(
    star: Star,
    top: int = 3,
    payment_types: Sequence[str] = ("credit_card", "boleto"),
    years: Sequence[int] = (2017, 2018),
) -> DataFrame:
    """Aggregate sales by payment type and quarter for the `top` categories by product count."""
    top_categories = (
        _filter_categorized(star.dimension("product"))
        .groupBy("categoria")
        .count()
        .orderBy(F.desc("count"), "categoria")
        .limit(top)
    )
    return (
        _filter_categorized(star.sales("payment", "product"))
        .filter(
            F.col("payment_type").isin(*payment_types)
            & F.year("order_month").isin(*years)
        )
        .join(top_categories, "categoria", "left_semi")
        .groupBy(
            "categoria",
            F.col("payment_type").alias("tipo_pagamento"),
            F.quarter("order_month").alias("trimestre"),
            F.year("order_month").alias("anno"),
        )
        .agg(
            F.count("*").alias("numero_vendite"),
            total("price").alias("totale"),
            rounded_mean("price").alias("prezzo_medio"),
        )
        .orderBy("categoria", "anno", "trimestre", "tipo_pagamento")
    )


def category_month_pivot(
    star: Star, year: int = 2017, months: Sequence[int] = range(1, 7), top: int = 10
) -> DataFrame:
    """Pivot the revenue of the `top` categories into one column for each of `months`."""
    month = F.month("order_month")
    pivot_columns = [
        zero_if_null(F.sum(F.when(month == month_num, F.col("price")))).alias(
            MONTH_COLUMNS[month_num - 1]
        )
        for month_num in months
    ]
    return (
        _filter_categorized(star.sales("product"))
        .filter((F.year("order_month") == year) & month.isin(*months))
        .groupBy("categoria")
        .agg(*pivot_columns, total("price").alias("totale_semestre"))
        .orderBy(F.desc_nulls_first("totale_semestre"), "categoria")
        .limit(top)
    )


def basket_sizes(star: Star) -> DataFrame:
    """Bucket orders by distinct product count, with mean order value and price per bucket."""
    orders = (
        star.sales()
        .groupBy("order_id")
        .agg(
            F.count_distinct("product_key").alias("products"),
            F.sum("price").alias("order_value"),
            mean("price").alias("mean_price"),
        )
    )
    return (
        orders.groupBy(
            bucketize(F.col("products"), BASKET_BANDS).alias("prodotti_per_ordine")
        )
        .agg(
            F.count("*").alias("numero_ordini"),
            mean("order_value").alias("valore_medio_ordine"),
            F.avg("mean_price").alias("prezzo_medio"),
        )
        .orderBy(F.desc("numero_ordini"), "prodotti_per_ordine")
    )


def _filter_categorized(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(CATEGORY, "categoria").filter("categoria IS NOT NULL")
