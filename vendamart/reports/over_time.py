"""Sales reports along the time hierarchy: roll-up, growth and day type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.functions.calendar import month_name
from vendamart.functions.numbers import mean, rounded_ratio, total
from vendamart.star.views import Star


def sales_by_month(star: Star, year: int = 2017) -> DataFrame:
    """Aggregate sales by month for `year`."""
    month = F.col("order_month")
    return (
        _roll_up(
            star.sales().filter(F.year(month) == year), *_year_and_quarter(), month
        )
        .withColumn("order_month", month_name(month))
        .withColumnRenamed("order_month", "month_name")
    )


def sales_by_quarter(star: Star, year: int = 2017) -> DataFrame:
    """Aggregate sales by quarter for `year`."""
    return _roll_up(
        star.sales().filter(F.year("order_month") == year), *_year_and_quarter()
    )


def sales_by_year(star: Star) -> DataFrame:
    """Aggregate sales by year."""
    return _roll_up(star.sales(), F.year("order_month").alias("year"))


def _year_and_quarter() -> tuple[Column, Column]:
    return F.year("order_month").alias("year"), F.quarter("order_month").alias(
        "quarter"
    )


def _roll_up(sales: DataFrame, *levels: Column) -> DataFrame:
    totals = sales.groupBy(*levels).agg(
        F.count("*").alias("numero_ordini"),
        total("price").alias("totale_vendite"),
        mean("price").alias("prezzo_medio"),
    )
    return totals.orderBy(*totals.columns[: len(levels)])


def monthly_growth(star: Star) -> DataFrame:
    """Compute each month's revenue growth relative to the most recent prior month with sales."""
    monthly_totals = (
        star.sales()
        .groupBy("order_month")
        .agg(F.count("*").alias("ordini"), total("price").alias("vendite_totali"))
    )
    # The unpartitioned window holds only one row per month, regardless of fact table size.
    previous_revenue = F.lag("vendite_totali").over(Window.orderBy("order_month"))
    growth_numerator = F.expr("100 * (vendite_totali - vendite_mese_prec)")
    return (
        monthly_totals.withColumn("vendite_mese_prec", previous_revenue)
        .orderBy("order_month")
        .select(
            F.year("order_month").alias("year"),
            month_name(F.col("order_month")).alias("month_name"),
            "ordini",
            "vendite_totali",
            "vendite_mese_prec",
            rounded_ratio(growth_numerator, F.col("vendite_mese_prec")).alias(
                "crescita_percentuale"
            ),
        )
    )


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Compare sales, mean review score and distinct customers on weekends and weekdays."""
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Giorni Feriali")
    return (
        star.sales("time")
        .groupBy(day_type.alias("tipo_giorno"))
        .agg(
            F.count("*").alias("numero_ordini"),
            total("price").alias("vendite_totali"),
            mean("price").alias("ticket_medio"),
            mean("review_score").alias("soddisfazione_media"),
            F.count_distinct("customer_key").alias("clienti_unici"),
        )
        .orderBy(F.desc_nulls_first("vendite_totali"), "tipo_giorno")
    )
