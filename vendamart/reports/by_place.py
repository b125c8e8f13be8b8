"""Sales reports by customer and seller location: drill-down, ranking and shipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendamart.functions.numbers import mean, rounded_mean, total
from vendamart.star.views import Star

MAIN_STATES = ("SP", "RJ", "MG")


def sales_by_state(star: Star, states: Sequence[str] = MAIN_STATES) -> DataFrame:
    """Return sales and distinct customers for each given customer state, by descending revenue."""
    return _drill_down(star, states).orderBy(
        F.desc_nulls_first("totale_vendite"), "stato"
    )


def sales_by_city(star: Star, state: str = "SP", top: int = 10) -> DataFrame:
    """Return the `top` cities in `state` by revenue."""
    cities = _drill_down(star, [state], citta="customer_city")
    sort_order = (F.desc_nulls_first("totale_vendite"), F.asc_nulls_last("citta"))
    return cities.orderBy(*sort_order).limit(top)


def _drill_down(star: Star, states: Sequence[str], **extra_levels: str) -> DataFrame:
    """Aggregate sales by customer state and `extra_levels`.

    Each customer has one location, so counting per-customer rows gives the distinct customer count.
    """
    levels = {"stato": "customer_state", **extra_levels}
    customer_totals = star.totals_per(
        "customer",
        [*levels.values()],
        F.count("*").alias("sales"),
        total("price").alias("spent"),
    )
    return (
        customer_totals.filter(F.col("customer_state").isin(*states))
        .groupBy(*[F.col(column).alias(level) for level, column in levels.items()])
        .agg(
            F.sum("sales").alias("numero_ordini"),
            total("spent").alias("totale_vendite"),
            F.count("*").alias("numero_clienti"),
        )
    )


def seller_ranking(
    star: Star, states: Sequence[str] = MAIN_STATES, top: int = 15
) -> DataFrame:
    """Rank sellers by revenue within their state. `top` limits the whole result, not each state."""
    seller_totals = (
        star.totals_per(
            "seller",
            ["seller_state", "seller_id"],
            F.count("*").alias("numero_vendite"),
            total("price").alias("totale_vendite"),
            mean("review_score").alias("rating_medio"),
        )
        .filter(F.col("seller_state").isin(*states))
        .withColumnsRenamed({"seller_state": "stato", "seller_id": "venditore"})
        .drop("seller_key")
    )
    # Limit before ranking so that no task has to sort a whole state. Ranks stay exact because any
    # seller that outranks a retained seller is also retained.
    by_revenue = F.desc_nulls_first("totale_vendite")
    top_sellers = seller_totals.orderBy("stato", by_revenue, "venditore").limit(top)
    rank = F.rank().over(Window.partitionBy("stato").orderBy(by_revenue))
    return top_sellers.withColumn("rank_stato", rank).orderBy(
        "stato", "rank_stato", "venditore"
    )


def cross_state_sales(star: Star) -> DataFrame:
    """Compare freight and revenue for local and interstate sales."""
    return (
        star.sales()
        .groupBy(F.col("shipping_type").alias("tipo_vendita"))
        .agg(
            F.count("*").alias("numero_ordini"),
            rounded_mean("freight_value").alias("costo_spedizione_medio"),
            rounded_mean("freight_percentage").alias("percentuale_spedizione"),
            total("price").alias("ricavo_totale"),
        )
        .orderBy(F.desc("numero_ordini"), "tipo_vendita")
    )
