"""Customer cohort retention and approximate distinct customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendamart.model.spec import Field, TableSpec
from vendamart.operators.joins import skew_join
from vendamart.star.views import Star

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8 percent.
SKETCH_BITS = 14

CUSTOMER_SKETCHES = TableSpec(
    "dw",
    "customer_sketches",
    "The buying customers of each state and month, as mergeable HyperLogLog sketches",
    (
        Field("customer_state", "string"),
        Field("month", "date"),
        Field("sketch", "binary"),
    ),
    key=("customer_state", "month"),
)


def cohort_retention(star: Star, customers: DataFrame) -> DataFrame:
    """Compute buyer retention by first-purchase month and months since the first purchase.

    Buyers are identified by `customer_unique_id` in the reconciled `customers`, not by account.
    """
    buyer_lookup = customers.selectExpr(
        "customer_id", "customer_unique_id AS buyer"
    ).dropna()
    orders = (
        star.items("customer")
        .select("order_id", "customer_id", "order_month")
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    monthly_activity = (
        skew_join(orders, buyer_lookup, "customer_id")
        .groupBy("buyer", "order_month")
        .count()
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("buyer"))
        )
    )
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("buyers"), F.sum("count").alias("order_count"))
        .withColumn("retention", F.col("buyers") / cohort_size)
    )


def build_customer_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog sketch of distinct customers for each state and month."""
    return (
        star.items("customer")
        .groupBy("customer_state", F.col("order_month").alias("month"))
        .agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers at each level of the state and month cube."""
    return sketches.cube(*CUSTOMER_SKETCHES.key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_estimate")
    )
