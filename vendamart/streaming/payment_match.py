"""Match orders and payments with a stream-stream join, regardless of which arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendamart.functions.times import ntz_to_instant
from vendamart.model.raw import MONEY
from vendamart.model.spec import Field, TableSpec
from vendamart.storage.warehouse import Warehouse
from vendamart.streaming.feeds import Feed

MATCHES = TableSpec(
    "dw",
    "order_payment_matches",
    "Each raw order row with each raw payment row of the same order that landed near it",
    (
        Field("order_row", "bigint", "The order's source_row"),
        Field("payment_row", "bigint", "The payment's source_row"),
        Field("order_id", "string"),
        Field("order_status", "string"),
        Field("payment_sequential", "int"),
        Field("payment_type", "string"),
        Field("payment_value", MONEY),
    ),
    key=("order_row", "payment_row"),
)


def stream_payment_matches(
    warehouse: Warehouse,
    order_feed: Feed,
    payment_feed: Feed,
    within_days: int = 30,
    watermark_delay: str = "1 day",
    splits: int = 2,
) -> StreamingQuery:
    """Join order and payment rows that land at most `within_days` apart and append the matches.

    Files must arrive in `landed_at` order, within a tolerance of `watermark_delay`. Watermarks
    evict rows that can no longer match, and Spark's file sink writes each match exactly once. Rows
    behind the watermark are dropped; `feeds.monitor_query` reports each once per salted copy.

    A stateful join cannot adapt to skew, so each order id is salted into `splits` * `splits`
    buckets, at the cost of keeping `splits` copies of every row in state. Do not change `splits`
    across restarts.
    """
    spark = warehouse.spark
    orders = _salt_join_side(
        order_feed.read(spark, "orders"),
        "order",
        watermark_delay,
        splits,
        "order_status",
    )
    payments = _salt_join_side(
        payment_feed.read(spark, "payments"),
        "payment",
        watermark_delay,
        splits,
        "payment_sequential",
        "payment_type",
        "payment_value",
    )
    # Adding days to an instant is affected by DST in the session time zone. The event-time bound,
    # which drives state eviction, is therefore a day wider than the exact bound on landing times.
    join_interval = f"INTERVAL {within_days + 1} DAYS"
    join_condition = f"""
        order_key = payment_key AND order_own = payment_other AND order_other = payment_own
        AND payment_instant >= order_instant - {join_interval}
        AND payment_instant <= order_instant + {join_interval}
        AND abs(payment_landed - order_landed) <= INTERVAL {within_days} DAYS
    """
    matches = orders.join(payments, F.expr(join_condition)).withColumnRenamed(
        "order_key", "order_id"
    )
    sink_path = warehouse.table(MATCHES).path
    writer = (
        matches.select(*MATCHES.columns)
        .writeStream.format("parquet")
        .option("path", sink_path)
    )
    return order_feed.start(writer, warehouse, MATCHES.name)


def read_payment_matches(warehouse: Warehouse) -> DataFrame:
    """Read the matches that the file sink has committed so far."""
    return warehouse.spark.read.schema(MATCHES.schema).parquet(
        warehouse.table(MATCHES).path
    )


def _salt_join_side(
    df: DataFrame, side: str, watermark_delay: str, splits: int, *passthrough_cols: str
) -> DataFrame:
    """Watermark and salt one join side, replicating each row for every salt of the other side."""
    return (
        df.filter("order_id IS NOT NULL")
        .withColumn(f"{side}_instant", ntz_to_instant(F.col("landed_at")))
        .withWatermark(f"{side}_instant", watermark_delay)
        .selectExpr(
            f"order_id AS {side}_key",
            f"pmod(hash(source_row), {splits}) AS {side}_own",
            f"explode(sequence(0, {splits - 1})) AS {side}_other",
            f"source_row AS {side}_row",
            f"landed_at AS {side}_landed",
            f"{side}_instant",
            *passthrough_cols,
        )
    )
