"""Track data quality metrics for incoming orders by landing date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendamart.functions.numbers import rounded_percentage
from vendamart.model.spec import Field, TableSpec
from vendamart.reconcile.orders import flag_orders
from vendamart.storage.warehouse import Warehouse
from vendamart.streaming.feeds import Feed, for_each_batch

DAILY_QUALITY = TableSpec(
    "rdl",
    "daily_order_quality",
    "One quality entry per landing day, over all order rows, repeats included",
    (
        Field("landing_date", "date"),
        Field("total_records", "bigint"),
        Field("valid_records", "bigint"),
        Field("invalid_records", "bigint"),
        Field("missing_field_records", "bigint"),
        Field("bad_sequence_records", "bigint"),
        Field("quality_score", "decimal(5,2)", "Valid rows, from 0 to 100"),
    ),
    key=("landing_date",),
)


def stream_order_quality(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain daily quality metrics. State is only one row per day, so it is never evicted."""
    daily_metrics = compute_daily_quality(feed.read(warehouse.spark, "orders"))
    table = warehouse.table(DAILY_QUALITY)
    writer = for_each_batch(
        daily_metrics, lambda batch_df, _label: table.replace(batch_df.repartition(1))
    )
    return feed.start(writer.outputMode("complete"), warehouse, DAILY_QUALITY.name)


def compute_daily_quality(raw_orders: DataFrame) -> DataFrame:
    """Compute daily quality metrics from a streaming or batch DataFrame of raw orders."""
    errors = F.col("rdl_validation_errors")
    counts = (
        flag_orders(raw_orders)
        .groupBy(F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("rdl_is_valid").alias("valid_records"),
            F.count_if(~F.col("rdl_is_valid")).alias("invalid_records"),
            F.count_if(errors.contains("Missing")).alias("missing_field_records"),
            F.count_if(errors.contains("Invalid date sequence")).alias(
                "bad_sequence_records"
            ),
        )
    )
    score = rounded_percentage(F.col("valid_records"), F.col("total_records"))
    return counts.withColumn("quality_score", score)
