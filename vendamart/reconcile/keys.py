"""Key validation and deduplication rules for the reconciled layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.model.raw import SOURCES
from vendamart.operators.dedupe import dedupe_keep_first

# Orders with a null ID are kept for repair and identified by their position in the export.
_NULL_ORDER_ID_ROW = "if(order_id IS NULL, source_row, NULL)"


def has_complete_key(source: str) -> Column:
    """Return a predicate that is true when all of the source's key columns are non-null."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in SOURCES[source].key)
    )


def row_identity_columns(source: str) -> list[str | Column]:
    """Return the columns that uniquely identify a reconciled row under null-safe equality."""
    fallback_key = (
        [F.expr(_NULL_ORDER_ID_ROW).alias("anonymous_row")]
        if source == "orders"
        else []
    )
    return [*SOURCES[source].key, *fallback_key]


def deduplicate_by_key(df: DataFrame, source: str) -> DataFrame:
    """Keep the row with the lowest `source_row` per non-null key, plus all orders with a null ID."""
    key_columns = SOURCES[source].key
    if source != "orders":
        return dedupe_keep_first(df.filter(has_complete_key(source)), key_columns)
    keyed_df = df.withColumn("anonymous_row", F.expr(_NULL_ORDER_ID_ROW))
    return dedupe_keep_first(keyed_df, [*key_columns, "anonymous_row"]).drop(
        "anonymous_row"
    )


def deduplicate_as_valid(df: DataFrame, source: str) -> DataFrame:
    """Apply `deduplicate_by_key` and mark every row valid, for sources with no validation rules."""
    return deduplicate_by_key(df, source).withColumn("rdl_is_valid", F.lit(True))
