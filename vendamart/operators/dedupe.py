"""Deduplicate rows and find duplicates by key.

Uses aggregations instead of windows: each task partially aggregates before the shuffle, so a key
with billions of duplicates causes no skew. `order_by` takes SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.operators.joins import skew_join


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Keep the first row per key by `order_by`, which must be unique within each key."""
    return _dedupe_by_key(df, keys, order_by, "min_by")


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Keep the last row per key by `order_by`, which must be unique within each key."""
    return _dedupe_by_key(df, keys, order_by, "max_by")


def _dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregate each column separately, not as a struct, so the optimizer can prune unused columns.
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[
            F.expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
            for name in value_columns
        ]
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key, with its row count (`copies`) and its `first_row`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"), F.min("source_row").alias("first_row"))
        .filter("copies > 1")
    )


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key is duplicated and has no nulls, adding `copies` and `is_first`."""
    duplicates = skew_join(df, find_duplicate_keys(df, keys), keys)
    return duplicates.withColumn("is_first", F.expr("source_row = first_row")).drop(
        "first_row"
    )
