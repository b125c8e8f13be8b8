"""Incremental selection by a high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.times import timestamp_ntz_literal


def high_water_mark(
    df: DataFrame, column: str = "rdl_load_timestamp"
) -> datetime | None:
    """Return the latest timestamp in `column`, or None for an empty table."""
    return df.agg(F.max(column)).first()[0]


def incremental_rows(
    batch: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows whose `column` is strictly after `watermark`, or all rows if it is None."""
    return (
        batch
        if watermark is None
        else batch.filter(F.col(column) > timestamp_ntz_literal(watermark))
    )
