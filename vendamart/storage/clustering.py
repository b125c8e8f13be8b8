"""A clustered Parquet layout that enables data skipping for key lookups.

Rows are sorted by a clustering key and stored in small pages. Parquet keeps min/max statistics for
each row group and page, and Spark skips those that a pushed-down filter excludes. Looking up a key
therefore reads one page per write, regardless of table size or key distribution.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendamart.model.spec import TableSpec

MOST_KEYS = 8192

_ROWS_PER_KEY = 4
_PAGE_ROWS = 512
_ROW_GROUP_BYTES = 16 * 2**20
# Parquet checks IN lists above this threshold only by their min and max, which prunes very little.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_IN_FILTER = 128


def cluster_rows(
    rows: DataFrame, spec: TableSpec, in_ranges: bool = False
) -> DataFrame:
    """Sort rows by the clustering key. In unpartitioned tables, each file gets its own key range.

    Set `in_ranges` if the input is already range-partitioned by key. This skips the shuffle, so
    each file holds the ranges that its task read.
    """
    if not spec.clustered_by:
        return rows
    if spec.partition:
        return rows.sortWithinPartitions(spec.partition, spec.clustered_by)
    # The extra sort columns let Spark split a skewed or null key across tasks.
    sort_columns = dict.fromkeys([spec.clustered_by, *spec.key, spec.columns[0]])
    return (
        rows.sortWithinPartitions(*sort_columns)
        if in_ranges
        else rows.orderBy(*sort_columns)
    )


def get_write_options(spec: TableSpec) -> dict[str, str]:
    if not spec.clustered_by:
        return {}
    # Spark chooses broadcast joins by file size, and this dimension grows with order volume.
    codec = {"compression": "snappy"} if spec.name == "dim_customer" else {}
    return {
        **codec,
        "parquet.block.size": str(_ROW_GROUP_BYTES),
        "parquet.page.row.count.limit": str(_PAGE_ROWS),
        # With dictionary encoding, reading any page would require reading the whole dictionary.
        f"parquet.enable.dictionary#{spec.clustered_by}": "false",
    }


def enable_key_filter_pushdown(spark: SparkSession) -> None:
    """Raise the session's IN filter pushdown threshold if it is too low for the key filters."""
    if int(spark.conf.get(_IN_FILTER_THRESHOLD_CONF)) < _KEYS_PER_IN_FILTER:
        spark.conf.set(_IN_FILTER_THRESHOLD_CONF, _KEYS_PER_IN_FILTER)


def build_pruning_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a page-pruning filter that matches every `column` value in `keys_df`, including null.

    This only reduces I/O; the caller must still join. Above `MOST_KEYS` values, all rows match.
    """
    key_filter = build_exact_key_filter(keys_df, column)
    return F.lit(True) if key_filter is None else key_filter


def build_exact_key_filter(keys_df: DataFrame, column: str) -> Column | None:
    """Return a filter for exactly the `column` values in `keys_df`, or None above `MOST_KEYS`."""
    # Hex-encode the values so that they can be embedded in SQL without escaping.
    hex_df = keys_df.select(F.hex(F.col(column).cast("string")))
    # The first rows are usually enough to decide, which avoids shuffling all keys of a large batch.
    first_rows = hex_df.take(_ROWS_PER_KEY * MOST_KEYS)
    keys = {value for (value,) in first_rows}
    if len(first_rows) == _ROWS_PER_KEY * MOST_KEYS and len(keys) <= MOST_KEYS:
        keys = {value for (value,) in hex_df.distinct().take(MOST_KEYS + 1)}
    if len(keys) > MOST_KEYS:
        return None
    data_type = keys_df.schema[column].dataType.simpleString()
    literals = [
        f"CAST(CAST(X'{value}' AS string) AS {data_type})"
        for value in sorted(keys - {None})
    ]
    in_lists = (
        ", ".join(chunk) for chunk in itertools.batched(literals, _KEYS_PER_IN_FILTER)
    )
    null_check = f"{column} IS NULL" if None in keys else "false"
    return F.expr(
        " OR ".join([null_check, *(f"{column} IN ({in_list})" for in_list in in_lists)])
    )
