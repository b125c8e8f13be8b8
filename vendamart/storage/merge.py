"""Upsert rows into a table, rewriting only the affected partitions (or files, if unpartitioned)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.model.spec import conform_to_schema
from vendamart.operators.joins import null_safe_anti_join
from vendamart.runtime import materialize_with_metrics
from vendamart.storage.table import Table


class MergeResult(NamedTuple):
    """The number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


def merge_rows(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str | Column],
    should_update: Callable[[Column, Column], Column],
    origin: DataFrame | None = None,
) -> MergeResult:
    """Insert rows with new keys, and update matched rows where `should_update` is true.

    `incoming` must have one row per key. `should_update` receives the incoming and the stored
    `source_row` values, in that order. The merge is atomic. See `Table.unseen` for `origin`.
    """
    partition = table.spec.partition
    partition_columns = [partition] if partition else []
    if not table.is_written():
        return MergeResult(
            table.append(incoming.hint("rebalance", *partition_columns))["rows"], 0
        )
    partition_expr = F.col(partition) if partition else F.lit("whole table")
    source_df = incoming.withColumn("merge_key", F.struct(*keys))
    target_df = table.rivals(incoming if origin is None else origin, keys).select(
        F.struct(*keys).alias("merge_key"),
        F.col("source_row").alias("stored_row"),
        partition_expr.alias("stored_in"),
    )
    changes_df, metrics = materialize_with_metrics(
        source_df.join(target_df, "merge_key", "left")
        .filter(
            F.col("stored_row").isNull()
            | should_update(F.col("source_row"), F.col("stored_row"))
        )
        .drop("merge_key"),
        updated=F.count("stored_row"),
        parts=F.collect_set("stored_in"),
    )
    updates_df = changes_df.filter("stored_row IS NOT NULL")
    old_df = updates_df.select(*table.spec.key, F.col("stored_row").alias("source_row"))
    new_df = conform_to_schema(changes_df, table.spec)
    if metrics["updated"] and partition:
        unchanged_df = null_safe_anti_join(
            table.read().filter(partition_expr.isin(metrics["parts"])), old_df
        )
        table.replace_partitions(
            unchanged_df.unionByName(new_df).hint("rebalance", partition),
            metrics["parts"],
        )
    elif metrics["updated"]:
        table.exchange_rows(old_df, new_df)
    elif metrics["rows"]:
        uses_global_sort = table.spec.clustered_by and not partition
        table.append(
            new_df if uses_global_sort else new_df.hint("rebalance", *partition_columns)
        )
    return MergeResult(metrics["rows"] - metrics["updated"], metrics["updated"])
