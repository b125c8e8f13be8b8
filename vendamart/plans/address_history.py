"""SCD Type 2 history of customer addresses, including changes the dimension does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendamart.functions.times import truncate_to_month
from vendamart.model.raw import LANDED_AT, SOURCE_ROW
from vendamart.model.spec import Field, TableSpec
from vendamart.operators.dedupe import dedupe_keep_last
from vendamart.operators.joins import (
    anti_join_history,
    as_of_join,
    find_orphans,
    semi_join,
    skew_join,
)
from vendamart.operators.keys import surrogate_keys
from vendamart.operators.rules import apply_rules
from vendamart.reconcile.keys import has_complete_key
from vendamart.reconcile.parties import customer_rules
from vendamart.runtime import materialize, materialize_with_metrics
from vendamart.storage.table import Table
from vendamart.storage.warehouse import Warehouse

_CUSTOMER = Field("customer_id", "string")
_ADDRESS = (
    Field("customer_zip_code_prefix", "bigint"),
    Field("customer_city", "string"),
    Field("customer_state", "string"),
)

REPORTED_ADDRESSES = TableSpec(
    "rdl",
    "reported_addresses",
    "Every usable customer row, from which a late one's effect on the history is worked out",
    (SOURCE_ROW, _CUSTOMER, *_ADDRESS, LANDED_AT),
    key=("source_row", "customer_id"),
    clustered_by="customer_id",
)
ADDRESS_HISTORY = TableSpec(
    "dw",
    "customer_address_history",
    "One row per customer and period at one address",
    (
        Field("version_key", "bigint", "Surrogate key"),
        _CUSTOMER,
        Field("version", "int", "From 1"),
        *_ADDRESS,
        Field("valid_from", "timestamp_ntz", "When the opening row landed"),
        Field(
            "valid_to",
            "timestamp_ntz",
            "When the next version began; null for the current one",
        ),
        Field("is_current", "boolean"),
        Field("opened_month", "date"),
    ),
    key=("customer_id", "version"),
    partition="opened_month",
    clustered_by="customer_id",
)


def merge_addresses(warehouse: Warehouse, raw_customers: DataFrame) -> int:
    """Merge a delivery into the history in a single write and return the number of new rows.

    Rows need an id and a valid state. Deliveries may arrive out of order or be replayed. Only
    customers with new rows are recomputed, and only month partitions with a changed version are
    rewritten. A version keeps its surrogate key when a late row renumbers, closes or backdates it.
    """
    reported_table = warehouse.table(REPORTED_ADDRESSES)
    valid_rows = apply_rules(raw_customers, customer_rules()).filter(
        has_complete_key("customers") & F.col("rdl_is_valid")
    )
    new_rows, metrics = materialize_with_metrics(
        reported_table.unseen(valid_rows.select(*reported_table.spec.columns))
    )
    if metrics["rows"]:
        customer_ids = new_rows.select("customer_id").distinct()
        existing_rows = semi_join(
            reported_table.lookup(new_rows), customer_ids, "customer_id"
        )
        versions = materialize(
            build_address_versions(existing_rows.unionByName(new_rows))
        )
        _replace_versions(warehouse.table(ADDRESS_HISTORY), customer_ids, versions)
        # Append last, so that a retry after a failure between the writes merges the same rows.
        reported_table.append(new_rows)
    return metrics["rows"]


def read_address_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(ADDRESS_HISTORY).read().drop(ADDRESS_HISTORY.partition)


def build_address_versions(addresses: DataFrame) -> DataFrame:
    """Build a version for each row whose address differs from the customer's previous row.

    Rows with the same `landed_at` are deduplicated, keeping the last. No window partition holds all
    of a customer's rows: rows are compared within each day, then days are compared by their first
    and last addresses.
    """
    day_window = Window.partitionBy("customer_id", "day").orderBy("landed_at")
    rows = (
        dedupe_keep_last(addresses, ["customer_id", "landed_at"])
        .withColumn("day", F.to_date("landed_at"))
        .withColumn("address", F.struct(*[field.name for field in _ADDRESS]))
        # Null for a day's first row, which is compared with the previous day instead.
        .withColumn("moves", F.col("address") != F.lag("address").over(day_window))
    )
    candidates = skew_join(
        rows.filter("moves IS NOT FALSE"),
        _build_daily_context(rows),
        ["customer_id", "day"],
    )
    return (
        candidates.filter("coalesce(moves, begins_with_move)")
        .withColumns(
            {
                "version": (
                    F.col("moves_before") + F.row_number().over(day_window)
                ).cast("int"),
                "valid_from": F.col("landed_at"),
                "valid_to": F.coalesce(
                    F.lead("landed_at").over(day_window), "next_move"
                ),
                "opened_month": truncate_to_month(F.col("landed_at")),
            }
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*ADDRESS_HISTORY.columns[1:])
    )


def _build_daily_context(rows: DataFrame) -> DataFrame:
    """Compute the opening-change flag, prior change count and next change time per customer-day."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    preceding_days = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    following_days = preceding_days.orderBy(F.desc("day"))
    return (
        rows.groupBy("customer_id", "day")
        .agg(
            F.min_by("address", "landed_at").alias("first"),
            F.max_by("address", "landed_at").alias("last"),
            F.min("landed_at").alias("begins"),
            F.count_if("moves").alias("moves"),
            F.expr("min(if(moves, landed_at, NULL)) AS first_move"),
        )
        .withColumn(
            "begins_with_move",
            ~F.col("first").eqNullSafe(F.lag("last").over(customer_window)),
        )
        .select(
            "customer_id",
            "day",
            "begins_with_move",
            F.zeroifnull(
                F.expr("sum(moves + int(begins_with_move))").over(preceding_days)
            ).alias("moves_before"),
            F.expr("min(if(begins_with_move, begins, first_move))")
            .over(following_days)
            .alias("next_move"),
        )
    )


def _replace_versions(
    history: Table, customer_ids: DataFrame, versions: DataFrame
) -> None:
    partition_column = history.spec.partition
    columns = versions.columns
    existing_versions = materialize(
        semi_join(history.lookup(customer_ids), customer_ids, "customer_id")
    )
    outdated, metrics = materialize_with_metrics(
        anti_join_history(existing_versions, versions, columns),
        months=F.collect_set(partition_column),
    )
    partition_rows = history.read().filter(
        F.col(partition_column).isin(metrics["months"])
    )
    added = _with_inherited_keys(
        anti_join_history(versions, existing_versions, columns), outdated
    )
    merged = (
        find_orphans(partition_rows, outdated, "version_key")
        .unionByName(added)
        .hint("rebalance", partition_column)
    )
    max_key = history.last_metrics().get("highest_key", 0)
    history.replace_partitions(
        surrogate_keys(merged, "version_key", max_key),
        metrics["months"],
        highest_key=F.greatest(F.max("version_key"), F.lit(max_key)),
    )


def _with_inherited_keys(added: DataFrame, outdated: DataFrame) -> DataFrame:
    """Carry surrogate keys over from outdated versions to the added ones.

    An added version inherits the key of the earliest outdated version that has the same address
    and starts within its validity period.
    """
    address_columns = [field.name for field in _ADDRESS]
    join_key = F.struct("customer_id", "heir_from", *address_columns).alias("stay")
    added = added.withColumn("heir_from", F.col("valid_from"))
    version_starts = added.select("customer_id", "valid_from", "heir_from")
    inherited_keys = (
        as_of_join(outdated, version_starts, "customer_id", "valid_from", "heir_from")
        .groupBy(join_key)
        .agg(F.min_by("version_key", "valid_from").alias("version_key"))
    )
    return (
        added.select("*", join_key)
        .join(inherited_keys, "stay", "left")
        .drop("stay", "heir_from")
    )
