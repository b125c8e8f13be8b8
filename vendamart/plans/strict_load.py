"""Load sources with primary key enforcement: each attempt appends all of its rows or none."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.times import utc_now
from vendamart.model.raw import BUSINESS_TABLES
from vendamart.model.reconciled import RECONCILED
from vendamart.operators.dedupe import dedupe_keep_first
from vendamart.plans.lookups import merge_lookups
from vendamart.plans.reconciled_load import load_step_name
from vendamart.reconcile.keys import has_complete_key
from vendamart.reconcile.layer import reconcile_for_storage
from vendamart.runtime import map_concurrently
from vendamart.storage.logs import ProcessLog, describe
from vendamart.storage.status import stamp_load_metadata
from vendamart.storage.table import Table
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

logger = logging.getLogger(__name__)


class KeyViolation(ValueError):
    """Raised when incoming rows have a null key column or a duplicate key."""


def load_with_retry(
    warehouse: Warehouse, sources: Tables, tables: Iterable[str] = BUSINESS_TABLES
) -> dict[str, bool]:
    """Load each source in full; on a key violation, retry with the first row per new, non-null key.

    Every attempt is recorded in the process log. Returns a success flag for each table;
    one table's failure does not stop the others.
    """
    sources = merge_lookups(warehouse, sources)

    def load_table(name: str) -> None:
        table = warehouse.table(RECONCILED[name])
        raw_df = sources[name]

        def drop_key_violations(df: DataFrame) -> DataFrame:
            deduplicated_df = dedupe_keep_first(
                df.filter(has_complete_key(name)), table.spec.key
            )
            return table.unseen(deduplicated_df, origin=raw_df)

        def attempt_load(
            attempt_number: int, select_rows: Callable[[DataFrame], DataFrame]
        ) -> None:
            with log.step(load_step_name(name), attempt=attempt_number) as step:
                enforce_key(table, select_rows(raw_df))
                reconciled_df = reconcile_for_storage(sources, select_rows)[name]
                step.records_processed = table.append(
                    stamp_load_metadata(reconciled_df, utc_now())
                )["rows"]
                step.records_rejected = raw_df.count() - step.records_processed

        try:
            attempt_load(1, lambda df: df)
        except KeyViolation:
            attempt_load(2, drop_key_violations)

    def try_load_table(name: str) -> bool:
        try:
            load_table(name)
        except Exception as error:
            logger.error("Loading %s failed with %s", name, describe(error))
            return False
        return True

    with ProcessLog(warehouse) as log:
        return map_concurrently(warehouse.spark, try_load_table, tables)


def enforce_key(table: Table, incoming_df: DataFrame) -> None:
    """Raise `KeyViolation` if appending `incoming_df` would result in null or duplicate keys."""
    key_columns = table.spec.key
    is_complete = has_complete_key(table.spec.name)
    keys_df = incoming_df.select(*key_columns)
    if table.version().writes:
        keys_df = keys_df.unionByName(
            table.lookup(incoming_df).select(*key_columns).filter(is_complete)
        )
    null_key_count, duplicate_count = (
        keys_df.groupBy(*key_columns)
        .count()
        .agg(
            F.sum(F.when(~is_complete, F.col("count"))),
            F.sum(F.when(is_complete, F.col("count") - 1)),
        )
        .first()
    )
    if null_key_count or duplicate_count:
        raise KeyViolation(
            f"key ({', '.join(key_columns)}) of {table.spec.name}:"
            f" {null_key_count or 0} rows hold a null, {duplicate_count or 0} repeat a key"
        )


def get_load_attempts(process_log_df: DataFrame) -> DataFrame:
    """Return the process log entries that record strict load attempts."""
    return process_log_df.selectExpr(
        "process_name",
        "int(get_json_object(process_metadata, '$.attempt')) AS attempt",
        "process_type",
        "status",
        "records_processed",
        "records_rejected",
        "error_message",
    ).filter("attempt IS NOT NULL")
