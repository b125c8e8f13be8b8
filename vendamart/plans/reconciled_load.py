"""Load the reconciled layer, either incrementally per delivery or as a full refresh."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.times import utc_now
from vendamart.model.logs import QUALITY_LOG
from vendamart.model.raw import LOOKUP_BY_SOURCE
from vendamart.model.reconciled import LOOKUP_TABLES, RECONCILED
from vendamart.plans.lookups import merge_lookups
from vendamart.reconcile.keys import row_identity_columns
from vendamart.reconcile.layer import (
    filter_keyed_rows,
    build_lookup,
    reconcile_for_storage,
)
from vendamart.runtime import map_concurrently, run_concurrently
from vendamart.star.dimensions import KEYED_BY_SOURCE_ROW
from vendamart.storage.logs import ProcessLog, QualityEntry, quality_log_rows
from vendamart.storage.status import stamp_load_metadata
from vendamart.storage.table import StagedWrite, Table
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables


def load_step_name(table_name: str) -> str:
    """Return the process log step name for a load into a reconciled table."""
    return f"Load to rdl.{table_name}"


def load_reconciled(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    raw_df: DataFrame | None = None,
    rebuild: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, int]:
    """Append reconciled rows with new keys, adding load metadata. Return `rows` and `valid` counts.

    Pass the source rows as `raw_df` to avoid reconciling them again just to get their keys.
    `rebuild` is the transform that produced `df`; passing it saves shuffles. See `Table.unseen`.
    """
    table = warehouse.table(RECONCILED[name])
    origin_df = None if raw_df is None else filter_keyed_rows(name, raw_df)
    new_df = stamp_load_metadata(
        table.unseen(df, row_identity_columns(name), origin_df, rebuild), utc_now()
    )
    staged = table.stage_append(new_df, valid=F.count_if("rdl_is_valid"))
    if name in KEYED_BY_SOURCE_ROW:
        reject_reused_source_rows(
            table, table.rows_of([staged.write]), staged.write.positions
        )
    return staged.publish()


def reject_reused_source_rows(
    table: Table, new_df: DataFrame, source_row_range: Sequence = ()
) -> None:
    """Raise `ValueError` if a new row reuses a stored `source_row`, which becomes a dimension key.

    Reads only the `source_row` column, and only from writes whose range overlaps the new rows.
    """
    min_row, max_row = (
        source_row_range or new_df.agg(F.min("source_row"), F.max("source_row")).first()
    )
    if overlapping_writes := [
        write for write in table.version().writes if write.overlaps(min_row, max_row)
    ]:
        (key,) = table.spec.key
        existing_df = table.rows_of(overlapping_writes).filter(
            F.col("source_row").between(min_row, max_row)
        )
        if (
            conflict := new_df.join(existing_df.select("source_row"), "source_row")
            .select(key)
            .first()
        ):
            raise ValueError(
                f"{key} {conflict[0]} has the source_row of another, stored row"
            )


def load_delivery(
    warehouse: Warehouse,
    sources: Tables,
    tables: Iterable[str] | None = None,
    **details: Any,
) -> list[QualityEntry]:
    """Reconcile one delivery and append it to `tables` (default: all tables in the delivery).

    Stored rows are immutable, so reloading a delivery is idempotent. Enrichment uses the lookups
    from this and all earlier deliveries; payment totals cover only this delivery's payments.
    Each table load is recorded in the process and quality logs, along with `details`.
    """
    table_names = [
        name for name in (RECONCILED if tables is None else tables) if name in sources
    ]
    entries = []

    def load_table(inputs: Tables, name: str) -> None:
        def reconcile_table(raw_df: DataFrame) -> DataFrame:
            return reconcile_for_storage(ChainMap({name: raw_df}, inputs))[name]

        with log.step(load_step_name(name), **details) as step:
            metrics = load_reconciled(
                warehouse,
                name,
                reconcile_table(sources[name]),
                sources[name],
                reconcile_table,
            )
            # The count is cheap because Parquet stores row counts in its footers.
            received = sources[name].count()
            appended = metrics["rows"]
            valid = metrics["valid"]
            step.records_processed, step.records_rejected = (
                appended,
                received - appended,
            )
        entry_details = {**details, "received_records": received}
        entries.append(
            QualityEntry(
                name, "validation", appended, valid, appended - valid, entry_details
            )
        )

    def load_tables(inputs: Tables, enriched: bool) -> None:
        selected_tables = [
            name for name in table_names if (name in LOOKUP_BY_SOURCE) == enriched
        ]
        map_concurrently(warehouse.spark, partial(load_table, inputs), selected_tables)

    try:
        with ProcessLog(warehouse) as log:
            run_concurrently(
                warehouse.spark,
                lambda: load_tables(merge_lookups(warehouse, sources), enriched=True),
                lambda: load_tables(sources, enriched=False),
            )
    finally:
        # Write quality entries for the tables that loaded, even if another table failed.
        if entries:
            warehouse.table(QUALITY_LOG).append(
                quality_log_rows(warehouse.spark, entries)
            )
    return entries


def replace_layer(
    warehouse: Warehouse,
    sources: Tables,
    build_layer: Callable[[Tables], Tables] = reconcile_for_storage,
) -> None:
    """Overwrite the stored tables and lookups from `sources`, building tables with `build_layer`.

    All writes are staged before any is published, so an unreadable source changes nothing.
    """
    loaded_at = utc_now()

    def stage_table(layer: Tables, name: str) -> StagedWrite:
        with log.step(load_step_name(name)) as step:
            df = stamp_load_metadata(layer[name], loaded_at)
            staged = warehouse.table(RECONCILED[name]).stage_replacement(df)
            step.records_processed = staged.metrics["rows"]
        return staged

    def stage_lookup(name: str) -> StagedWrite:
        lookup_df = build_lookup(name, sources[name])
        return warehouse.table(LOOKUP_TABLES[name]).stage_replacement(lookup_df)

    def stage_tables(inputs: Tables, enriched: bool) -> list[StagedWrite]:
        layer = build_layer(inputs)
        selected_tables = [
            name for name in layer if (name in LOOKUP_BY_SOURCE) == enriched
        ]
        return list(
            map_concurrently(
                warehouse.spark, partial(stage_table, layer), selected_tables
            ).values()
        )

    def stage_enriched() -> list[StagedWrite]:
        # Write lookups first so Spark knows their size and can broadcast small ones to avoid a shuffle.
        staged_lookups = map_concurrently(
            warehouse.spark, stage_lookup, LOOKUP_TABLES.keys() & set(sources)
        )
        lookup_dfs = {
            LOOKUP_TABLES[name]
            .name: warehouse.table(LOOKUP_TABLES[name])
            .rows_of([staged.write])
            for name, staged in staged_lookups.items()
        }
        return [
            *stage_tables(ChainMap(lookup_dfs, sources), enriched=True),
            *staged_lookups.values(),
        ]

    with ProcessLog(warehouse) as log:
        unenriched_writes, enriched_writes = run_concurrently(
            warehouse.spark,
            lambda: stage_tables(sources, enriched=False),
            stage_enriched,
        )
        for staged in (*unenriched_writes, *enriched_writes):
            staged.publish()
