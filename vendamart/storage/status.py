"""Load metadata and processing status tracking for reconciled rows.

Marking a row as processed never rewrites it. Most rows are processed by the first status update
after they are written, so a ledger table records only the exceptions: a copy of each row that
stayed new and, once it is processed, its key. Regardless of table size, the new rows are then those
written since the last status update (the high-water mark) plus the ledger's open entries.

Rows whose values make them ineligible for the star schema stay new permanently. The ledger counts
them and keeps them in a separate `parked` partition, so that later promotions do not reread them.
"""

from __future__ import annotations

import dataclasses
import itertools
import logging
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vendamart.functions.times import timestamp_ntz_literal
from vendamart.model.reconciled import IS_SALE, NEW, PROCESSED, SOURCE_SYSTEM, STATUS
from vendamart.operators.joins import flag_present, null_safe_semi_join, union_all
from vendamart.operators.sieve import flag_few
from vendamart.storage.table import WRITE_COLUMN, Table
from vendamart.storage.versions import Write

PARKED = "parked"

logger = logging.getLogger(__name__)


class StatusTable(Table):
    """A reconciled table. Overwriting its rows persists their statuses and resets the ledger."""

    _opened_ledger: Table | None = None

    def read(self) -> DataFrame:
        # The optimizer eliminates this join if the query does not use the status column.
        return self._with_statuses(flag_present)

    def read_whole(self) -> DataFrame:
        return self._with_statuses(flag_few)

    def _with_statuses(self, flag_matches: Callable[..., DataFrame]) -> DataFrame:
        ledger = self._ledger()
        writes = self.version().writes
        high_water_mark = ledger.last_metrics().get("through")
        if not high_water_mark:
            return self.rows_of(writes)
        open_entries = self._open_entries(ledger, NEW, PARKED).select(self._entry())
        rows = self._rows_by_write(writes).select("*", self._entry())
        is_unmarked = F.col(WRITE_COLUMN).isin(
            [write.name for write in writes if write.last > high_water_mark]
        )
        status = F.when(is_unmarked | F.col("waits"), F.col(STATUS))
        return (
            flag_matches(rows, open_entries, "entry", "waits")
            .withColumn(STATUS, status.otherwise(PROCESSED))
            .to(self.spec.schema)
        )

    def new_rows(self) -> DataFrame:
        """Return unprocessed rows without scanning writes at or below the high-water mark."""
        return self._pending(NEW, PARKED).drop("in_ledger")

    def waiting_rows(self, among: Column | None = None) -> DataFrame:
        """Return new rows that are not parked. The key filter `among` applies to ledger rows only."""
        return self._pending(NEW, among=among).drop("in_ledger")

    def mark_where(self, condition: Column) -> dict[str, int]:
        """Atomically mark the new rows that match `condition` as processed.

        Returns the `marked` and `still_new` row counts.
        """
        is_processed = F.coalesce(condition, F.lit(False))
        return self._mark(self._pending(NEW, PARKED).withColumn("done", is_processed))

    def mark_waiting(self) -> dict[str, int]:
        """Like `mark_where`, but mark all loadable `waiting_rows` and park the rest."""
        return self._mark(self._pending(NEW).withColumn("done", self._can_load()))

    def mark_keys(
        self,
        processed_keys: DataFrame,
        key: str,
        among: Column | None = None,
        unprocessed_keys: DataFrame | None = None,
        **metadata: Any,
    ) -> dict[str, int]:
        """Like `mark_where`, but mark the pending rows whose `key` is in `processed_keys`.

        All processed keys must match the filter `among`. `unprocessed_keys` is the complement: it
        must contain every pending key that is not in `processed_keys`, and none that is. If given,
        only rows that stay new are shuffled. `metadata` can be read back with `last_marking`.
        """
        pending_df = self._pending(NEW, among=among)
        if unprocessed_keys is None:
            return self._mark(
                flag_present(pending_df, processed_keys, key, "done"), **metadata
            )
        is_processed = F.col(key).isNotNull() & ~F.col("stays")
        flagged_df = flag_few(pending_df, unprocessed_keys, key, "stays").withColumn(
            "done", is_processed
        )
        return self._mark(flagged_df, **metadata)

    def mark_all(self) -> None:
        """Mark all new rows as processed without reading any data."""
        if self.is_written():
            self._ledger().recreate(through=self.last_write())

    def last_marking(self) -> dict[str, Any]:
        """Return the metadata of the latest status update since any rows were last replaced."""
        return self._ledger().last_metrics()

    def exchange_rows(self, old: DataFrame, new: DataFrame) -> dict[str, Any]:
        """Replace `old` rows with `new`, preserving other rows' statuses and ledger entries.

        The old rows' entries are closed first, so that a failure cannot leave orphaned entries.
        """
        staged = self._stage_exchange(old, new)
        ledger = self._ledger()
        if ledger.is_written():
            entries = null_safe_semi_join(
                self._open_entries(ledger, NEW, PARKED, among=self._near(old)), old
            )
            closed_entries = entries.select(*self._entry_columns()).withColumn(
                STATUS, F.lit(PROCESSED)
            )
            metrics = ledger.last_metrics()
            still_new = metrics["still_new"] - F.count("*")
            ledger.append(
                closed_entries, through=metrics["through"], still_new=still_new
            )
        return staged.publish()

    def compact(self) -> None:
        """Compact the table and persist row statuses, which clears the ledger's closed entries."""
        if len(self.version().writes) > 1:
            self.replace(self.read())

    def _mark(self, flagged_df: DataFrame, **metadata: Any) -> dict[str, int]:
        if not self.version().writes:
            return {"marked": 0, "still_new": 0}
        ledger = self._ledger()
        observation = Observation()
        key_columns = self._entry_columns()
        value_columns = [
            name for name in self.spec.columns if name not in (*key_columns, STATUS)
        ]
        status = (
            F.when(F.col("done"), PROCESSED)
            .when(self._can_load(), NEW)
            .otherwise(PARKED)
        )
        # Open an entry for each untracked row that stays new; close those of rows now processed.
        entries = (
            flagged_df.observe(observation, F.expr("count_if(done) AS marked"))
            .filter("done = in_ledger")
            .withColumns(
                {STATUS: status}
                | {c: F.expr(f"if(done, NULL, {c})") for c in value_columns}
            )
        )
        net_change = F.expr(f"count(*) - 2 * count_if({STATUS} = '{PROCESSED}')")
        still_new = net_change + ledger.last_metrics().get("still_new", 0)
        metrics = ledger.append(
            entries, through=self.last_write(), still_new=still_new, **metadata
        )
        logger.info(
            "Marked %d rows of %s as processed",
            observation.get["marked"],
            self.spec.name,
        )
        return {**observation.get, "still_new": metrics["still_new"]}

    def _mergeable_runs(self) -> list[list[Write]]:
        """Group writes so that compaction never crosses the high-water mark."""
        writes = self.version().writes
        high_water_mark = self.last_marking().get("through", 0)
        return [
            list(group)
            for _, group in itertools.groupby(
                writes, lambda w: w.last > high_water_mark
            )
        ]

    def _ledger(self) -> Table:
        path = f"{self.path}/_ledger/{self.version().rewritten}"
        if not self._opened_ledger or self._opened_ledger.path != path:
            cluster_key = "order_id" if "order_id" in self.spec.columns else None
            spec = dataclasses.replace(
                self.spec, partition=STATUS, clustered_by=cluster_key
            )
            self._opened_ledger = Table(self.spark, spec, path)
        return self._opened_ledger

    def _pending(self, *statuses: str, among: Column | None = None) -> DataFrame:
        ledger = self._ledger()
        unmarked_df = self.written_after(ledger.last_metrics().get("through", 0))
        rows = unmarked_df.filter(f"{STATUS} = '{NEW}'").selectExpr(
            "*", "false AS in_ledger"
        )
        if ledger.is_written():
            entries = self._open_entries(ledger, *statuses, among=among)
            rows = rows.unionByName(entries.selectExpr("*", "true AS in_ledger"))
        return rows

    def _open_entries(
        self, ledger: Table, *statuses: str, among: Column | None = None
    ) -> DataFrame:
        def read_entries(status: str) -> DataFrame:
            entries = ledger.read_partition(status).select("*", self._entry())
            return entries if among is None else entries.filter(among)

        open_entries = union_all(map(read_entries, statuses)).join(
            read_entries(PROCESSED), "entry", "left_anti"
        )
        return open_entries.drop("entry").withColumn(STATUS, F.lit(NEW))

    def _can_load(self) -> Column:
        return F.expr(IS_SALE if self.spec.name == "orders" else "rdl_is_valid")

    def _entry_columns(self) -> tuple[str, ...]:
        extra_columns = (
            {"order_id"}.intersection(self.spec.columns).difference(self.spec.key)
        )
        return ("source_row", *self.spec.key, *extra_columns)

    def _entry(self) -> Column:
        return F.struct(*self._entry_columns()).alias("entry")


def stamp_load_metadata(
    rows: DataFrame, loaded_at: datetime, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Add the load timestamp, the source system and the initial status `new`."""
    return rows.withColumns(
        {
            "rdl_load_timestamp": timestamp_ntz_literal(loaded_at),
            "rdl_source_system": F.lit(source_system),
            STATUS: F.lit(NEW),
        }
    )


def mark_processed(
    table: StatusTable, condition: Column | None = None
) -> dict[str, int]:
    """Mark the rows that match `condition` (all new rows by default) as processed.

    Returns row counts: `matched` (stored rows that match), `marked` (matching rows that were new)
    and `still_new` (rows that remain unprocessed).
    """
    if condition is None:
        counts = table.mark_where(F.col(STATUS) == NEW)
        return {"matched": counts["marked"], **counts}
    matched_count = table.read().filter(condition).count()
    logger.info("%d rows of %s match the condition", matched_count, table.spec.name)
    return {"matched": matched_count, **table.mark_where(condition)}
