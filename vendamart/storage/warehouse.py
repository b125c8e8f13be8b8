"""Access to all tables stored under a warehouse root directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vendamart.model.reconciled import LOOKUP_TABLES, RECONCILED
from vendamart.model.spec import Field, TableSpec
from vendamart.model.star import FACT_SALES_ITEMS, STAR
from vendamart.model.summaries import SUMMARIES
from vendamart.runtime import map_concurrently, new_scratch_path
from vendamart.storage.status import StatusTable
from vendamart.storage.table import Table
from vendamart.tables import LazyTables, Tables

LAYER_TABLES = (
    *RECONCILED.values(),
    *LOOKUP_TABLES.values(),
    *STAR.values(),
    FACT_SALES_ITEMS,
    *SUMMARIES.values(),
)


class Warehouse:
    """Manages the tables at `<root>/<layer>/<table>`. Writes by other instances are visible."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._opened: dict[TableSpec, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def exists(self) -> bool:
        """Return whether anything has been loaded into the reconciled layer."""
        return any(self.table(spec).is_written() for spec in RECONCILED.values())

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`. A table that was never written reads as empty."""
        if spec not in self._opened:
            table_class = StatusTable if spec == RECONCILED.get(spec.name) else Table
            self._opened[spec] = table_class(
                self.spark, spec, f"{self.root}/{spec.layer}/{spec.name}"
            )
        return self._opened[spec]

    def reconciled_table(self, name: str) -> StatusTable:
        return self.table(RECONCILED[name])

    def reconciled(self) -> Tables:
        """Return the reconciled tables, each snapshotted on first access."""
        return self._read(RECONCILED)

    def pending(self) -> Tables:
        """Like `reconciled`, but return only new rows, excluding those parked as unloadable."""
        return LazyTables(
            RECONCILED, lambda name: self.reconciled_table(name).waiting_rows()
        )

    def lookups(self) -> Tables:
        """Return the lookup tables that have been loaded."""
        loaded_specs = [
            spec for spec in LOOKUP_TABLES.values() if self.table(spec).is_written()
        ]
        return self._read({spec.name: spec for spec in loaded_specs})

    def star(self) -> Tables:
        """Return the dimension and fact tables, each snapshotted on first access."""
        return self._read(STAR)

    def full_refresh(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        table = self.table(spec)
        table.replace(rows)
        return table.read()

    def save_result(self, layer: str, name: str, result: DataFrame) -> DataFrame:
        """Save a result with its own schema to `<layer>/<name>`, overwriting any previous one."""
        fields = tuple(Field(*column) for column in result.dtypes)
        return self.full_refresh(
            TableSpec(layer, name, "A saved result", fields), result
        )

    def create_layers(self) -> None:
        """Recreate all tables in both layers, empty, from their specs. Log tables are preserved."""
        map_concurrently(
            self.spark, lambda spec: self.table(spec).recreate(), LAYER_TABLES
        )

    def _read(self, specs: Mapping[str, TableSpec]) -> Tables:
        return LazyTables(specs, lambda name: self.table(specs[name]).read())
