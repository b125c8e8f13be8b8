"""Write dimension and fact tables to a warehouse."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.model.reconciled import ZIP_POINTS
from vendamart.model.spec import TableSpec
from vendamart.model.star import DIMENSIONS, FACT_SALES, surrogate_key
from vendamart.operators.keys import surrogate_keys
from vendamart.reconcile.geolocation import select_zip_points
from vendamart.runtime import (
    materialize_with_metrics,
    map_concurrently,
    run_concurrently,
)
from vendamart.star.dimensions import (
    KEYED_BY_SOURCE_ROW,
    DIMENSION_SOURCES,
    DIMENSION_REFERENCED_BY,
    dim_geography,
    dimensions,
)
from vendamart.star.fact import build_fact_rows
from vendamart.storage.table import Table
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

# Covers every five-digit prefix. The columns joined to customers and sellers have a small, fixed width.
MOST_BROADCAST_ZIPS = 100_000


def rebuild_star(
    warehouse: Warehouse, layer: Tables, origin: Tables | None = None
) -> dict[str, int]:
    """Replace all seven star tables, geography first and the fact last; return their row counts."""
    row_counts = replace_dimensions(warehouse, layer)
    return row_counts | {FACT_SALES.name: replace_fact(warehouse, layer, origin=origin)}


def replace_fact(
    warehouse: Warehouse,
    layer: Tables,
    fact: TableSpec = FACT_SALES,
    origin: Tables | None = None,
) -> int:
    """Rebuild either fact table using the stored dimensions' keys; return its row count.

    Passing the layer's `origin` can avoid shuffles; see `build_fact_rows`.
    """
    sales = _assign_sales_keys(
        build_fact_rows(layer, warehouse.star(), fact, origin), above=0
    )
    return warehouse.table(fact).replace(sales, highest_key=F.max("sales_key"))["rows"]


def store_sales(
    fact: Table, sales: DataFrame, replaced_months: Iterable[date] = ()
) -> int:
    """Append fact rows, overwriting any `replaced_months` partitions; return the number written.

    Each write records the maximum key assigned so far, so the next need not scan the fact for it.
    """
    max_key = fact.last_metrics().get("highest_key")
    if max_key is None:
        max_key = (
            fact.is_written() and fact.read().agg(F.max("sales_key")).first()[0]
        ) or 0
    new_max_key = F.greatest(F.max("sales_key"), F.lit(max_key))
    keyed_sales = _assign_sales_keys(sales, above=max_key)
    return fact.replace_partitions(
        keyed_sales, replaced_months, highest_key=new_max_key
    )["rows"]


def _assign_sales_keys(sales: DataFrame, above: int) -> DataFrame:
    """Rebalance fact rows by month for well-sized files and assign a `sales_key` to new rows."""
    return surrogate_keys(sales.hint("rebalance", "order_month"), "sales_key", above)


def get_pruned_dimensions(warehouse: Warehouse, layer: Tables) -> Tables:
    """Return the star tables, pruning large dimensions to keys in the layer's orders and items."""

    def prune_dimension(name: str) -> DataFrame:
        return warehouse.table(DIMENSIONS[name]).lookup(
            layer[DIMENSION_REFERENCED_BY[name]]
        )

    clustered_dims = [name for name, spec in DIMENSIONS.items() if spec.clustered_by]
    return ChainMap(
        map_concurrently(warehouse.spark, prune_dimension, clustered_dims),
        warehouse.star(),
    )


def replace_dimensions(warehouse: Warehouse, layer: Tables) -> dict[str, int]:
    """Rebuild the dimensions from a reconciled layer; return their row counts."""
    return _write_dimensions(warehouse, layer, Table.replace)


def extend_dimensions(
    warehouse: Warehouse, layer: Tables, is_stored: bool = False
) -> dict[str, int]:
    """Insert missing dimension rows, preserving existing rows and keys; return the insert counts.

    If `is_stored` is true, the layer is read in ID ranges that the dimension writes can reuse.
    """

    def insert_missing(table: Table, df: DataFrame) -> dict:
        is_shuffled_by_zip = (
            "geography_key" in table.spec.columns and not _can_broadcast_zips(warehouse)
        )
        return table.insert_if_absent(
            df, in_ranges=is_stored and not is_shuffled_by_zip
        )

    return _write_dimensions(warehouse, layer, insert_missing)


def merge_dimensions(warehouse: Warehouse, changes: Tables) -> None:
    """Like `extend_dimensions`, but upsert from reconciled rows that may supersede earlier ones.

    A dimension file is rewritten only if it contains a row whose source row has been superseded.
    """

    def upsert(table: Table, df: DataFrame) -> dict:
        name = table.spec.name
        if DIMENSION_SOURCES[name] in KEYED_BY_SOURCE_ROW:
            (natural_key,), surrogate_column = table.spec.key, surrogate_key(name)
            incoming_keys = changes[DIMENSION_SOURCES[name]].select(
                natural_key, "source_row"
            )
            conflicts = (
                table.lookup(incoming_keys)
                .join(incoming_keys, natural_key)
                .filter(f"{surrogate_column} <> source_row")
            )
            superseded_keys, metrics = materialize_with_metrics(
                conflicts.select(natural_key, surrogate_column)
            )
            if metrics["rows"]:
                return table.exchange_rows(
                    superseded_keys, table.unseen(df, [natural_key, surrogate_column])
                )
        return table.insert_if_absent(df)

    _write_dimensions(warehouse, changes, upsert)


def _can_broadcast_zips(warehouse: Warehouse) -> bool:
    writes = warehouse.table(DIMENSIONS["dim_geography"]).version().writes
    return sum(write.rows for write in writes) <= MOST_BROADCAST_ZIPS


def _write_dimensions(
    warehouse: Warehouse, layer: Tables, write_fn: Callable[[Table, DataFrame], dict]
) -> dict[str, int]:
    """Write each dimension whose source is in `layer`."""

    def write_tables(dims: Tables, *names: str) -> dict[str, int]:
        def write_table(name: str) -> int:
            return write_fn(warehouse.table(DIMENSIONS[name]), dims[name])["rows"]

        return map_concurrently(
            warehouse.spark,
            write_table,
            [n for n in names if DIMENSION_SOURCES[n] in layer],
        )

    def write_geography_and_dependents() -> dict[str, int]:
        row_counts = {}
        geography = warehouse.table(DIMENSIONS["dim_geography"])
        if "geolocation" in layer:
            has_zip_points = ZIP_POINTS.name in layer
            zip_points = (
                layer[ZIP_POINTS.name]
                if has_zip_points
                else select_zip_points(layer["geolocation"])
            )
            row_counts = write_tables(
                {"dim_geography": dim_geography(zip_points)}, "dim_geography"
            )
        zip_lookup = geography.read() if geography.is_written() else None
        if zip_lookup is not None and _can_broadcast_zips(warehouse):
            zip_lookup = F.broadcast(zip_lookup)
        return row_counts | write_tables(
            dimensions(layer, zip_lookup), "dim_customer", "dim_seller"
        )

    geo_row_counts, other_row_counts = run_concurrently(
        warehouse.spark,
        write_geography_and_dependents,
        lambda: write_tables(
            dimensions(layer), "dim_product", "dim_time", "dim_payment"
        ),
    )
    return geo_row_counts | other_row_counts
