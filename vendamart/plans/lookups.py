"""Accumulate the two lookup tables across deliveries, so enrichment uses all data received."""

from __future__ import annotations

from collections import ChainMap

from vendamart.model.reconciled import LOOKUP_TABLES
from vendamart.reconcile.layer import build_lookup
from vendamart.runtime import map_concurrently
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables


def merge_lookups(warehouse: Warehouse, sources: Tables) -> Tables:
    """Merge a delivery's lookups into the stored ones and return its sources with merged lookups.

    A lookup keeps one row per category or zip prefix. The merge is idempotent and independent of
    delivery order.
    """

    def merge_lookup(source: str) -> None:
        table = warehouse.table(LOOKUP_TABLES[source])
        table.replace(build_lookup(source, sources[source], table.read()))

    map_concurrently(
        warehouse.spark,
        merge_lookup,
        [name for name in LOOKUP_TABLES if name in sources],
    )
    return ChainMap(dict(warehouse.lookups()), sources)


def has_lookup(warehouse: Warehouse, sources: Tables, source: str) -> bool:
    """Return whether the lookup is available from this delivery or an earlier one."""
    return source in sources or warehouse.table(LOOKUP_TABLES[source]).is_written()
