"""The standard load: validate and enrich the sources, store them and promote the valid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vendamart.model.raw import LOOKUP_BY_SOURCE
from vendamart.model.reconciled import RECONCILED
from vendamart.operators.joins import union_all
from vendamart.plans.lookups import has_lookup
from vendamart.plans.promotion import PromotionResult, promote_new_rows
from vendamart.plans.reconciled_load import load_delivery
from vendamart.quality.report import dq_summary
from vendamart.star.views import StoredStar
from vendamart.storage.logs import ProcessLog, QualityEntry, describe
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

VALIDATED_LOAD = "Validated load"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOutcome:
    """Result of a load: tables skipped for missing input, plus either the error or row counts."""

    skipped: tuple[str, ...]
    error: Exception | None = None
    entries: Sequence[QualityEntry] = ()
    orders: PromotionResult | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def raise_on_failure(self) -> None:
        if self.error is not None:
            raise self.error


def run_validated_load(warehouse: Warehouse, sources: Tables) -> LoadOutcome:
    """Load the sources into the reconciled layer and promote valid rows to the star schema.

    A table is skipped if its source is missing or its lookup has never been delivered. The run is
    recorded in the process log as completed or failed. The load is idempotent: after a failure,
    rerun it with the same sources, or with no sources if all of them were already stored.
    """
    missing_lookup = {
        name
        for name in LOOKUP_BY_SOURCE
        if not has_lookup(warehouse, sources, LOOKUP_BY_SOURCE[name])
    }
    tables = [
        name for name in RECONCILED if name in sources and name not in missing_lookup
    ]
    skipped = tuple(name for name in RECONCILED if name not in tables)
    for name in sources.keys() & skipped:
        logger.warning(
            "Skipping %s, which came without %s", name, LOOKUP_BY_SOURCE[name]
        )
    try:
        with ProcessLog(warehouse) as log, log.step(
            VALIDATED_LOAD, skipped=skipped
        ) as step:
            entries = load_delivery(warehouse, sources, tables)
            step.records_rejected = sum(entry.invalid_records for entry in entries)
            orders_result = promote_new_rows(warehouse)["orders"]
            step.records_processed = orders_result.rows_added
    except Exception as error:
        logger.error("The load failed with %s", describe(error))
        return LoadOutcome(skipped, error)
    return LoadOutcome(skipped, entries=entries, orders=orders_result)


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Return stored, valid and promoted row counts for orders, customers and products."""
    star = StoredStar(warehouse.star())
    promoted_dfs = {
        "orders": star.order_ids(),
        "customers": star.dimension("customer"),
        "products": star.dimension("product"),
    }
    loaded_counts_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS loaded_records")
        for name, df in promoted_dfs.items()
    )
    return dq_summary(warehouse.reconciled(), tuple(promoted_dfs)).join(
        loaded_counts_df, "table_name"
    )
