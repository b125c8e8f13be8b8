"""Expose warehouse tables as temporary views for Spark SQL queries."""

from __future__ import annotations

from vendamart.model.logs import PROCESS_LOG, QUALITY_LOG
from vendamart.quality.report import dq_geocoding_status, dq_summary
from vendamart.storage.warehouse import LAYER_TABLES, Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register star tables and summaries by name, and the reconciled layer as `rdl_<name>`.

    The views are snapshots of the current tables; register them again after a load.
    """
    for spec in (*LAYER_TABLES, QUALITY_LOG, PROCESS_LOG):
        view_name = spec.name if spec.layer == "dw" else f"rdl_{spec.name}"
        warehouse.table(spec).read().createOrReplaceTempView(view_name)
    layer = warehouse.reconciled()
    dq_summary(layer).createOrReplaceTempView("rdl_v_data_quality_summary")
    dq_geocoding_status(layer).createOrReplaceTempView("rdl_v_geocoding_status")
