"""Export current table snapshots as plain Parquet for external tools."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendamart.functions.numbers import MONEY_TOTAL_TYPE, total
from vendamart.functions.times import utc_now
from vendamart.model.reconciled import PROCESSED, RECONCILED, STATUS
from vendamart.model.star import STAR
from vendamart.operators.joins import union_all
from vendamart.runtime import PARQUET_CODEC, map_concurrently
from vendamart.storage.files import create_file, find_files, rename
from vendamart.storage.warehouse import Warehouse

EXPORTED_TABLES = {**RECONCILED, **STAR}

_DECLARATION_FILE = "_DECLARATION.json"
# The column summed for each table's control total, which consumers can reconcile against.
_CONTROL_TOTAL_COLUMNS = {
    "order_items": "price",
    "payments": "payment_value",
    "fact_sales": "price",
}


def export_tables(
    warehouse: Warehouse, target: str, names: Iterable[str] = EXPORTED_TABLES
) -> None:
    """Export each table's current snapshot to a flat directory, `<target>/<layer>/<table>`.

    All tables are staged before any directory is swapped. Nothing is deleted: a previous export is
    archived in the sibling directory `<target>_earlier`. Raises `FileExistsError` if a destination
    exists and is not an export.
    """
    spark = warehouse.spark
    run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    specs = {_get_export_path(name): EXPORTED_TABLES[name] for name in names}
    existing_paths = [path for path in specs if find_files(spark, target, path)]
    for path in existing_paths:
        if not find_files(spark, target, f"{path}/{_DECLARATION_FILE}"):
            raise FileExistsError(f"{target}/{path} exists and is not an export")

    def stage_export(path: str) -> None:
        spec = specs[path]
        staging_dir = f"{target}/_incoming/{run_id}/{path}"
        warehouse.table(spec).read_whole().write.parquet(
            staging_dir, compression=PARQUET_CODEC
        )
        create_file(
            spark,
            f"{staging_dir}/{_DECLARATION_FILE}",
            json.dumps(spec.declaration(), indent=1),
        )

    map_concurrently(spark, stage_export, specs)
    for path in specs:
        if path in existing_paths:
            rename(
                spark,
                f"{target}/{path}",
                f"{target.rstrip('/')}_earlier/{run_id}/{path}",
            )
        rename(spark, f"{target}/_incoming/{run_id}/{path}", f"{target}/{path}")


def compute_control_totals(
    spark: SparkSession, target: str, names: Iterable[str] = EXPORTED_TABLES
) -> DataFrame:
    """Compute row counts, total amounts and processed order counts from the exported Parquet."""

    def compute_table_totals(name: str) -> DataFrame:
        amount = (
            total(_CONTROL_TOTAL_COLUMNS[name])
            if name in _CONTROL_TOTAL_COLUMNS
            else F.lit(None)
        )
        processed_count = (
            F.count_if(F.col(STATUS) == PROCESSED) if name == "orders" else F.lit(None)
        )
        return spark.read.parquet(f"{target}/{_get_export_path(name)}").agg(
            F.lit(EXPORTED_TABLES[name].layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("record_count"),
            amount.cast(MONEY_TOTAL_TYPE).alias("amount"),
            processed_count.cast("bigint").alias("processed_records"),
        )

    return union_all(map_concurrently(spark, compute_table_totals, names).values())


def _get_export_path(name: str) -> str:
    return f"{EXPORTED_TABLES[name].layer}/{name}"
