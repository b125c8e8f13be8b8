"""Read Parquet exports stored as `raw_<source>.parquet` files or directories in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vendamart.model.raw import BUSINESS_TABLES, SOURCES
from vendamart.storage.files import find_files
from vendamart.tables import LazyTables, Tables

# Optional tables that make analyses more accurate, mapped to their base file names.
EXTRA_TABLES = {
    "product_costs": "raw_product_costs",
    "commission_rates": "raw_commission_rates",
    "labelled_comments": "labelled_comments",
}


def read_exports(spark: SparkSession, data_dir: str, *lookups: str) -> Tables:
    """Lazily read the seven business tables and the given lookup tables."""
    return _read(spark, data_dir, (*BUSINESS_TABLES, *lookups))


def find_exports(spark: SparkSession, data_dir: str) -> Tables:
    """Return whichever of the nine source tables exist in `data_dir`."""
    available = [
        name for name in SOURCES if find_files(spark, data_dir, _file_name(name))
    ]
    return _read(spark, data_dir, available)


def read_extra_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an additional table from `data_dir`, such as the logs of earlier loads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_extra_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the `EXTRA_TABLES` that exist in `data_dir`."""
    available = [
        name
        for name in EXTRA_TABLES
        if find_files(spark, data_dir, f"{EXTRA_TABLES[name]}.parquet")
    ]
    return LazyTables(
        available, lambda name: read_extra_table(spark, data_dir, EXTRA_TABLES[name])
    )


def _read(spark: SparkSession, data_dir: str, names: Iterable[str]) -> Tables:
    def read_source(name: str) -> DataFrame:
        return spark.read.schema(SOURCES[name].schema).parquet(
            f"{data_dir}/{_file_name(name)}"
        )

    return LazyTables(names, read_source)


def _file_name(source: str) -> str:
    return f"raw_{source}.parquet"
