"""Queries that load a data directory's manually created CSV files into a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendamart.model.raw import business_columns
from vendamart.model.reconciled import STATUS
from vendamart.sources.csv_drops import get_ingest_table_spec, ingest_csv_files
from vendamart.sources.parquet_exports import read_extra_table
from vendamart.storage.warehouse import Warehouse


def csv_reviews_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review CSV files and return their records, preserving multi-line comments."""
    return _ingest_and_read(spark, data_dir, "reviews")


def csv_products_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product CSV files and return their records conformed to the target schema."""
    return _ingest_and_read(spark, data_dir, "products", "rdl_is_valid", STATUS)


def _ingest_and_read(
    spark: SparkSession, data_dir: str, source: str, *defaulted_columns: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest_csv_files(warehouse, read_extra_table(spark, data_dir, "csv_drops"), source)
    ingested = warehouse.table(get_ingest_table_spec(source)).read()
    return ingested.select("file_id", *business_columns(source), *defaulted_columns)
