"""A catalog of the warehouse's tables, built from stored table metadata only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vendamart.storage.files import find_files
from vendamart.storage.versions import VersionLog
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import records_to_dataframe

_CATALOG_SCHEMA = (
    "layer string, table_name string, table_comment string, position int, column_name string,"
    " data_type string, is_key boolean, default_value string, column_comment string"
)


def read_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every table, including empty ones. Reads no data files."""
    spark = warehouse.spark
    table_paths = find_files(spark, warehouse.root, "*/*")
    versions = [VersionLog(spark, path).latest() for path in table_paths]
    columns = [
        {
            "layer": table["layer"],
            "table_name": table["name"],
            "table_comment": table["comment"],
            "position": position,
            "column_name": field["name"],
            "data_type": field["type"],
            "is_key": field["name"] in table["key"],
            "default_value": field["default"],
            "column_comment": field["comment"],
        }
        for table in (version.table for version in versions if version.number)
        for position, field in enumerate(table["fields"], 1)
    ]
    return records_to_dataframe(spark, columns, _CATALOG_SCHEMA)
