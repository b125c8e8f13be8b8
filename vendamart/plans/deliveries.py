"""Open a folder of exports for loading into a warehouse."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import functions as F

from vendamart.model.raw import SOURCES
from vendamart.model.reconciled import LOOKUP_TABLES, RECONCILED
from vendamart.model.spec import Field, TableSpec
from vendamart.runtime import materialize, map_concurrently
from vendamart.sources.csv_exports import POSITIONS_PER_FILE, read_sources, source_files
from vendamart.sources.parquet_exports import find_exports
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables, records_to_dataframe

_FILE_VERSION = (
    Field("file", "string"),
    Field("length", "bigint", "Bytes"),
    Field("modified", "bigint", "Microseconds since 1970"),
)


def open_delivery(
    warehouse: Warehouse, folder: str, multiline_sources: Collection[str] = SOURCES
) -> Tables:
    """Read the sources in a folder from Parquet exports if there are any, otherwise from CSV.

    A load scans each source several times, so CSV is parsed once and materialized in scratch space.
    The warehouse records the `source_row` range of each plain file, so rereading a file gives the
    same rows. A file is identified by its path, size and modification time.
    """
    spark = warehouse.spark
    if exports := find_exports(spark, folder):
        return exports
    names = [name for name in SOURCES if source_files(spark, folder, name)]
    if not names:
        raise FileNotFoundError(f"No source in {folder}")
    assign_file_numbers = functools.partial(_get_or_assign_file_numbers, warehouse)
    sources = read_sources(spark, folder, names, multiline_sources, assign_file_numbers)
    return map_concurrently(spark, lambda name: materialize(sources[name]), names)


def _get_or_assign_file_numbers(
    warehouse: Warehouse, source: str, files: list[str]
) -> dict[str, int]:
    key = tuple(field.name for field in _FILE_VERSION)
    fields = (
        *_FILE_VERSION,
        Field("number", "bigint", "Of the file's range of source rows"),
    )
    registry = warehouse.table(
        TableSpec("files", source, "The plain files seen", fields, key)
    )
    file_metadata = warehouse.spark.read.load(
        list(map(unquote, files)), "binaryFile"
    ).selectExpr(
        "input_file_name() AS file",
        "length",
        "unix_micros(modificationTime) AS modified",
    )
    versions = sorted(file_metadata.join(registry.read(), list(key), "left").collect())
    file_numbers = {version.file: version.number for version in versions}
    if new_versions := [
        version.asDict() for version in versions if version.number is None
    ]:
        for version, number in zip(
            new_versions,
            itertools.count(_get_max_file_number(warehouse, registry.spec) + 1),
        ):
            file_numbers[version["file"]] = version["number"] = number
        registry.append(
            records_to_dataframe(warehouse.spark, new_versions, registry.spec.schema)
        )
    return file_numbers


def _get_max_file_number(warehouse: Warehouse, registry_spec: TableSpec) -> int:
    """Return the highest range number used by a registered file or by rows loaded another way."""
    writes = (
        warehouse.table((LOOKUP_TABLES | RECONCILED)[registry_spec.name])
        .version()
        .writes
    )
    max_registered = (
        warehouse.table(registry_spec).read().agg(F.max("number")).first()[0] or 0
    )
    return max(
        [
            max_registered,
            *((write.positions[1] or 0) // POSITIONS_PER_FILE for write in writes),
        ]
    )
