"""Ingest manually created CSV files delivered as rows of (`file_id`, `source_name`, `content`).

Headers and line endings vary between files, which Spark's CSV reader cannot handle in a single
scan. The files are split into records and fields with SQL functions instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.times import parse_timestamp
from vendamart.model.raw import business_fields
from vendamart.model.reconciled import AUDIT_FIELDS
from vendamart.model.spec import Field, TableSpec
from vendamart.runtime import materialize, map_concurrently
from vendamart.sources.csv_values import BYTE_ORDER_MARK, typed_value
from vendamart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_FILE_ID = Field("file_id", "bigint", "The file that held the record")


def get_ingest_table_spec(source: str) -> TableSpec:
    """Return the table spec for the typed records parsed from a source's CSV files."""
    fields = (_FILE_ID, *business_fields(source), *AUDIT_FIELDS)
    return TableSpec(
        "rdl", f"dropped_{source}", f"Hand-made {source}", fields, ("file_id",)
    )


def get_quarantine_table_spec(source: str) -> TableSpec:
    """Return the quarantine table spec for records with more fields than their header."""
    fields = (
        _FILE_ID,
        Field("record_number", "int", "From 1, after the header"),
        Field("record", "string", "As it stood in the file"),
    )
    return TableSpec(
        "rdl", f"set_aside_{source}", "Over-long records", fields, ("file_id",)
    )


def ingest_csv_files(warehouse: Warehouse, csv_files: DataFrame, source: str) -> None:
    """Append the records from a source's files, quarantining those with extra fields.

    Each target table skips files that it has already ingested.
    """
    records = materialize(parse_csv_files(csv_files, source))
    records_by_spec = {
        get_ingest_table_spec(source): records.filter("record IS NULL"),
        get_quarantine_table_spec(source): records.filter("record IS NOT NULL"),
    }
    metrics_by_spec = map_concurrently(
        warehouse.spark,
        lambda spec: warehouse.table(spec).insert_if_absent(records_by_spec[spec]),
        records_by_spec,
    )
    for spec, metrics in metrics_by_spec.items():
        logger.info("Added %d records to %s", metrics["rows"], spec.name)


def parse_csv_files(csv_files: DataFrame, source: str) -> DataFrame:
    """Parse a source's files, deduplicated by `file_id`, into one row per data record.

    Columns are resolved from each file's header; missing columns and missing trailing fields are
    null. `record` holds the raw text if the record has more fields than its header, else null.
    """
    files = csv_files.filter(F.col("source_name") == source).dropDuplicates(["file_id"])
    content = F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "")
    records = (
        files.select(
            "file_id",
            F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("header", F.transform(_split_fields(F.get("records", 0)), _unquote))
        .select(
            "file_id",
            "header",
            F.posexplode_outer("records").alias("record_number", "record"),
        )
        .filter("record_number > 0")
        # One file may hold most records; rebalance before parsing fields to avoid skew.
        .hint("rebalance")
        .withColumn("fields", _split_fields(F.col("record")))
    )
    has_extra_fields = F.size("fields") > F.size("header")
    return records.select(
        "file_id",
        "record_number",
        F.when(has_extra_fields, F.col("record")).alias("record"),
        *[_parse_field(field).alias(field.name) for field in business_fields(source)],
    )


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_field(field: Field) -> Column:
    position = F.array_position("header", field.name).cast("int") - 1
    text = _unquote(F.get("fields", position))
    return (
        parse_timestamp(text)
        if field.type == "timestamp_ntz"
        else typed_value(text, field.type)
    )
