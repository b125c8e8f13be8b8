"""Table specs for the data quality log and the ETL process log."""

from __future__ import annotations

from vendamart.model.spec import UTC_NOW, Field, TableSpec

QUALITY_LOG = TableSpec(
    "rdl",
    "data_quality_log",
    "One row per quality check",
    (
        Field("log_id", "bigint"),
        Field("check_timestamp", "timestamp_ntz", "In UTC", UTC_NOW),
        Field("table_name", "string"),
        Field(
            "check_type", "string", "validation, completeness, accuracy or consistency"
        ),
        Field("total_records", "bigint"),
        Field("valid_records", "bigint"),
        Field("invalid_records", "bigint"),
        Field("quality_score", "decimal(5,2)", "Valid rows, from 0 to 100"),
        Field("error_details", "string", "JSON"),
    ),
    key=("log_id",),
)

PROCESS_LOG = TableSpec(
    "rdl",
    "etl_process_log",
    "One row per step of a load",
    (
        Field("process_id", "bigint"),
        Field("process_name", "string"),
        Field("process_type", "string", "extract, transform or load"),
        Field("start_timestamp", "timestamp_ntz", "In UTC"),
        Field("end_timestamp", "timestamp_ntz", "In UTC"),
        Field("status", "string", "completed or failed"),
        Field("records_processed", "bigint"),
        Field("records_rejected", "bigint"),
        Field("error_message", "string", "Set on failure"),
        Field("process_metadata", "string", "JSON"),
    ),
    key=("process_id",),
)
