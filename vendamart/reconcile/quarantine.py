"""Quarantine the rows that reconciliation drops or flags, so they can be fixed upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.classes import first_matching_label
from vendamart.model.raw import SOURCE_ROW, SOURCES
from vendamart.model.spec import Field, TableSpec, conform_to_schema
from vendamart.operators.dedupe import find_duplicate_keys
from vendamart.operators.joins import skew_join, union_all
from vendamart.operators.rules import apply_rules
from vendamart.reconcile.geolocation import has_valid_location, round_points
from vendamart.reconcile.keys import has_complete_key
from vendamart.reconcile.layer import reconcile
from vendamart.reconcile.orders import order_rules
from vendamart.reconcile.parties import customer_rules
from vendamart.reconcile.products import product_rules
from vendamart.tables import Tables

QUARANTINE = TableSpec(
    "rdl",
    "rejected_rows",
    "Source rows that were dropped or flagged",
    (
        Field("table_name", "string"),
        SOURCE_ROW,
        Field("reason", "string", "unusable key, repeated key or invalid"),
        Field("kept_source_row", "bigint", "The row kept instead of a repeated one"),
        Field("errors", "string", "The rules that an invalid row breaks"),
        Field("source_values", "string", "The row as it arrived, in JSON"),
    ),
    key=("table_name", "source_row"),
)

_RULES = {"orders": order_rules, "customers": customer_rules, "products": product_rules}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_rejected_rows(sources: Tables) -> DataFrame:
    """Return every source row that is dropped or flagged invalid, with its rejection reason."""
    return union_all(
        _get_rejected_source_rows(sources[name], name) for name in reconcile(sources)
    )


def _get_rejected_source_rows(raw: DataFrame, name: str) -> DataFrame:
    key = SOURCES[name].key
    df = raw.withColumn("as_arrived", F.struct("*"))
    if name == "geolocation":
        df = round_points(df.withColumn("usable", has_valid_location()))
    else:
        df = df.withColumn(
            "usable", F.lit(True) if name == "orders" else has_complete_key(name)
        )
    df = skew_join(df, find_duplicate_keys(df.filter("usable"), key), key, "left")
    reason = first_matching_label(
        {
            "unusable key": F.expr("usable IS NOT TRUE"),
            "repeated key": F.expr("source_row > first_row"),
            "invalid": F.expr("NOT rdl_is_valid"),
        }
    )
    rejected = (
        apply_rules(df, _RULES[name]() if name in _RULES else [])
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .withColumns(
            {
                "table_name": F.lit(name),
                "kept_source_row": F.expr(
                    "if(reason = 'repeated key', first_row, NULL)"
                ),
                "errors": F.expr("if(reason = 'invalid', rdl_validation_errors, NULL)"),
                "source_values": F.to_json("as_arrived", _JSON_OPTIONS),
            }
        )
    )
    return conform_to_schema(rejected, QUARANTINE)
