"""Data quality reports for the reconciled layer."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import percentage
from vendamart.functions.times import timestamp_ntz_literal, utc_now
from vendamart.operators.joins import flag_present, union_all
from vendamart.quality.integrity import (
    BUSINESS_RULES,
    ITEM_PRODUCT,
    ORDER_CUSTOMER,
    BusinessRule,
    ForeignKey,
)
from vendamart.tables import Tables

VALIDATED_TABLES = ("orders", "customers", "products")
ESSENTIAL_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_status"),
    "customers": ("customer_id", "customer_city", "customer_state"),
    "products": ("product_id", "product_category_name"),
}


def dq_report(
    layer: Tables,
    as_of: datetime | None = None,
    columns: Mapping[str, Sequence[str]] = ESSENTIAL_COLUMNS,
    foreign_keys: Sequence[ForeignKey] = (ORDER_CUSTOMER, ITEM_PRODUCT),
    rules: Sequence[BusinessRule] = BUSINESS_RULES,
) -> DataFrame:
    """Build a timestamped report of column completeness, orphan rows and business rule violations.

    All metrics for a table are computed in a single pass.
    """
    flagged_dfs: dict[str, DataFrame] = {}
    findings = defaultdict(list)
    for table, column_names in columns.items():
        for column in column_names:
            score = percentage(F.count(column), F.count("*"))
            findings[table].append(
                _finding_struct("completeness", f"{table}.{column}", score=score)
            )
    for fk in foreign_keys:
        child_df = flagged_dfs.get(fk.child, layer[fk.child])
        flag_column = f"in_{fk.parent}"
        flagged_dfs[fk.child] = flag_present(
            child_df, layer[fk.parent], fk.column, flag_column
        )
        orphan_count = F.count_if(~F.col(flag_column))
        findings[fk.child].append(
            _finding_struct("consistency", fk.name, failed=orphan_count)
        )
    for rule in rules:
        findings[rule.table].append(
            _finding_struct("accuracy", rule.name, failed=F.count_if(rule.broken))
        )

    report_df = union_all(
        flagged_dfs.get(table, layer[table]).agg(
            F.array(*table_findings).alias("findings")
        )
        for table, table_findings in findings.items()
    )
    return report_df.select(
        F.inline("findings"),
        timestamp_ntz_literal(as_of or utc_now()).alias("report_timestamp"),
    )


def _finding_struct(
    section: str,
    check_name: str,
    score: Column | None = None,
    failed: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(check_name).alias("check_name"),
        F.lit(score).cast("double").alias("score"),
        F.lit(failed).cast("bigint").alias("failed_records"),
    )


def dq_summary(layer: Tables, tables: Sequence[str] = VALIDATED_TABLES) -> DataFrame:
    """Return the total row count, valid row count and valid percentage for each table."""
    counts_df = union_all(
        layer[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("total_records"),
            F.count_if("rdl_is_valid").alias("valid_records"),
        )
        for table in tables
    )
    valid_pct = percentage(F.col("valid_records"), F.col("total_records"))
    return counts_df.withColumn("quality_percentage", valid_pct)


def dq_geocoding_status(layer: Tables) -> DataFrame:
    """Count customers and sellers by geocoding status."""
    statuses_df = union_all(
        layer[table].select(F.lit(table).alias("entity_type"), "rdl_geocoding_status")
        for table in ("customers", "sellers")
    )
    return statuses_df.groupBy("entity_type", "rdl_geocoding_status").count()
