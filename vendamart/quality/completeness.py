"""Column completeness and profiling metrics, computed in a single pass per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import percentage
from vendamart.operators.joins import union_all
from vendamart.tables import Tables


def column_completeness(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the non-null percentage of each listed column, or null if its table is empty."""

    def count_non_nulls(table: str) -> DataFrame:
        metrics_sql = ", ".join(
            f"struct('{name}', count(*), count(`{name}`))" for name in columns[table]
        )
        return _unpivot_metrics(tables[table], table, metrics_sql)

    counts_df = union_all(map(count_non_nulls, columns)).toDF(
        "table_name", "column_name", "total_records", "filled_records"
    )
    non_null_pct = percentage(F.col("filled_records"), F.col("total_records"))
    return counts_df.withColumn("completeness", non_null_pct)


def column_profile(tables: Tables) -> DataFrame:
    """Return row, null and exact distinct counts and total string length for every column."""

    def profile_table(table: str) -> DataFrame:
        metrics_sql = ", ".join(
            f"struct('{name}', count(*), count_if(`{name}` IS NULL), count(DISTINCT `{name}`), "
            + (
                f"coalesce(sum(length(`{name}`)), 0))"
                if dtype == "string"
                else "bigint(NULL))"
            )
            for name, dtype in tables[table].dtypes
        )
        return _unpivot_metrics(tables[table], table, metrics_sql)

    return union_all(map(profile_table, tables)).toDF(
        "source_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "text_length",
    )


def _unpivot_metrics(df: DataFrame, label: str, metrics_sql: str) -> DataFrame:
    metrics_df = df.selectExpr(f"array({metrics_sql}) AS cells")
    return metrics_df.select(F.lit(label).alias("label"), F.inline("cells"))
