"""Audit the star schema's natural keys for duplicates and nulls, which Parquet does not prevent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.model.spec import Field, TableSpec
from vendamart.model.star import STAR, surrogate_key
from vendamart.operators.joins import skew_join, union_all
from vendamart.operators.sieve import bloom_semi_join
from vendamart.runtime import materialize, map_concurrently
from vendamart.storage.warehouse import Warehouse

# Null is valid in these key columns: an unknown installment count, or an order without a review.
NULLABLE_KEY_COLUMNS = ("payment_installments", "review_id")

KEY_FINDINGS = TableSpec(
    "audit",
    "key_findings",
    "Every star row whose natural key is incomplete or stored more than once",
    (
        Field("table_name", "string"),
        Field("surrogate_key", "bigint"),
        Field("natural_key", "string", "JSON"),
        Field("finding", "string", "null key or repeated key"),
    ),
    key=("table_name", "surrogate_key"),
)


def audit_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Count total rows, null-key rows, duplicate keys and excess duplicate rows per star table.

    Overwrites `KEY_FINDINGS` with the violating rows. The star schema is not modified.
    """
    star = dict(warehouse.star())
    candidates = map_concurrently(
        warehouse.spark, lambda name: _find_candidate_violations(name, star[name]), star
    )
    invalid_keys = map_concurrently(
        warehouse.spark,
        lambda name: materialize(_find_invalid_keys(name, candidates[name])),
        star,
    )
    findings = [
        _build_findings(name, candidates[name], keys_df)
        for name, keys_df in invalid_keys.items()
    ]
    warehouse.table(KEY_FINDINGS).replace(union_all(findings))

    def summarize_table(name: str) -> DataFrame:
        row_count_df = star[name].selectExpr("count(*) AS records")
        return row_count_df.unionByName(
            invalid_keys[name], allowMissingColumns=True
        ).selectExpr(
            f"'{name}' AS table_name",
            "sum(records) AS record_count",
            "sum(if(has_null, copies, 0)) AS null_key_rows",
            "count_if(NOT has_null) AS repeated_keys",
            "sum(if(NOT has_null, copies - 1, 0)) AS surplus_rows",
            "count(copies) = 0 AS passed",
        )

    return union_all(map(summarize_table, star))


def _null_key_condition(name: str) -> str:
    return " OR ".join(
        f"{c} IS NULL" for c in STAR[name].key if c not in NULLABLE_KEY_COLUMNS
    )


def _find_candidate_violations(name: str, df: DataFrame) -> DataFrame:
    """Return a superset of the rows with null or duplicate keys, shuffling only 64-bit hashes."""
    hashed_df = df.withColumn("_digest", F.xxhash64(*STAR[name].key))
    is_candidate = F.expr(f"count(*) > 1 OR any({_null_key_condition(name)}) AS is_bad")
    candidate_hashes_df = (
        hashed_df.groupBy("_digest")
        .agg(is_candidate)
        .filter("is_bad")
        .select("_digest")
    )
    return bloom_semi_join(hashed_df, materialize(candidate_hashes_df), "_digest").drop(
        "_digest"
    )


def _find_invalid_keys(name: str, df: DataFrame) -> DataFrame:
    key_columns = STAR[name].key
    return (
        df.groupBy(*key_columns)
        .count()
        .withColumn("key", F.struct(*key_columns))
        .selectExpr(
            "key", "count AS copies", f"{_null_key_condition(name)} AS has_null"
        )
        .filter("has_null OR copies > 1")
    )


def _build_findings(name: str, df: DataFrame, invalid_keys_df: DataFrame) -> DataFrame:
    keys_df = df.select(surrogate_key(name), F.struct(*STAR[name].key).alias("key"))
    return skew_join(keys_df, invalid_keys_df, "key").select(
        F.lit(name).alias("table_name"),
        F.col(surrogate_key(name)).alias("surrogate_key"),
        F.to_json("key", {"ignoreNullFields": "false"}).alias("natural_key"),
        F.expr("if(has_null, 'null key', 'repeated key') AS finding"),
    )
