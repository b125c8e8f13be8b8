"""Count violations of the constraints that a relational warehouse would enforce on write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.model.raw import BUSINESS_TABLES, SOURCES
from vendamart.model.star import DIMENSIONS, FACT_SALES, STAR, surrogate_key
from vendamart.operators.joins import flag_present, union_all
from vendamart.reconcile.keys import has_complete_key
from vendamart.runtime import map_concurrently
from vendamart.tables import Tables

# Maximum length of each string column, in code points. Unlisted columns have no limit.
MAX_LENGTHS = {
    "customer_state": 2,
    "seller_state": 2,
    "order_id": 50,
    "customer_id": 50,
    "customer_unique_id": 50,
    "product_id": 50,
    "seller_id": 50,
    "review_id": 50,
    "order_status": 50,
    "payment_type": 50,
    "customer_city": 100,
    "seller_city": 100,
    "product_category_name": 100,
    "review_comment_title": 100,
}

# Parent tables whose primary key each table references.
PARENT_TABLES = {
    "orders": ("customers",),
    "order_items": ("orders", "products", "sellers"),
    "payments": ("orders",),
    "reviews": ("orders",),
}


def check_constraints(
    sources: Tables, tables: Sequence[str] = BUSINESS_TABLES
) -> DataFrame:
    """Count violating rows per source table and constraint type."""
    constraint_types = ["not_null", "primary_key", "length", "foreign_key"]
    counts_df = union_all(_count_violations(sources, table) for table in tables)
    return counts_df.unpivot(
        "table_name", constraint_types, "constraint_type", "violations"
    )


def _count_violations(sources: Tables, table: str) -> DataFrame:
    spec = SOURCES[table]
    parents = {
        SOURCES[parent].key[0]: sources[parent]
        for parent in PARENT_TABLES.get(table, ())
    }
    too_long_sql = " OR ".join(
        f"length({column}) > {MAX_LENGTHS[column]}"
        for column in spec.columns
        if column in MAX_LENGTHS
    )
    key_counts_df = (
        _flag_dangling(
            sources[table].withColumn("too_long", F.expr(too_long_sql)), parents
        )
        .groupBy(*spec.key)
        .agg(
            F.count("*").alias("copies"),
            F.count_if("too_long").alias("too_long"),
            F.count_if("dangling").alias("dangling"),
        )
    )
    return key_counts_df.withColumn("complete", has_complete_key(table)).selectExpr(
        f"'{table}' AS table_name",
        "coalesce(sum(copies) FILTER (WHERE NOT complete), 0) AS not_null",
        "coalesce(sum(copies - 1) FILTER (WHERE complete), 0) AS primary_key",
        "coalesce(sum(too_long), 0) AS length",
        "coalesce(sum(dangling), 0) AS foreign_key",
    )


def verify_star(star: Tables) -> DataFrame:
    """Count rows, distinct surrogate keys and rows with a dangling foreign key per star table.

    In a valid star schema the first two are equal and the last is 0. Each foreign key is checked on
    its distinct values first; full rows are joined only to dimensions with missing keys.
    """
    star = {table: star[table] for table in STAR}

    def has_dangling_keys(reference: tuple[str, str]) -> bool:
        table, dimension = reference
        join_key = surrogate_key(dimension)
        foreign_keys_df = star[table].select(join_key).dropna().distinct()
        return not foreign_keys_df.join(
            star[dimension].select(join_key).distinct(), join_key, "left_anti"
        ).isEmpty()

    references = [
        (table, dimension)
        for table in STAR
        for dimension in DIMENSIONS
        if dimension != table and surrogate_key(dimension) in STAR[table].columns
    ]
    is_broken = map_concurrently(
        star[FACT_SALES.name].sparkSession, has_dangling_keys, references
    )

    def verify_table(table: str) -> DataFrame:
        parents = {
            surrogate_key(dimension): star[dimension]
            for dimension in DIMENSIONS
            if is_broken.get((table, dimension))
        }
        return _flag_dangling(star[table], parents).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("record_count"),
            F.count_distinct(surrogate_key(table)).alias("distinct_keys"),
            F.count_if("dangling").alias("broken_references"),
        )

    return union_all(map(verify_table, STAR))


def _flag_dangling(df: DataFrame, parents: Tables) -> DataFrame:
    """Add a `dangling` flag for non-null foreign keys missing from `parents` (keyed by column)."""
    for column, parent_df in parents.items():
        df = flag_present(df, parent_df, column, f"{column}_known")
    dangling_conditions = [
        f"({column} IS NOT NULL AND NOT {column}_known)" for column in parents
    ]
    return df.withColumn(
        "dangling", F.expr(" OR ".join(dangling_conditions) or "false")
    )
