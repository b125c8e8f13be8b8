"""Track orders blocked on late-arriving dimension rows, so only affected orders are retried.

Orders with an unknown or invalid customer, product or seller accumulate indefinitely. Rescanning
all of them whenever a dimension grows would make each nightly run more expensive. Instead, each
promotion records the missing keys, and the next looks up only the dimension rows added since.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.model.spec import Field, TableSpec
from vendamart.model.star import DIMENSIONS
from vendamart.operators.joins import null_safe_anti_join, semi_join, union_all
from vendamart.operators.sieve import bloom_semi_join
from vendamart.star.dimensions import DIMENSION_REFERENCED_BY
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

WAIT_LIST = TableSpec(
    "dw",
    "wait_list",
    "The dimension rows that were missing when an order was tried",
    (
        Field("order_id", "string"),
        Field(
            "awaited",
            "bigint",
            "A hash of the dimension's name and the row's natural key",
        ),
    ),
    clustered_by="awaited",
)


def find_missing_dimension_rows(layer: Tables, dims: Tables) -> DataFrame:
    """Return a wait list entry per order in `layer` and referenced key missing from `dims`."""

    def find_missing_keys(name: str) -> DataFrame:
        key_columns = DIMENSIONS[name].key
        refs_df = (
            layer[DIMENSION_REFERENCED_BY[name]]
            .select("order_id", *key_columns)
            .filter("order_id IS NOT NULL")
        )
        dim_keys_df = dims[name].select(*key_columns)
        if cluster_column := DIMENSIONS[name].clustered_by:
            # Few orders are pending, so a Bloom filter avoids shuffling most of a large dimension.
            dim_keys_df = bloom_semi_join(dim_keys_df, refs_df, cluster_column)
        return null_safe_anti_join(refs_df, dim_keys_df).select(
            "order_id", _dimension_key_hash(name)
        )

    return union_all(map(find_missing_keys, DIMENSION_REFERENCED_BY)).distinct()


def find_orders_to_retry(
    warehouse: Warehouse, since_versions: Mapping[str, int]
) -> DataFrame:
    """Return the `order_id` of each entry whose dimension row was added after `since_versions`.

    Already resolved entries and hash collisions may add false positives, which only cost a retry.
    """
    wait_list = warehouse.table(WAIT_LIST)
    new_key_dfs = []
    for name in DIMENSION_REFERENCED_BY:
        dimension = warehouse.table(DIMENSIONS[name])
        if new_writes := [
            write
            for write in dimension.version().writes
            if write.last > since_versions[name]
        ]:
            new_key_dfs.append(
                dimension.rows_of(new_writes).select(_dimension_key_hash(name))
            )
    if not (new_key_dfs and wait_list.version().writes):
        return wait_list.rows_of([]).select("order_id")
    key_hashes_df = union_all(new_key_dfs)
    return semi_join(wait_list.lookup(key_hashes_df), key_hashes_df, "awaited").select(
        "order_id"
    )


def _dimension_key_hash(dimension: str) -> Column:
    spec = DIMENSIONS[dimension]
    # Cast to the schema types, since equal numbers of different types hash differently.
    key_columns = (F.col(name).cast(spec.schema[name].dataType) for name in spec.key)
    return F.xxhash64(F.lit(dimension), *key_columns).alias("awaited")
