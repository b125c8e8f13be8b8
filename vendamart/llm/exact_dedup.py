"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: per task, per salt of a digest, and across salts. The
content is always part of the grouping key, so a digest only distributes rows and never determines
equality. However many duplicates a text has, the final stage sees one row for it per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.corpus import lower_ascii, shuffle_cleanup, sha256, text_or_empty
from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize

type TextFunction = Callable[[Column], Column]

NUM_SALT_BUCKETS = 256


def find_exact_duplicates(
    docs_df: DataFrame,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalized text's `digest` per row.

    Among rows with the same normalized text, the largest id is kept; a null id sorts lowest. Null
    and empty texts form one group. Identical rows each count toward `group_size` and get the same
    `kept` flag.
    """
    keyed_df = _build_dedup_keys(docs_df, normalize, digest)
    groups_df = _aggregate_duplicate_groups(keyed_df)
    survivors_df = _materialize_survivors(groups_df)
    if survivors_df.groupBy("digest").count().filter("count > 1").isEmpty():
        # There are no hash collisions, so join on the digest alone to avoid reshuffling the text.
        members_df = skew_join(keyed_df, survivors_df, "digest")
    else:
        members_df = skew_join(keyed_df, groups_df, ["digest", "content"])
    return members_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, exactly one row per distinct text.

    Ties between rows with the same id and digest are broken deterministically.
    """
    keyed_df = _build_dedup_keys(docs_df, normalize, digest)
    survivors_df = _materialize_survivors(
        _aggregate_duplicate_groups(keyed_df)
    ).withColumnRenamed("keep_id", "doc_id")
    # Use a struct to make the join key null-safe.
    join_key = F.struct("doc_id", "digest").alias("key")
    matched_df = keyed_df.select(join_key, "row").join(
        survivors_df.select(join_key), "key", "left_semi"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        matched_df.withColumn("nth", F.row_number().over(dedup_window))
        .filter("nth = 1")
        .select("row.*")
    )


def _build_dedup_keys(
    docs_df: DataFrame, normalize: TextFunction, digest: TextFunction
) -> DataFrame:
    return docs_df.select(
        F.struct("*").alias("row"),
        "doc_id",
        normalize(text_or_empty()).alias("content"),
    ).withColumn("digest", digest(F.col("content")))


def _aggregate_duplicate_groups(keyed_df: DataFrame) -> DataFrame:
    # The salt is constant within a task, so map-side aggregation emits one row per text and task.
    salted_df = (
        keyed_df.withColumn("salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return salted_df.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _materialize_survivors(groups_df: DataFrame) -> DataFrame:
    with shuffle_cleanup(groups_df.sparkSession):
        return materialize(groups_df.drop("content"))
