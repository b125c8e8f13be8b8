"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vendamart.llm.batches import Batches
from vendamart.runtime import settings

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROWS_PER_BATCH = 2048


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def split_words(text: Column) -> Column:
    """Split text into words. Java's whitespace class matches exactly our six separators."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses `lower`, which is many times faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda,
    where it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def bounded_sample(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` with a broadcast hint. `doc_id` must be unique."""
    return F.broadcast(
        labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete a job's shuffle files as soon as its result is written."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples, one Arrow batch at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in itertools.batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def map_sorted_partition_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `map_partition_rows` to rows partitioned by `keys` and sorted within each key.

    Spark's sort spills to disk as needed.
    """
    return map_partition_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by), func, schema
    )
