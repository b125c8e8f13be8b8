"""Transformations on conversation turns (`conv_id`, `turn`, `role` and `text`).

None of them requires a whole conversation to fit in one task.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.batches import Batches, find_run_bounds
from vendamart.llm.corpus import sha256, map_sorted_partition_rows, text_or_empty
from vendamart.runtime import materialize

_TURN_ORDER = ("conv_id", "turn", "role", "text")


def number_turns(turns: DataFrame) -> DataFrame:
    """Return the four turn columns and each row's zero-based `position` in its conversation.

    Rows are ordered by turn (nulls first), with ties broken by role and text. Duplicates are kept.
    A null role or text becomes an empty string. Rows with a null `conv_id` are dropped.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
        # Salt the sort key with the source partition id to spread duplicate rows across tasks.
        F.spark_partition_id().alias("origin"),
    )
    sorted_turns = valid_turns.orderBy(*_TURN_ORDER, "origin").drop("origin")
    numbered = sorted_turns.mapInArrow(
        _number_rows_in_partition, f"{sorted_turns.schema.toDDL()}, nth long"
    )
    partitioned = materialize(numbered.withColumn("stretch", F.spark_partition_id()))
    # Only a partition's first conversation can have started in an earlier partition, so the
    # broadcast table has at most one row per partition.
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    offsets = partitioned.groupBy("conv_id", "stretch").agg(
        (running_count - F.count("*")).alias("shift")
    )
    nonzero_offsets = F.broadcast(materialize(offsets.filter("shift > 0")))
    position = F.expr("nth + zeroifnull(shift) AS position")
    return partitioned.join(nonzero_offsets, ["conv_id", "stretch"], "left").select(
        *_TURN_ORDER, position
    )


def _number_rows_in_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    last_id, offset = None, 0
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        row_numbers = (
            np.arange(len(ids)) - find_run_bounds(ids)[0] + offset * (ids == last_id)
        )
        last_id, offset = ids[-1], row_numbers[-1] + 1
        yield batch.append_column("nth", pa.array(row_numbers))


def turn_digest() -> Column:
    """Return a SHA-256 digest that identifies a turn by its role and text."""
    return F.unhex(sha256(F.concat_ws(":", F.length("role"), "role", "text")))


def ordered_concat_sha256(
    df: DataFrame, keys: Sequence[str], order_by: str, separator: str
) -> DataFrame:
    """Return the SHA-256 `digest` of each key's `piece` values, concatenated in order.

    Hashing is incremental, so the concatenated text can be arbitrarily long.
    """

    def hash_groups(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(rows, key=lambda row: row[: len(keys)]):
            hasher = hashlib.sha256(next(group)[-1].encode())
            for *_, piece in group:
                hasher.update((separator + piece).encode())
            yield *key, hasher.hexdigest()

    schema = f"{df.select(*keys).schema.toDDL()}, digest string"
    return map_sorted_partition_rows(
        df.select(*keys, order_by, "piece"), keys, [order_by], hash_groups, schema
    )
