"""Synthetic document builders and pure-Python reference implementations of shared text rules."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, added to test inputs to detect collisions.
COLLIDING_COLUMN_NAMES = (
    "row key content digest salt size kept score words bucket component stratum copies spans "
    "ranges ids hits toxic target rank cutoff turns formatted nth version position depth chunk "
    "origin fault cost"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows and add the colliding columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    extra_columns = {name: F.lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES}
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def make_conversations_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (conv_id, turn, role, text) rows and add the colliding columns."""
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string", *rows
    )
    return turns_df.repartition(partitions).withColumns(
        {n: F.lit(f"own {n}") for n in COLLIDING_COLUMN_NAMES}
    )


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group (turn, role, text) by non-null conv_id, sorted by turn (nulls first), role and text."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, content in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append((turn, role or "", content or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_maximal_repeats(
    texts: list[tuple[int, Sequence]], min_length: int
) -> dict[Sequence, list]:
    """Map each maximal repeat to its (doc_id, start) occurrences by checking every length."""
    maximal_repeats = {}
    positions = [
        (row, start)
        for row, (_, value) in enumerate(texts)
        for start in range(len(value))
    ]
    for length in itertools.count(min_length):
        groups = defaultdict(list)
        for row, start in positions:
            if start + length <= len(texts[row][1]):
                groups[texts[row][1][start : start + length]].append((row, start))
        repeated = {repeat: group for repeat, group in groups.items() if len(group) > 1}
        positions = [position for group in repeated.values() for position in group]
        for repeat, group in repeated.items():
            # At a text boundary, use the row index as a sentinel unique to that text.
            left_symbols = {
                texts[row][1][start - 1 : start] or row for row, start in group
            }
            right_symbols = {
                texts[row][1][start + length : start + length + 1] or row
                for row, start in group
            }
            if len(left_symbols) > 1 and len(right_symbols) > 1:
                maximal_repeats[repeat] = [
                    (texts[row][0], start) for row, start in group
                ]
        if not positions:
            return maximal_repeats


def generate_words(seed: object, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def text(seed: object, length: int) -> str:
    return " ".join(generate_words(seed, length))


def split_words(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def lower_ascii(value: str | None) -> str:
    return (value or "").encode().lower().decode()


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_extra_columns_intact(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    extra_values = to_sorted_tuples(result.select(*COLLIDING_COLUMN_NAMES).distinct())
    assert extra_values == [tuple(f"own {name}" for name in COLLIDING_COLUMN_NAMES)]


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
