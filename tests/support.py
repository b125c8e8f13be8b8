"""Test helpers for building input data and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vendamart.model.logs import PROCESS_LOG, QUALITY_LOG
from vendamart.model.raw import SOURCES
from vendamart.runtime import map_concurrently
from vendamart.tables import records_to_dataframe

# Default rows forming one complete, valid sale. Tests override only the values they need.
CLEAN_ROWS = {
    "orders": {
        "order_id": "o1",
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2017-03-01 10:00:00",
    },
    "customers": {
        "customer_id": "c1",
        "customer_unique_id": "u1",
        "customer_zip_code_prefix": 1001,
        "customer_city": "vila nova",
        "customer_state": "SP",
    },
    "products": {
        "product_id": "p1",
        "product_category_name": "cestos",
        "product_weight_g": 100,
    },
    "order_items": {
        "order_id": "o1",
        "order_item_id": 1,
        "product_id": "p1",
        "seller_id": "s1",
        "price": Decimal(10),
        "freight_value": Decimal(2),
    },
    "payments": {
        "order_id": "o1",
        "payment_sequential": 1,
        "payment_type": "boleto",
        "payment_installments": 1,
        "payment_value": Decimal(12),
    },
    "reviews": {"review_id": "r1", "order_id": "o1", "review_score": 5},
    "sellers": {
        "seller_id": "s1",
        "seller_zip_code_prefix": 1001,
        "seller_state": "SP",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": 1001,
        "geolocation_lat": -23.5,
        "geolocation_lng": -46.6,
        "geolocation_state": "SP",
    },
    "category_translation": {
        "product_category_name": "cestos",
        "product_category_name_english": "baskets",
    },
}


def make_source_records(
    name: str, overrides: Iterable[Mapping], first_row: int = 1
) -> list[dict]:
    """Build sequentially numbered records by applying each override to the default row."""
    return [
        {
            "source_row": row_number,
            "landed_at": datetime(2017, 4, 1),
            **CLEAN_ROWS[name],
            **override,
        }
        for row_number, override in enumerate(overrides, first_row)
    ]


def source(
    spark: SparkSession, name: str, *overrides: Mapping, first_row: int = 1
) -> DataFrame:
    return records_to_dataframe(
        spark, make_source_records(name, overrides, first_row), SOURCES[name].schema
    )


def make_source_dfs(
    spark: SparkSession, **overrides: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Build all nine source DataFrames. Sources without overrides get one default row."""
    return {name: source(spark, name, *overrides.get(name, [{}])) for name in SOURCES}


def make_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return records_to_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def write_parquet(path: Path, records: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write `tables`, keyed by file name without extension, to `data_dir` as Parquet."""
    schemas = {f"raw_{name}": spec.schema for name, spec in SOURCES.items()} | {
        "past_quality_log": QUALITY_LOG.schema,
        "past_process_log": PROCESS_LOG.schema,
        "csv_drops": StructType.fromDDL(
            "file_id bigint, source_name string, content string"
        ),
    }
    for name, records in tables.items():
        write_parquet(data_dir / f"{name}.parquet", records, schemas[name])
    return str(data_dir)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block does not read them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"deliberately unreadable")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, column: str, by: str = "source_row") -> list:
    return [row[0] for row in df.orderBy(by).select(column).collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, comparing floats with a 1e-9 tolerance."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(None if isinstance(value, float) else _normalize_value(value))
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value: object) -> object:
    return Decimal(value).normalize() if isinstance(value, Decimal | int) else value


def _agree(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet files in `data_dir` and return columns and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_queries(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> Callable:
    """Run queries concurrently and return a getter for each query's columns and rows.

    The getter re-raises the exception if that query failed.
    """

    def try_query(name: str):
        try:
            result_df = queries[name](spark, data_dir)
            return result_df.columns, rows_of(result_df)
        except Exception as error:
            return error

    results = map_concurrently(spark, try_query, queries)

    def get_result(name: str) -> tuple[list[str], list[tuple]]:
        if isinstance(results[name], Exception):
            raise results[name]
        return results[name]

    return get_result


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write bytes of all Spark jobs triggered by `action`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def measure_single_shuffle_bytes(df: DataFrame) -> int:
    """Return the bytes written by one full shuffle of `df`."""
    writer = df.repartition(8, df.columns[0]).write.format("noop").mode("overwrite")
    return measure_shuffle_bytes(df.sparkSession, writer.save)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
