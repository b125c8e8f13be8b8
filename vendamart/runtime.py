"""Spark session utilities: configuration, shared scratch storage and concurrent jobs."""

from __future__ import annotations

import functools
import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load runs dozens of short queries that share most of their stages. These settings reduce
    # per-query overhead: recompiling generated code, capturing call sites and rendering plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

MAX_CONCURRENT_JOBS = 8
# Snappy, Spark's default, only encodes repeated sequences, so it barely compresses IDs and free text.
PARQUET_CODEC = "zstd"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying `overrides` on top of the library's defaults."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("vendamart").config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder that every executor can reach, under `spark.checkpoint.dir`."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = _get_local_scratch_dir().name
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="vendamart-", ignore_cleanup_errors=True)


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    partition: str | None = None,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write Parquet to a new folder; return the row count (`rows`) and `metrics` in one pass."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
    ]
    writer = rows.observe(observation, *metric_exprs).write.option(
        "compression", PARQUET_CODEC
    )
    writer.options(**(options or {})).parquet(folder, partitionBy=partition)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics collected by `write_with_metrics`."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    observed_metrics = write_with_metrics(rows, folder, **metrics)
    return spark.read.schema(rows.schema).parquet(folder), observed_metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to shared scratch storage and reading them back.

    The result survives executor loss and gives the planner accurate size statistics, so it is
    broadcast only when it is actually small.
    """
    return materialize_with_metrics(rows)[0]


def map_concurrently[K, V](
    spark: SparkSession, job: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run an independent Spark job for each item concurrently; return the results keyed by item.

    Waits for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently[V](spark: SparkSession, *jobs: Callable[[], V]) -> list[V]:
    """Run unrelated jobs with `map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, operator.call, jobs).values())
