"""Streaming file sources, and helpers to start and monitor queries on them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vendamart.model.raw import SOURCES
from vendamart.runtime import settings
from vendamart.storage.logs import ProcessLog
from vendamart.storage.warehouse import Warehouse

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MONITOR_INTERVAL_SECONDS = 5

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A source's landing directory, whose files are read oldest first.

    If `poll_every` sets a trigger interval, such as "5 minutes", the query keeps running. Otherwise
    it processes the available files and stops. Stateful queries use `state_partitions` partitions,
    by default the session's shuffle partitions; Spark fixes that number on the query's first run.
    """

    folder: str
    files_per_batch: int | None = None
    poll_every: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the source's declared schema."""
        reader = spark.readStream.schema(SOURCES[source].schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, writer: DataStreamWriter, warehouse: Warehouse, job_name: str
    ) -> StreamingQuery:
        """Start a query with this feed's trigger, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        checkpoint_path = f"{warehouse.root}/progress/{job_name}"
        conf = (
            {_SHUFFLE_PARTITIONS_CONF: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # The query copies the session config at startup, so a temporary override is enough.
        with settings(warehouse.spark, conf):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch to `handler` with a unique idempotency key that is stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}/{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def monitor_query(warehouse: Warehouse, query: StreamingQuery) -> int:
    """Wait for a query to terminate and return the number of late rows dropped by its watermark.

    For each batch that drops rows, log a warning and record them as rejected in the process log.
    """
    total_dropped = 0
    last_batch_id = -1
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(_MONITOR_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if late_count and progress.batchId > last_batch_id:
                total_dropped = total_dropped + late_count
                last_batch_id = progress.batchId
                logger.warning(
                    "Batch %d dropped %d rows that came too late",
                    last_batch_id,
                    late_count,
                )
                with ProcessLog(warehouse) as log, log.step("Drop late rows") as step:
                    step.records_processed, step.records_rejected = (
                        progress.numInputRows,
                        late_count,
                    )
    return total_dropped
