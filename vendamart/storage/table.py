"""A versioned Parquet table with atomic commits.

An in-place overwrite loses data if the job fails, and cannot read the data it replaces. Each write
therefore goes to its own directory, `write=<name>`, and becomes visible only once a new version
references it. A write can supersede all earlier data, or only some partitions or files. Small
writes are compacted as they accumulate. Files are never deleted. A table supports one writer at a
time, except for appends to log tables.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vendamart.model.spec import TableSpec, conform_to_schema
from vendamart.operators.joins import (
    anti_join_history,
    flag_keys,
    null_safe_semi_join,
    null_safe_anti_join,
    exclude_keys,
)
from vendamart.operators.sieve import bloom_semi_join, bloom_anti_join
from vendamart.runtime import materialize, materialize_with_metrics, write_with_metrics
from vendamart.storage.clustering import (
    enable_key_filter_pushdown,
    cluster_rows,
    build_pruning_filter,
    build_exact_key_filter,
    get_write_options,
)
from vendamart.storage.files import find_files
from vendamart.storage.versions import Version, VersionLog, Write
from vendamart.tables import records_to_dataframe

WRITE_COLUMN = "write"
# Broadcast up to this many keys regardless of the session threshold; above it, use a Bloom filter.
MOST_BROADCAST_KEYS = 8192

_FILE_NAME_COLUMN = "_metadata.file_name"
_DIGEST_COLUMN = "_digest"
_IS_STORED_COLUMN = "_is_stored"
_COMPACTION_THRESHOLD = 8

# Maps the active writes to those that remain active after a new write is committed.
type _Kept = Callable[[list[Write]], list[Write]]


class StagedWrite(NamedTuple):
    """A completed write that is not committed to its table until `publish` is called."""

    write: Write
    metrics: dict[str, Any]
    publish: Callable[[], dict[str, Any]]


class Table:
    """Reads and writes the table defined by a `TableSpec`.

    Every write returns its row count as `rows`, plus any extra `metrics`: aggregates computed in
    the same pass, or literal values. The new version stores these along with the table definition.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._versions = VersionLog(spark, path)

    def version(self) -> Version:
        return self._versions.latest()

    def read(self) -> DataFrame:
        """Return the current snapshot; later writes do not affect the returned DataFrame."""
        return self.written_after(0)

    def read_whole(self) -> DataFrame:
        """Like `read`, but optimized for queries that use every column."""
        return self.read()

    def written_after(self, version: int) -> DataFrame:
        """Return rows written after `version` (see `last_write`), plus any compacted with them."""
        return self.rows_of(
            [write for write in self.version().writes if write.last > version]
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Return exactly the rows appended since `version`.

        Returns None if the changes were not append-only, or were compacted with older rows.
        """
        current = self.version()
        new_writes = [write for write in current.writes if write.last > version]
        is_exact = current.revised <= version and all(
            write.first > version for write in new_writes
        )
        return self.rows_of(new_writes) if is_exact else None

    def read_partition(self, value: str) -> DataFrame:
        """Read one partition. Unlike a filter, this lists only its files, so Spark knows its size."""
        writes = [write for write in self.version().writes if value in write.partitions]
        paths = [
            f"{self._folder(write.name)}/{self.spec.partition}={value}"
            for write in writes
        ]
        return self._scan(paths).drop(WRITE_COLUMN)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows, as written, whose clustering key is in `keys_df`."""
        return self.written_after(0).filter(self._near(keys_df))

    def rows_of(self, writes: Sequence[Write]) -> DataFrame:
        """Read the active rows of the given writes without listing or opening other files."""
        return self._rows_by_write(writes).drop(WRITE_COLUMN)

    def is_written(self) -> bool:
        """Return whether the table has been written to since it was last created."""
        return self.version().is_written

    def last_write(self) -> int:
        return self.version().number

    def last_metrics(self) -> dict[str, Any]:
        """Return the metrics of the last write without reading any rows."""
        return self.version().metrics

    def recreate(self, **metrics: Any) -> None:
        """Recreate the table with its declared schema and no rows."""
        self._publish(None, lambda _: [], metrics, "rewritten")

    def append(self, rows: DataFrame, **metrics: Any) -> dict[str, Any]:
        """Append rows without modifying existing ones."""
        return self.stage_append(rows, **metrics).publish()

    def stage_append(self, rows: DataFrame, **metrics: Any) -> StagedWrite:
        """Stage an `append`, so that the caller can validate the written rows before committing."""
        self.merge_small_writes()
        return self._stage(rows, lambda writes: writes, metrics)

    def replace(self, rows: DataFrame, **metrics: Any) -> dict[str, Any]:
        """Overwrite the table. `rows` may be derived from its current contents."""
        return self.stage_replacement(rows, **metrics).publish()

    def stage_replacement(self, rows: DataFrame, **metrics: Any) -> StagedWrite:
        """Stage a `replace`, so that a job can write several tables before committing any."""
        return self._stage(rows, lambda _: [], metrics)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[object], **metrics: Any
    ) -> dict[str, Any]:
        """Atomically drop `partitions` and append `rows`, which may belong to any partition."""
        dropped = set(map(str, partitions))

        def drop_partitions(writes: list[Write]) -> list[Write]:
            return [
                write.without(dropped)
                for write in writes
                if {*write.partitions} - dropped
            ]

        self.merge_small_writes()
        return self._stage(rows, drop_partitions, metrics).publish()

    def exchange_rows(self, old: DataFrame, new: DataFrame) -> dict[str, Any]:
        """Atomically delete the rows that match `old` on all of its columns, and insert `new`.

        For unpartitioned tables only; `old` must include the clustering column. Only files that
        contain a deleted row are rewritten (copy-on-write). Their remaining rows keep their
        original version range, so incremental reads do not treat them as new.
        """
        return self._stage_exchange(old, new).publish()

    def unseen(
        self,
        rows: DataFrame,
        keys: Sequence[str | Column] = (),
        origin: DataFrame | None = None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the rows whose key (the table's key by default) is not in the table yet.

        The key must include the clustering column, which enables page pruning for small batches.
        If given, `origin` is scanned for keys instead of `rows` and must contain all their keys.
        `transform` derives `rows` from `origin` and must preserve extra columns. With it, a batch
        with many existing keys is checked before its own shuffle, and the check shuffles only the
        duplicates.
        """
        if not self.version().writes:
            return rows
        keys = keys or self.spec.key
        cluster_key = self.spec.clustered_by
        origin = rows if origin is None else origin
        key_filter = (
            build_exact_key_filter(origin, cluster_key) if cluster_key else F.lit(True)
        )
        if key_filter is not None:
            return anti_join_history(
                rows, self.written_after(0).filter(key_filter), keys
            )
        candidates, can_broadcast = self._sharing_digests(origin, keys)
        if can_broadcast or transform is None:
            return exclude_keys(
                rows, F.broadcast(candidates) if can_broadcast else candidates, keys
            )
        flagged_df = transform(self._flag_stored(origin, candidates, keys))
        return flagged_df.filter(~F.col(_IS_STORED_COLUMN)).drop(_IS_STORED_COLUMN)

    def rivals(self, rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        """Return a superset of the stored rows whose key is in `rows`.

        The result includes at least the key, source position and partition columns.
        """
        cluster_key = self.spec.clustered_by
        if (
            cluster_key
            and (key_filter := build_exact_key_filter(rows, cluster_key)) is not None
        ):
            return self.written_after(0).filter(key_filter)
        return self._sharing_digests(rows, keys)[0]

    def insert_if_absent(
        self, rows: DataFrame, in_ranges: bool = False
    ) -> dict[str, Any]:
        """Idempotently append the rows whose key is not in the table. Expects one row per key.

        Set `in_ranges` if the input is already range-partitioned by the clustering column, so that
        an empty table can be loaded without a shuffle.
        """
        if in_ranges and not self.version().writes:
            return self._stage(
                rows, lambda writes: writes, {}, in_ranges=True
            ).publish()
        return self.append(self.unseen(rows))

    def merge_small_writes(self) -> None:
        """Compact eight or more writes when the oldest has no more rows than the rest combined.

        This keeps both the number of active writes and write amplification logarithmic in table size.
        """
        for group in self._mergeable_runs():
            for start in range(len(group) - _COMPACTION_THRESHOLD + 1):
                if group[start].rows <= sum(write.rows for write in group[start + 1 :]):
                    self._merge(group[start:])
                    break

    def compact(self) -> None:
        """Compact all active writes into a single write with well-sized files."""
        if len(writes := self.version().writes) > 1:
            self._merge(writes)

    def retired_folders(self) -> list[str]:
        """List the paths of replaced, compacted, empty and failed writes for retention cleanup."""
        current = self.version()
        paths = find_files(self.spark, self.path, f"{WRITE_COLUMN}=*")
        write_names = {path.rpartition("=")[2] for path in paths}
        inactive = sorted(write_names - {write.name for write in current.writes})
        return [
            self._folder(name)
            for name in inactive
            if int(name.partition("-")[0]) < current.number
        ]

    def _near(self, keys_df: DataFrame) -> Column:
        cluster_key = self.spec.clustered_by
        return (
            build_pruning_filter(keys_df, cluster_key) if cluster_key else F.lit(True)
        )

    def _digest(self, keys: Sequence[str | Column]) -> Column:
        columns = [F.col(key) if isinstance(key, str) else key for key in keys]
        dtypes = [field.dataType for field in self.rows_of([]).select(*columns).schema]
        return F.xxhash64(
            *(column.cast(dtype) for column, dtype in zip(columns, dtypes, strict=True))
        )

    def _sharing_digests(
        self, rows: DataFrame, keys: Sequence[str | Column]
    ) -> tuple[DataFrame, bool]:
        """Return stored rows matching a large batch by key hash, and whether to broadcast them.

        For keys present on only one side, just the 64-bit hashes are shuffled.
        """
        key_hash = self._digest(keys)
        stored_df = self.written_after(0).withColumn(_DIGEST_COLUMN, key_hash)
        stored_hashes = stored_df.select(_DIGEST_COLUMN)
        batch_hashes = rows.select(key_hash.alias(_DIGEST_COLUMN)).distinct()
        shared_hashes, metrics = materialize_with_metrics(
            stored_hashes.join(batch_hashes, _DIGEST_COLUMN, "left_semi")
        )
        if can_broadcast := metrics["rows"] <= MOST_BROADCAST_KEYS:
            candidates = stored_df.join(
                F.broadcast(shared_hashes), _DIGEST_COLUMN, "left_semi"
            )
        else:
            candidates = bloom_semi_join(stored_df, shared_hashes, _DIGEST_COLUMN).join(
                shared_hashes, _DIGEST_COLUMN, "left_semi"
            )
        required_columns = {*self.spec.key, self.spec.partition, "source_row"}
        required_columns.update(key for key in keys if isinstance(key, str))
        columns = [name for name in stored_df.columns if name in required_columns]
        return materialize(candidates.select(*columns)), can_broadcast

    def _flag_stored(
        self, rows: DataFrame, candidates: DataFrame, keys: Sequence[str | Column]
    ) -> DataFrame:
        """Flag rows whose key is in `candidates`: prefilter by hash, then compare full keys."""
        key_hash = self._digest(keys)
        rows, candidates = (
            df.withColumn(_DIGEST_COLUMN, key_hash) for df in (rows, candidates)
        )
        flagged_df = flag_keys(
            bloom_semi_join(rows, candidates, _DIGEST_COLUMN),
            candidates,
            keys,
            _IS_STORED_COLUMN,
        )
        unmatched_df = bloom_anti_join(rows, candidates, _DIGEST_COLUMN).withColumn(
            _IS_STORED_COLUMN, F.lit(False)
        )
        return flagged_df.unionByName(unmatched_df).drop(_DIGEST_COLUMN)

    def _stage_exchange(self, old: DataFrame, new: DataFrame) -> StagedWrite:
        self.merge_small_writes()
        if not (
            active_writes := {write.name: write for write in self.version().writes}
        ):
            return self.stage_append(new)
        stored_df = self._rows_by_write(list(active_writes.values())).withColumn(
            "_file", F.col(_FILE_NAME_COLUMN)
        )
        matches_by_write = null_safe_semi_join(
            stored_df.filter(self._near(old)), old
        ).groupBy(WRITE_COLUMN)
        patched_writes = {}
        # Safe to collect: at most one row per active write.
        for name, files, deleted_count in matches_by_write.agg(
            F.collect_set("_file"), F.count("*")
        ).collect():
            unchanged_df = null_safe_anti_join(
                stored_df.filter(F.col("_file").isin(files)), old
            )
            rewritten, _ = self._write(unchanged_df, {})
            patched_writes[name] = active_writes[name].patched(
                files, deleted_count, rewritten
            )

        def apply_patches(writes: list[Write]) -> list[Write]:
            return [
                part
                for write in writes
                for part in patched_writes.get(write.name, [write])
            ]

        return self._stage(new, apply_patches, {}, "patched")

    def _mergeable_runs(self) -> list[list[Write]]:
        return [self.version().writes]

    def _merge(self, writes: list[Write]) -> None:
        rows = self.rows_of(writes)
        if self.spec.partition or not self.spec.clustered_by:
            rows = rows.hint("rebalance", *filter(None, [self.spec.partition]))
        new_write, _ = self._write(rows, {})
        compacted = dataclasses.replace(
            new_write, first=writes[0].first, last=writes[-1].last
        )

        def build_changes(version: Version) -> dict[str, Any]:
            other_writes = [write for write in version.writes if write not in writes]
            # On a log table, a concurrent writer may already have compacted the same writes.
            if len(other_writes) + len(writes) != len(version.writes):
                return {}
            return {
                "writes": sorted(
                    [*other_writes, compacted], key=lambda write: write.first
                )
            }

        self._versions.publish(build_changes)

    def _rows_by_write(self, writes: Sequence[Write]) -> DataFrame:
        rows = self._scan([self._folder(write.name) for write in writes])
        if retired_files := [file for write in writes for file in write.retired_files]:
            # Spark applies this filter to the file listing, so retired files are never opened.
            rows = rows.filter(~F.col(_FILE_NAME_COLUMN).isin(retired_files))
        for write in (write for write in writes if write.retired):
            # Both are partition columns, so partition pruning skips the retired files.
            rows = rows.filter(
                (F.col(WRITE_COLUMN) != write.name)
                | ~self._partition().isin(write.retired)
            )
        return rows

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType(
            [*self.spec.schema.fields, StructField(WRITE_COLUMN, StringType())]
        )
        if not paths:
            return records_to_dataframe(self.spark, [], schema)
        if self.spec.clustered_by:
            enable_key_filter_pushdown(self.spark)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _stage(
        self,
        rows: DataFrame,
        kept: _Kept,
        metrics: dict[str, Any],
        change_field: str = "rewritten",
        in_ranges: bool = False,
    ) -> StagedWrite:
        """Stage a write. `change_field` is the `Version` field to set if stored rows are removed."""
        write, write_metrics = self._write(rows, metrics, in_ranges)
        return StagedWrite(
            write,
            write_metrics,
            lambda: self._publish(write, kept, write_metrics, change_field),
        )

    def _write(
        self, rows: DataFrame, metrics: dict[str, Any], in_ranges: bool = False
    ) -> tuple[Write, dict[str, Any]]:
        # The random suffix prevents a retry from colliding with a failed attempt's directory.
        spec = self.spec
        name = f"{self.last_write() + 1:09d}-{uuid.uuid4().hex[:8]}"
        position = F.col("source_row") if "source_row" in spec.columns else F.lit(0)
        write_metrics = metrics | write_with_metrics(
            cluster_rows(conform_to_schema(rows, spec), spec, in_ranges).to(
                spec.schema
            ),
            self._folder(name),
            spec.partition,
            get_write_options(spec),
            lowest=F.min(position),
            highest=F.max(position),
            partitions=F.collect_set(self._partition()),
            **{
                key: value
                for key, value in metrics.items()
                if isinstance(value, Column)
            },
        )
        position_range = [write_metrics.pop("lowest"), write_metrics.pop("highest")]
        partitions = sorted(write_metrics.pop("partitions"))
        return (
            Write(name, write_metrics["rows"], position_range, partitions),
            write_metrics,
        )

    def _publish(
        self, write: Write | None, kept: _Kept, metrics: dict, change_field: str
    ) -> dict:
        def build_changes(version: Version) -> dict[str, Any]:
            version_number = version.number
            writes = kept(version.writes)
            change_marker = (
                {} if writes == version.writes else {change_field: version_number}
            )
            if write and write.rows:
                writes = [
                    *writes,
                    dataclasses.replace(
                        write, first=version_number, last=version_number
                    ),
                ]
            return {
                **change_marker,
                "is_written": write is not None,
                "writes": writes,
                "table": self.spec.declaration(),
                "metrics": metrics,
            }

        self._versions.publish(build_changes)
        return metrics

    def _partition(self) -> Column:
        """Return the partition value as a string, empty if null or the table is unpartitioned."""
        return F.expr(f"coalesce(CAST({self.spec.partition or 'NULL'} AS string), '')")

    def _folder(self, name: str) -> str:
        return f"{self.path}/{WRITE_COLUMN}={name}"
