"""Idempotent Parquet outputs.

Each write goes to a hidden staging directory and is committed by renaming it. Readers never see partial
writes, duplicate writes are discarded, and published data is never modified or deleted. Like a streaming
checkpoint, an output requires a file system with atomic renames and supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod
from pyspark.sql.types import StructType

from paddock.session import repartition_by_keys, run_concurrently
from paddock.sources.files import Location

logger = logging.getLogger(__name__)

BATCH = "batch"

_BUCKET = "_bucket"
_N_BUCKETS = 1 << 16
_PAGE_ROWS = 512
_MAX_BUCKET_RANGES = 64
_MAX_BROADCAST_KEYS = 1_000_000


class TableSet:
    """A set of named Parquet tables stored under one directory."""

    def __init__(self, directory: Location):
        self._folder = directory

    def path(self, name: str) -> str:
        return (self._folder / name).path

    def write(self, name: str, df: DataFrame, *partition_by: str) -> None:
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        (self._folder / name / "_schema.json").write_text(df.schema.json())

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads((self._folder / name / "_schema.json").read_text())
        )
        return self._folder.spark.read.schema(schema).parquet(self.path(name))


class VersionedOutput:
    """Batch job output in which each run atomically publishes all its tables as ``version=N/<table>``."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def exists(self) -> bool:
        return bool(self._root.numbers("version"))

    def current(self) -> TableSet:
        """Return the tables of the latest published version."""
        versions = self._root.numbers("version")
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self._root.path}")
        return TableSet(self._root / f"version={versions[-1]}")

    @contextmanager
    def publish(self) -> Iterator[TableSet]:
        """Stage the next version and commit it only if the block exits without an error."""
        target = (
            self._root / f"version={max(self._root.numbers('version'), default=0) + 1}"
        )
        with self._root.staging() as staging_dir:
            yield TableSet(staging_dir)
            if not staging_dir.publish_as(target):
                raise FileExistsError(f"another run published {target.path} first")
        logger.info("published %s", target.path)


def publish(
    spark: SparkSession,
    output: str,
    partition_by: str | None = None,
    **tables: DataFrame,
) -> TableSet:
    """Write independent tables concurrently as the next version of ``output``.

    Tables that contain the ``partition_by`` column are partitioned by it.
    """
    versioned_output = VersionedOutput(spark, output)
    with versioned_output.publish() as staged_tables:
        writes = []
        for name, df in tables.items():
            partition_cols = [partition_by] if partition_by in df.columns else []
            writes.append(partial(staged_tables.write, name, df, *partition_cols))
        run_concurrently(spark, *writes)
    return versioned_output.current()


class AppendLog(ABC):
    """An append-only table with the DDL schema ``columns``. Appends are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(f"{columns}, {BATCH} bigint")
        self.columns = self._schema.names[:-1]

    def append(self, df: DataFrame, batch: int) -> None:
        # A retried batch is still evaluated, because a streaming query commits its state only as its rows are consumed.
        with self._root.staging() as staging_dir:
            self._store(
                df.select(*self.columns).to(self._schema[:-1]),
                staging_dir / "rows",
                f"{BATCH}={batch}",
            )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` ID column."""
        return self._read([self._root] if self._root.exists() else [])

    def _read(
        self, directories: Sequence[Location], schema: StructType | None = None
    ) -> DataFrame:
        reader = self._root.spark.read.schema(schema or self._schema)
        if not directories:
            return reader.parquet().limit(0)
        return reader.option("basePath", self._root.path).parquet(
            *(directory.path for directory in directories)
        )

    @abstractmethod
    def _store(self, df: DataFrame, staging_dir: Location, batch_dir_name: str) -> None:
        """Write ``df`` to ``staging_dir`` and publish it under ``batch_dir_name``."""


class BatchLog(AppendLog):
    """An append-only log partitioned by batch ID: ``batch=N``."""

    def batches(self, before: int | None = None) -> list[int]:
        return [
            batch
            for batch in self._root.numbers(BATCH)
            if before is None or batch < before
        ]

    def has(self, batch: int) -> bool:
        return (self._root / f"{BATCH}={batch}").exists()

    def size(self, batches: Sequence[int]) -> int:
        """Return the total size in bytes of the given batches."""
        return sum((self._root / f"{BATCH}={batch}").size() for batch in batches)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batches is None:
            return super().read()
        return self._read([self._root / f"{BATCH}={batch}" for batch in batches])

    def _store(self, df: DataFrame, staging_dir: Location, batch_dir_name: str) -> None:
        df.write.parquet(staging_dir.path)
        staging_dir.publish_as(self._root / batch_dir_name)


class PartitionedLog(AppendLog):
    """An append-only log partitioned by a column and then by batch ID: ``<column>=V/batch=N``."""

    def __init__(self, spark: SparkSession, path: str, columns: str, partition_by: str):
        super().__init__(spark, path, columns)
        self._partition_by = partition_by

    def _store(self, df: DataFrame, staging_dir: Location, batch_dir_name: str) -> None:
        df.write.partitionBy(self._partition_by).parquet(staging_dir.path)
        for partition in staging_dir.names(f"{self._partition_by}="):
            (staging_dir / partition).publish_as(
                self._root / partition / batch_dir_name
            )


class _BucketedLog(BatchLog):
    """A log whose files are sorted by a hash bucket of the first key and use small Parquet pages for data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, columns)
        self._keys = keys

    def bucket(self) -> Column:
        key = col(self._keys[0]).try_cast(self._schema[self._keys[0]].dataType)
        return pmod(F.hash(key), lit(_N_BUCKETS)).alias(_BUCKET)

    def read_where(self, batches: Sequence[int], condition: str) -> DataFrame:
        directories = [self._root / f"{BATCH}={batch}" for batch in batches]
        storage_schema = StructType(list(self._schema)).add(_BUCKET, "integer")
        return self._read(directories, storage_schema).filter(condition).drop(_BUCKET)

    def _store(self, df: DataFrame, staging_dir: Location, batch_dir_name: str) -> None:
        sorted_df = df.select("*", self.bucket()).sortWithinPartitions(
            _BUCKET, *self._keys
        )
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            staging_dir.path
        )
        staging_dir.publish_as(self._root / batch_dir_name)


def _build_bucket_predicate(buckets: np.ndarray) -> str:
    """Build a SQL predicate that covers ``buckets`` with a bounded number of ranges, split at the widest gaps."""
    if not len(buckets):
        return "false"
    buckets = np.sort(buckets)
    split_indices = np.sort(np.argsort(np.diff(buckets))[1 - _MAX_BUCKET_RANGES :]) + 1
    ranges = [(group[0], group[-1]) for group in np.split(buckets, split_indices)]
    if sum(high - low for low, high in ranges) > _N_BUCKETS * 3 // 4:
        return "true"
    return " OR ".join(
        [
            f"{_BUCKET} IS NULL",
            *(f"{_BUCKET} >= {low} AND {_BUCKET} <= {high}" for low, high in ranges),
        ]
    )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered batches of upserts.

    Each batch writes only its changed rows. Every ``COMPACT_EVERY`` batches, the changes since the last snapshot are
    merged, so a read combines one snapshot, one merge and a few batches. To limit write amplification, a new full
    snapshot is written only once the cumulative cost of those merges reaches the cost of rewriting the table.

    A retried batch reads the table as it was before that batch, so it produces the same result. Lookups by the
    first key column read only the Parquet pages that may contain the key.
    """

    COMPACT_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        live: str = "true",
    ):
        """Rows that do not satisfy the SQL predicate ``live`` are treated as tombstones."""
        self.changes = _BucketedLog(spark, f"{path}/changes", columns, keys)
        self.merges = _BucketedLog(spark, f"{path}/merges", columns, keys)
        self.snapshots = _BucketedLog(spark, f"{path}/snapshots", columns, keys)
        self.keys = list(keys)
        self._live = live

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether no batch has been applied, considering only batch IDs below ``before`` if given."""
        return not (self.snapshots.batches(before) or self.changes.batches(before))

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df``, which must contain at most one row per key, and compact if due."""
        self.changes.append(df, batch)
        snapshot_ids, merge_ids, unmerged_ids = self._parts(batch + 1)
        if len(unmerged_ids) < self.COMPACT_EVERY:
            return
        if self.merges.size(merge_ids) + self.changes.size(
            unmerged_ids
        ) < self.snapshots.size(snapshot_ids):
            self.merges.append(
                self._latest(self._changed(merge_ids, unmerged_ids, "true")), batch
            )
        else:
            self.snapshots.append(self.read(before=batch + 1), batch)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current table, or its state just before batch ``before``.

        ``matching`` filters the result with a semi join and must include at least the first key column. ``where``
        is a SQL predicate on the key columns. Both filters are pushed down to the scan.
        """
        snapshot_ids, merge_ids, unmerged_ids = self._parts(before)
        if not (snapshot_ids or unmerged_ids):
            return self.changes.read([]).drop(BATCH)
        if matching is not None:
            bucket_counts = matching.groupBy(self.changes.bucket()).count().toArrow()
            where = f"({where}) AND ({_build_bucket_predicate(bucket_counts[_BUCKET].to_numpy())})"
            is_broadcastable = (
                bucket_counts["count"].to_numpy().sum() <= _MAX_BROADCAST_KEYS
            )
            matching = broadcast(matching) if is_broadcastable else matching.distinct()

        changes = self._changed(merge_ids, unmerged_ids, where)
        df = (
            self._latest(changes) if len(merge_ids[-1:] + unmerged_ids) > 1 else changes
        )
        if snapshot_ids:
            unchanged = self.snapshots.read_where(snapshot_ids, where).join(
                changes, self.keys, "left_anti"
            )
            df = df.drop(BATCH).unionByName(unchanged.drop(BATCH))
        if matching is not None:
            # Apply this join last so that AQE can split skewed partitions.
            df = df.join(matching, matching.columns, "left_semi")
        return df.filter(self._live).select(*self.changes.columns)

    def _parts(self, before: int | None) -> tuple[list[int], list[int], list[int]]:
        """Return the batch IDs of the latest snapshot (if any), the subsequent merges and the unmerged changes."""
        snapshot_ids = self.snapshots.batches(before)[-1:]
        merge_ids = (
            [batch for batch in self.merges.batches(before) if batch > snapshot_ids[0]]
            if snapshot_ids
            else []
        )
        last_compacted_id = max(snapshot_ids + merge_ids, default=-math.inf)
        return (
            snapshot_ids,
            merge_ids,
            [
                batch
                for batch in self.changes.batches(before)
                if batch > last_compacted_id
            ],
        )

    def _changed(
        self, merge_ids: list[int], unmerged_ids: list[int], where: str
    ) -> DataFrame:
        """Read the upserts and deletes since the last snapshot. Merges are cumulative, so only the latest is read."""
        changes = self.changes.read_where(unmerged_ids, where)
        return (
            changes.unionByName(self.merges.read_where(merge_ids[-1:], where))
            if merge_ids
            else changes
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_cols = [name for name in self.changes.columns if name not in self.keys]
        by_key = repartition_by_keys(changes, self.keys, changes.count()).groupBy(
            *self.keys
        )
        return by_key.agg(*(max_by(name, BATCH).alias(name) for name in value_cols))


class BatchMetadata:
    """Write-once JSON metadata for each batch, so that retries see the same values as the first attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def of(self, batch: int) -> dict:
        """Return the batch's metadata, or an empty dict if there is none."""
        metadata_file = self._root / f"{BATCH}={batch}"
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def decide(self, batch: int, metadata: dict) -> dict:
        """Save ``metadata`` if the batch has none yet, and return the stored value."""
        with self._root.staging() as staging_dir:
            (staging_dir / "note").write_text(json.dumps(metadata))
            is_first_write = (staging_dir / "note").publish_as(
                self._root / f"{BATCH}={batch}"
            )
        return metadata if is_first_write else self.of(batch)


class HighWaterMarks(BatchMetadata):
    """Tracks job progress after each batch as the highest ``seq`` seen in each non-empty input log."""

    def __init__(self, spark: SparkSession, state: str):
        super().__init__(spark, (Location(spark, state) / "positions").path)

    def advance(
        self, batch: int, max_seq_by_log: Mapping[str, int | None]
    ) -> dict[str, int]:
        """Save and return the batch's high-water marks, which never decrease."""
        high_water_marks = self.of(batch - 1)
        for name, seq in max_seq_by_log.items():
            if seq is not None:
                high_water_marks[name] = max(seq, high_water_marks.get(name, seq))
        return self.decide(batch, high_water_marks)
