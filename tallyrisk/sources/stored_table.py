"""Parquet tables written incrementally in numbered batches.

Parquet has no in-place updates, and rewriting a large table for every delivery or micro-batch costs far more
than the change itself. Each batch therefore gets its own directory. Rewriting a batch overwrites only that
directory, which makes retries idempotent.
"""

import bisect
import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrisk.operators.rows import get_first_per_key
from tallyrisk.operators.skew import prefilter_by_keys
from tallyrisk.runtime import PARTITIONS_SETTING, is_local_mode
from tallyrisk.sources.bucketed import with_bucket_metadata, write_bucketed
from tallyrisk.sources.filesystem import (
    MissingInputError,
    join_path,
    list_matching_paths,
    size_in_bytes,
)
from tallyrisk.sources.key_ranges import build_key_range_filter, write_range_boundaries
from tallyrisk.sources.writers import write_table

BATCH = "batch"
DELETED = "is_deleted"

# Bucket count for new snapshots. Defaults to one per shuffle partition on a cluster, and to
# no bucketing in local mode.
BUCKETS_SETTING = "spark.tallyrisk.snapshotBuckets"

_LOG = logging.getLogger(__name__)


class BatchDirectories:
    """The ``batch=N`` directories under one root. A batch is complete once it has a ``_SUCCESS`` marker.

    Assumes a single writer, so the directories are listed on the first write and tracked in memory afterwards.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._schema: StructType | None = None
        self._written: list[int] | None = None
        self._sizes: dict[int, int] = {}

    def path(self, batch_id: int) -> str:
        """Return the directory of a batch."""
        return join_path(self._root, f"{BATCH}={batch_id}")

    def numbers(self) -> list[int]:
        """Return the IDs of the complete batches in ascending order."""
        if self._written is not None:
            return self._written
        markers = list_matching_paths(
            self._spark, join_path(self._root, f"{BATCH}=*", "_SUCCESS")
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{BATCH}=")) for marker in markers
        )

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        writer: Callable[[DataFrame, str], DataFrame] = write_table,
    ) -> DataFrame:
        """Write a new batch or overwrite the latest one, and return the written data."""
        batch_ids, self._written = self.numbers(), None
        if batch_ids and batch_id < batch_ids[-1]:
            raise ValueError(
                f"{self._root} has later batches than {batch_id}. Was it written with other progress?"
            )
        self._schema = df.schema
        self._sizes.pop(batch_id, None)
        written_df = writer(df, self.path(batch_id))
        self._written = (
            batch_ids if batch_ids[-1:] == [batch_id] else [*batch_ids, batch_id]
        )
        return written_df

    def size(self, batch_id: int) -> int:
        """Return the size of a batch in bytes."""
        if batch_id not in self._sizes:
            self._sizes[batch_id] = size_in_bytes(self._spark, self.path(batch_id))
        return self._sizes[batch_id]

    def keep_count(self) -> None:
        """Cache the batch IDs, as a write does, to avoid further directory listings."""
        self._written = self.numbers()

    def paths(self, batch_ids: Sequence[int] | None = None) -> list[str]:
        """Return the directories of the given batches, or of all complete ones. Raise if there are none."""
        paths = [
            self.path(batch_id)
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not paths:
            raise MissingInputError(f"Nothing has been written to {self._root}")
        return paths

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all complete ones, with the batch ID in the ``batch`` partition column."""
        reader = self._spark.read.option("basePath", self._root)
        # Schema inference triggers a Spark job, so cache the schema.
        df = (reader.schema(self._schema) if self._schema else reader).parquet(
            *self.paths(batch_ids)
        )
        self._schema = df.schema
        return df


class StoredTable:
    """A merge-on-read table with one row per key that supports upserts and deletes. Keys must not be null.

    Stored as a snapshot plus subsequent change batches. These are compacted into a new snapshot once there are at
    least ``compact_after`` of them and they total half the snapshot's size, which bounds write amplification.
    Snapshots are bucketed by key unless ``small`` is set, so a read shuffles only the changes. Setting
    ``looked_up`` enables data skipping in snapshots for key lookups. There must be only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_after: int = 16,
        small: bool = False,
        looked_up: bool = False,
    ):
        default_buckets = (
            "0" if is_local_mode(spark) else spark.conf.get(PARTITIONS_SETTING)
        )
        self._buckets = (
            0 if small else int(spark.conf.get(BUCKETS_SETTING, default_buckets))
        )
        self._keys = list(keys)
        self._compact_after = compact_after
        self._looked_up = looked_up
        self._fences = BatchDirectories(spark, join_path(root, "fences")).path
        self._snapshots = BatchDirectories(spark, join_path(root, "snapshots"))
        self._changes = BatchDirectories(spark, join_path(root, "changes"))

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(
            self._snapshots.numbers()[-1:] + self._changes.numbers()[-1:], default=None
        )

    def commit(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. A row whose ``is_deleted`` is true deletes its key.

        Only the latest commit may be replayed, as happens when a stream restarts.
        """
        self._snapshots.keep_count()
        self._changes.keep_count()
        current_version = self.version()
        if current_version is not None and version < current_version:
            raise ValueError(
                f"Cannot commit version {version} to a table at version {current_version}."
            )
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        if not any(batch_id < version for batch_id in self._snapshots.numbers()):
            self._write_snapshot(version, _drop_deleted_rows(df))
            return
        self._changes.write(version, df)
        if self._is_due_for_compaction():
            self._write_snapshot(version, self.read())
            _LOG.info(
                "Compacted. No longer read: %s", " ".join(self.superseded_folders())
            )

    def read(
        self, at_least: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``.

        ``at_least`` is passed to ``prefilter_by_keys`` ahead of any shuffle. Rows with other keys may remain.
        """

        def apply_prefilter(df: DataFrame) -> DataFrame:
            return df if at_least is None else prefilter_by_keys(df, at_least)

        last_snapshot = [
            batch_id for batch_id in self._snapshots.numbers() if batch_id < before
        ][-1:]
        snapshot = self._snapshots.read(last_snapshot).drop(BATCH)
        snapshot = with_bucket_metadata(
            snapshot, self._snapshots.path(last_snapshot[0]), self._keys
        )
        if (
            self._looked_up
            and at_least is not None
            and self._keys[0] in at_least.columns
        ):
            snapshot = snapshot.filter(
                build_key_range_filter(
                    at_least, self._keys[0], self._fences(last_snapshot[0])
                )
            )
        batch_ids = [
            batch_id
            for batch_id in self._batches_after(last_snapshot[0])
            if batch_id < before
        ]
        if not batch_ids:
            return apply_prefilter(snapshot)
        changes = self._changes.read(batch_ids)
        latest_changes = (
            changes
            if len(batch_ids) == 1
            else get_first_per_key(changes, self._keys, [F.desc(BATCH)])
        )
        unchanged_df = apply_prefilter(snapshot).join(
            changes.select(self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(
            apply_prefilter(_drop_deleted_rows(latest_changes).drop(BATCH))
        ).select(snapshot.columns)

    def changes_after(self, version: int) -> DataFrame:
        """Return all changes committed after ``version``, for updating downstream tables."""
        return self._changes.read(self._batches_after(version))

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by compaction. They can be deleted once no older reader is running."""
        *older_ids, latest_id = self._snapshots.numbers()
        compacted_ids = [
            batch_id for batch_id in self._changes.numbers() if batch_id <= latest_id
        ]
        return [
            *map(self._snapshots.path, older_ids),
            *map(self._changes.path, compacted_ids),
        ]

    def _is_due_for_compaction(self) -> bool:
        snapshot_id = self._snapshots.numbers()[-1]
        batch_ids = self._batches_after(snapshot_id)
        if len(batch_ids) < self._compact_after:
            return False
        return 2 * sum(map(self._changes.size, batch_ids)) >= self._snapshots.size(
            snapshot_id
        )

    def _write_snapshot(self, version: int, df: DataFrame) -> None:
        if self._buckets:
            bucketed_writer = partial(
                write_bucketed, keys=self._keys, buckets=self._buckets
            )
            written_df = self._snapshots.write(version, df, bucketed_writer)
        else:
            written_df = self._snapshots.write(
                version, df.sortWithinPartitions(self._keys) if self._looked_up else df
            )
        if self._looked_up:
            write_range_boundaries(written_df, self._keys[0], self._fences(version))

    def _batches_after(self, version: int) -> list[int]:
        batch_ids = self._changes.numbers()
        return batch_ids[bisect.bisect_right(batch_ids, version) :]


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED)).drop(DELETED)
