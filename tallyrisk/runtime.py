"""Scratch paths, checkpointing and concurrent actions for jobs that reuse intermediate results."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE will not coalesce, capped at one per core in local mode."""
    configured = int(spark.conf.get(PARTITIONS_SETTING))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else configured
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a new folder that goes when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tallyrisk-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    # Assign new column IDs with toDF; otherwise joining the checkpoint back to its source can fail.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet. Prefer this to ``checkpoint`` for large data or column pruning."""
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle.

    Returns their results in order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def log_rows(
    logger: logging.Logger, title: str, rows: DataFrame, limit: int
) -> list[Row]:
    """Log the first ``limit`` rows as a small table, and return them."""
    first_rows = rows.take(limit)
    cells = [rows.columns, *([str(value) for value in row] for row in first_rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
    logger.info("%s\n%s", title, "\n".join(lines))
    return first_rows
