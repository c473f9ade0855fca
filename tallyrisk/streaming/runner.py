"""File sources, triggers and sinks shared by all streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallyrisk.runtime import PARTITIONS_SETTING, get_shuffle_partition_count
from tallyrisk.schemas import LEDGER, LEDGER_FIELDS
from tallyrisk.sources.csv_files import read_csv_stream
from tallyrisk.sources.file_order import with_record_numbers
from tallyrisk.sources.filesystem import (
    detect_stream_format,
    is_file,
    require_paths_exist,
)
from tallyrisk.sources.readers import parse_ledger_timestamps

BatchHandler = Callable[[int, DataFrame], object]

_LINES_PER_BATCH = 2**40
_NUM_SALT_BUCKETS = 1024
_QUERY_START_LOCK = threading.Lock()

# Arbitrarily late rows are accepted, so there is no watermark to evict state. RocksDB keeps the state on disk
# instead of the heap, and uploads only each micro-batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes the available files and stops. Set ``every``, e.g. to ``"1 minute"``, to
    keep it running. Each micro-batch is limited to ``max_files`` files or, if that is None, ``max_bytes``.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream."""
    return (
        _build_stream_reader(spark, trigger_config)
        .schema(schema)
        .parquet(_to_stream_source_path(spark, path))
        .select(schema.names)
    )


def read_ledger_stream(
    spark: SparkSession, path: str, trigger_config: Pace
) -> DataFrame:
    """Stream transactions from the Parquet or CSV files under ``path``, without the row order column."""
    if detect_stream_format(spark, path) == "csv":
        return parse_ledger_timestamps(
            read_csv_stream(
                _build_stream_reader(spark, trigger_config),
                spark,
                _to_stream_source_path(spark, path),
                LEDGER_FIELDS,
            )
        )
    return read_stream(spark, path, LEDGER, trigger_config).select(*LEDGER_FIELDS)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. ``current_timestamp`` is constant within a micro-batch, even on replay, so a row is
    new exactly when its first-seen and last-seen timestamps are equal.
    """
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_stream_by_digest(stream: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_stream``, but keep only SHA-256 digests in state, for rows that may be large.

    Rows are first deduplicated within salt buckets, which limits how many duplicates reach a single task.
    """
    string_columns = (F.col(name).cast("string") for name in stream.columns)
    serialized_row = F.concat(
        *(
            F.coalesce(F.concat(F.octet_length(column), F.lit(":"), column), F.lit("-"))
            for column in string_columns
        )
    )
    dedup_keys = {
        "_digest": F.unhex(F.sha2(serialized_row, 256)),
        "_salt": F.spark_partition_id() % _NUM_SALT_BUCKETS,
    }
    return (
        stream.withColumns(dedup_keys)
        .dropDuplicates(list(dedup_keys))
        .dropDuplicates(["_digest"])
        .drop(*dedup_keys)
    )


def start(
    stream: DataFrame, handler: BatchHandler, checkpoint_dir: str, trigger_config: Pace
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's id and its new or updated rows.

    Offsets and state are stored under ``checkpoint_dir``. A restart may replay the last micro-batch with the
    same id, so ``handler`` must be idempotent and overwrite its output for that id.
    """
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_id, batch_df)
    )
    with _QUERY_START_LOCK, _state_store_settings(stream.sparkSession):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_line_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    parse_text: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Call ``start`` on either Parquet files with ``schema`` or text files parsed by ``parse_text``.

    Text lines have no id, so they are numbered in arrival order in the first column of ``schema``.
    """
    if detect_stream_format(spark, path) == "parquet":
        return start(
            read_stream(spark, path, schema, trigger_config),
            handler,
            checkpoint_dir,
            trigger_config,
        )
    id_column = schema.names[0]

    def handle_text_batch(batch_id: int, lines: DataFrame) -> None:
        handler(
            batch_id,
            with_record_numbers(lines, id_column).withColumn(
                id_column, F.col(id_column) + batch_id * _LINES_PER_BATCH
            ),
        )

    return start(
        parse_text(
            _build_stream_reader(spark, trigger_config).text(
                _to_stream_source_path(spark, path)
            )
        ),
        handle_text_batch,
        checkpoint_dir,
        trigger_config,
    )


def _build_stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    if trigger_config.max_files:
        return spark.readStream.option("maxFilesPerTrigger", trigger_config.max_files)
    return spark.readStream.option("maxBytesPerTrigger", trigger_config.max_bytes)


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, as file sources need a directory or glob."""
    if "*" not in path:
        require_paths_exist(spark, path)
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}" if is_file(spark, path) else path


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings. A query copies the session config when it starts."""
    overrides = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    overrides[PARTITIONS_SETTING] = str(get_shuffle_partition_count(spark))
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
