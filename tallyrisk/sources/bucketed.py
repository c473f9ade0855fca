"""Parquet directories bucketed by key, so joins on that key avoid a shuffle.

Spark only gets bucket metadata from its catalog. The directory is therefore registered temporarily as an
external table while writing it or planning a read, and a marker file stores the bucket count.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.sources.filesystem import (
    join_path,
    list_matching_paths,
    qualify_path,
    write_file,
)
from tallyrisk.sources.writers import safe_overwrite_writer

_BUCKET_MARKER_PREFIX = "_buckets-"


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Write one sorted file per bucket, and read the output back as plain Parquet."""
    writer = (
        safe_overwrite_writer(rows.repartition(buckets, *keys), path)
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(rows.sparkSession, path)
        )
    write_file(rows.sparkSession, join_path(path, f"{_BUCKET_MARKER_PREFIX}{buckets}"))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_bucket_metadata(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Return a bucket-aware version of ``rows``, a plain scan of ``path``, or ``rows`` itself if not bucketed."""
    spark = rows.sparkSession
    markers = list_matching_paths(spark, join_path(path, f"{_BUCKET_MARKER_PREFIX}*"))
    if not markers:
        return rows
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({rows.schema.toDDL()}) USING parquet
            CLUSTERED BY ({', '.join(keys)}) INTO {int(markers[0].rsplit(_BUCKET_MARKER_PREFIX, 1)[1])} BUCKETS LOCATION :path""",
            args={"path": qualify_path(spark, path)},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table preserves its files."""
    table_name = f"tallyrisk_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
