"""Batch writers. Each overwrites a directory of part files and returns a DataFrame that reads them back."""

import logging

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyrisk.sources.filesystem import (
    join_path,
    count_matches,
    exists,
    is_file,
    reads_from,
)

# By default, Spark truncates timestamps to milliseconds and omits null fields.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

# By default, Spark escapes quotes with a backslash and trims leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": JSON_OPTIONS["timestampNTZFormat"],
}

# Null sentinel that the reader substitutes for unquoted empty fields. If it were empty, "" would also read as null.
_CSV_NULL = "\ufffe\uffff"

_LOG = logging.getLogger(__name__)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header in each part file. Sort order is preserved when the files are read in name order."""
    safe_overwrite_writer(rows, path).options(**_CSV_OPTIONS).csv(path)
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=_CSV_NULL)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line."""
    safe_overwrite_writer(rows, path).options(**JSON_OPTIONS).json(path)
    return read_json(rows.sparkSession, path, rows.schema)


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_json``, failing on any record that does not match ``schema``."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path, mode="FAILFAST")


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output. Raise if ``path`` holds job input or unrelated files."""
    _LOG.info("Writing %s", path)
    spark = rows.sparkSession
    if not exists(spark, path):
        return rows.write
    spark_file_count = count_matches(spark, join_path(path, "{part-*,_*,.*}"))
    if is_file(spark, path) or spark_file_count < count_matches(
        spark, join_path(path, "*")
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output.")
    if reads_from(rows, path):
        raise FileExistsError(
            f"{path} is an input of this job. Choose another output folder."
        )
    return rows.write.mode("overwrite")
