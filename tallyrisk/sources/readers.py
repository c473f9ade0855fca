"""Batch readers. Every input has an explicit schema, and a missing input raises ``MissingInputError``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrisk import schemas
from tallyrisk.functions.numbers import parse_integer
from tallyrisk.functions.timestamps import parse_lenient_iso_timestamp
from tallyrisk.runtime import materialize_to_parquet
from tallyrisk.schemas import CUSTOMER_ID, LABEL, LEDGER_FIELDS, ROW_ORDER
from tallyrisk.sources.csv_files import read_csv
from tallyrisk.sources.file_order import with_record_numbers, with_split_columns
from tallyrisk.sources.filesystem import detect_format, escape_glob, require_paths_exist
from tallyrisk.sources.json_files import read_json_objects, is_multiline_json


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema."""
    require_paths_exist(spark, path)
    return spark.read.schema(schema).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger from CSV files with headers, a Parquet table, or the typed output of an ingest job."""
    if detect_format(spark, path) == "csv":
        return parse_ledger_timestamps(read_csv(spark, path, LEDGER_FIELDS, ROW_ORDER))
    return _read_ordered_table(spark, path, schemas.LEDGER, schemas.INGESTED_LEDGER)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the labels from CSV files with headers, a Parquet table, or the typed output of an ingest job."""
    if detect_format(spark, path) == "csv":
        return read_csv(spark, path, [CUSTOMER_ID, LABEL], ROW_ORDER).withColumn(
            LABEL, parse_integer(F.col(LABEL))
        )
    return _read_ordered_table(spark, path, schemas.LABELS, schemas.INGESTED_LABELS)


def read_ledger_and_labels(
    spark: SparkSession, ledger_path: str, labels_path: str, many_passes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the ledger and labels for a training set, after checking that both exist.

    With ``many_passes``, a CSV ledger is materialized as Parquet first, so each pass benefits from column pruning.
    """
    require_paths_exist(spark, ledger_path, labels_path)
    transactions = read_ledger(spark, ledger_path)
    if many_passes and detect_format(spark, ledger_path) == "csv":
        transactions = materialize_to_parquet(transactions)
    return transactions, read_labels(spark, labels_path)


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV deliveries as one row per line, from the source files or from a table of their lines."""
    if detect_format(spark, path) == "csv":
        return with_record_numbers(delivery_lines(spark.read.text(path)), "line_id")
    return read_table(spark, path, schemas.DELIVERY_LINES)


def read_delivered_files(listing: DataFrame) -> DataFrame:
    """Read the files in ``listing``, numbering the lines within each file."""
    paths = [escape_glob(row["path"]) for row in listing.select("path").collect()]
    return with_record_numbers(
        delivery_lines(listing.sparkSession.read.text(paths)), "line_id", per_file=True
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files in a directory or glob with the ``FILE_LISTING`` schema, without opening them."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        "path",
        "_metadata.file_name",
        "length",
        F.col("modificationTime").alias("modified_at"),
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests from the queue's Parquet table, JSON Lines, or multiline JSON files."""
    if detect_format(spark, path) != "json":
        return read_table(spark, path, schemas.REQUESTS)
    if not is_multiline_json(spark, path):
        return with_record_numbers(request_lines(spark.read.text(path)), "request_id")
    metadata_columns = {
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "caller_name": F.substring_index("file_path", "/", -1),
    }
    return (
        read_json_objects(spark, path)
        .withColumns(metadata_columns)
        .select(schemas.REQUESTS.names)
    )


def delivery_lines(text_scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming scan of CSV files to delivery lines, ready for ``with_record_numbers``."""
    columns = {"file_name": F.col("_metadata.file_name"), "csv_line": F.col("value")}
    return with_split_columns(text_scan).withColumns(columns).drop("value")


def request_lines(text_scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming scan of JSON Lines to requests, ready for ``with_record_numbers``.

    The file name is used as ``caller_name``, and its modification time as ``received_at``.
    """
    columns = {
        "received_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
        "caller_name": F.col("_metadata.file_name"),
        "payload": F.col("value"),
    }
    return with_split_columns(text_scan).withColumns(columns).drop("value")


def parse_ledger_timestamps(raw_df: DataFrame) -> DataFrame:
    """Parse the timestamps in raw ledger CSV records. Amounts remain strings."""
    return raw_df.withColumn(
        "txn_timestamp", parse_lenient_iso_timestamp(F.col("txn_timestamp"))
    )


def _read_ordered_table(
    spark: SparkSession,
    path: str,
    stored_schema: StructType,
    ingested_schema: StructType,
) -> DataFrame:
    """Read with whichever schema matches the table's columns. Spark would silently fill missing ones with nulls."""
    actual_columns = spark.read.parquet(path).columns
    for schema in (stored_schema, ingested_schema):
        if set(schema.names) <= set(actual_columns):
            return (
                read_table(spark, path, schema)
                .select(schema.names)
                .toDF(*stored_schema.names)
            )
    raise ValueError(
        f"{path} has the columns {actual_columns}, not {stored_schema.names}"
    )
