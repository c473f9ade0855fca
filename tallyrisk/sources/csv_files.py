"""Read CSV files with headers in parallel splits, without losing or misaligning records.

Spark's CSV parser drops extra fields and merges the records after an unclosed quote into one. It is therefore
only used to read raw lines, which are validated before being split into fields.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyrisk.functions.csv_fields import (
    null_if_missing,
    split_raw_fields,
    detect_record_error,
    split_records,
    unquote_field,
)
from tallyrisk.operators.rows import with_pushdown_barrier
from tallyrisk.operators.running import Running
from tallyrisk.sources.file_order import (
    FILE_PATH,
    SPLIT_COLUMNS,
    with_record_numbers,
    reassemble_records,
    with_split_columns,
)
from tallyrisk.sources.filesystem import MalformedFileError, exists

# Set this to true if a stream's files have line breaks in quoted fields. Each file is then read by one task.
# Batch readers detect multiline records automatically.
MULTI_LINE_SETTING = "spark.tallyrisk.csv.multiLine"

# Unicode noncharacters as delimiter and quote make each line one field. Spark still validates and skips each header.
_RAW_LINE_OPTIONS = {
    "header": True,
    "sep": "\ufffe",
    "quote": "\uffff",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Read ``columns`` as nullable strings, preceded by a 1-based record number in ``order_col``.

    Columns are matched by name, and others are ignored. All files must have the same header. Blank lines are
    skipped, and missing trailing fields are null. An extra field or an improperly closed quote raises
    ``MalformedFileError``. If quoted fields contain line breaks, unquoted fields must not contain an unpaired quote.
    """
    header = _read_header(spark, path, columns)
    records = with_record_numbers(
        _parse_records(_lines(spark.read, path, header), header, columns), order_col
    )
    parse_error = _find_parse_error(records)
    if parse_error:
        records = with_record_numbers(
            _parse_records(_read_multiline_records(spark, path), header, columns),
            order_col,
        )
        parse_error = _find_parse_error(records)
    if parse_error:
        raise MalformedFileError(parse_error)
    return records.drop("_fault")


def read_csv_stream(
    reader: DataStreamReader, spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Stream CSV files like ``read_csv``, but without record numbers. A malformed record fails the stream."""
    header = _read_header(spark, path, columns)
    if spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true":
        files = with_split_columns(reader.text(path, wholetext=True))
        records = files.withColumn("value", F.explode(split_records(F.col("value"))))
    else:
        records = _lines(reader, path, header)
    is_valid = F.when(F.col("_fault").isNull(), True).otherwise(
        F.raise_error(F.col("_fault"))
    )
    return _parse_records(records, header, columns).filter(is_valid).select(*columns)


def read_header_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return _parse_header(_read_header(spark, path, ()))


def _read_header(spark: SparkSession, path: str, columns: Sequence[str]) -> str:
    header = (
        "".join(spark.read.csv(path, **_RAW_LINE_OPTIONS).columns[:1])
        if exists(spark, path)
        else ",".join(columns)
    )
    if missing_columns := [
        name for name in columns if name not in _parse_header(header)
    ]:
        raise ValueError(f"The header of {path} lacks {missing_columns}")
    return header


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))


def _lines(
    reader: DataFrameReader | DataStreamReader, path: str, header: str
) -> DataFrame:
    scan = with_split_columns(
        reader.schema(StructType().add(header, "string")).csv(path, **_RAW_LINE_OPTIONS)
    )
    return scan.toDF("value", *scan.columns[1:]).select("value", *SPLIT_COLUMNS)


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline records. A line continues a record if an odd number of quotes precedes it in its file."""
    lines = with_record_numbers(
        with_split_columns(spark.read.text(path, lineSep="\n")), "line", keep_path=True
    )
    has_odd_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    flagged_df = lines.withColumns(
        {
            "odd": has_odd_quotes.cast("int"),
            "odd_line": F.when(has_odd_quotes, F.col("line")),
        }
    )
    running_aggs = Running(
        sums={"odd_before": "odd"},
        maxima={"opened_at": "odd_line"},
        totals={"odd_in_file": "odd"},
    )
    # Do not merge the lines after an unclosed quote, so the line that opened it is reported as malformed.
    is_continuation = (F.col("odd_before") % 2 == 1) & (
        F.col("odd_before") < F.col("odd_in_file")
    )
    cumulative_df = running_aggs.over_integers(flagged_df, [FILE_PATH], "line")
    records = reassemble_records(
        cumulative_df,
        F.when(is_continuation, F.col("opened_at")).otherwise(F.col("line")),
        "line",
        "\n",
    )
    return records.select(
        F.regexp_replace("value", r"\r\z", "").alias("value"), *SPLIT_COLUMNS
    )


def _parse_records(
    records: DataFrame, header: str, columns: Sequence[str]
) -> DataFrame:
    record = F.col("value")
    header_columns = _parse_header(header)
    error_context = F.concat(
        F.lit(" in "), FILE_PATH, F.lit(": "), F.left(record, F.lit(80))
    )
    parse_error = F.when(
        detect_record_error(record, len(header_columns)).isNotNull(),
        F.concat(detect_record_error(record, len(header_columns)), error_context),
    )
    data_records = records.filter((F.trim(record) != "") & (record != header))
    fields_df = with_pushdown_barrier(
        data_records.withColumns(
            {"_fault": parse_error, "fields": split_raw_fields(record)}
        ),
        "_fault",
        "fields",
    )
    unquoted_df = fields_df.withColumns(
        {
            name: unquote_field(F.get("fields", header_columns.index(name)))
            for name in columns
        }
    )
    return unquoted_df.select(
        *(null_if_missing(F.col(name)).alias(name) for name in columns),
        "_fault",
        *SPLIT_COLUMNS,
    )


def _find_parse_error(records: DataFrame) -> str | None:
    return records.agg(F.min("_fault")).first()[0]
