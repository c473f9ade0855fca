"""Detection and removal of duplicates. Strings are compared exactly as stored, and nulls compare equal."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyrisk.schemas import ROW_ORDER


def source_columns(df: DataFrame) -> list[str]:
    """Return the source column names: every column except the file position, ``ROW_ORDER``."""
    return [name for name in df.columns if name != ROW_ORDER]


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record and add its occurrence count as ``copies``."""
    deduplicated_df = _group_by_record(df).agg(
        F.min(ROW_ORDER).alias(ROW_ORDER), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*df.columns, "copies")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that appear in more than one row.

    ``versions`` is 1 for exact duplicates and greater than 1 for conflicting records.
    """
    record_counts = _group_by_record(df).agg(
        F.count("*").alias("copies"),
        F.min(ROW_ORDER).alias("first"),
        F.max(ROW_ORDER).alias("last"),
    )
    return (
        record_counts.groupBy(key)
        .agg(
            (F.sum("copies") - 1).alias("surplus_rows"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_row_ord"),
            F.max("last").alias("last_row_ord"),
        )
        .filter(F.col("surplus_rows") > 0)
    )


def count_duplicates(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Return one row with the counts of duplicate records and duplicate ``key`` values.

    First occurrences are excluded, so three identical rows count as 2. Rows matching each of the
    ``conditions`` are counted in the same pass, in a column named after the condition.
    """
    record_counts = _group_by_record(df).agg(F.count("*").alias("_copies"))
    key_counts = record_counts.groupBy(key).agg(
        F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
        (F.sum("_copies") - 1).alias("duplicate_keys"),
        *(
            F.sum(F.when(condition, F.col("_copies"))).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return key_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in key_counts.columns[1:])
    )


def _group_by_record(df: DataFrame) -> GroupedData:
    return df.groupBy(source_columns(df))
