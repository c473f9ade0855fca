"""Helpers for adding columns to a DataFrame without affecting its existing columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.rows import make_unique_column_name
from tallyrisk.operators.skew import join_lookup, join_sparse_lookup


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column that is evaluated once per row. A regular column would be re-evaluated by each filter on it."""
    return df.select("*", F.explode(F.array(value)).alias(output_col))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    fields = {
        name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }
    return df.withColumns(fields).drop(struct_col)


def with_lookup(
    df: DataFrame, output_col: str, key: Column, lookup: DataFrame
) -> DataFrame:
    """Add the value for ``key`` from ``lookup``, a key-value table with unique keys. Unmatched rows get null.

    The lookup is broadcast if its measured size allows. Otherwise the join salts the hot keys.
    """
    key_col = make_unique_column_name("key", df)
    return join_lookup(
        df.withColumn(key_col, key), lookup.toDF(key_col, output_col), key_col, "left"
    ).drop(key_col)


def with_sparse_lookup(
    df: DataFrame, output_col: str, key: Column, lookup: DataFrame
) -> DataFrame:
    """Like ``with_lookup``, for mostly unmatched rows. Few of those are shuffled, even without a broadcast join."""
    key_col = make_unique_column_name("key", df)
    return join_sparse_lookup(
        df.withColumn(key_col, key), lookup.toDF(key_col, output_col), key_col
    ).drop(key_col)
