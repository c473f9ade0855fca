"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns, preserving their names."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row using a single scalar subquery."""
    summary = rows.agg(
        F.struct(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return rows.withColumn("_summary", summary.scalar()).select(
        *rows.columns, "_summary.*"
    )


def with_blank_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it ensures a fixed set of groups exists even for empty input."""
    return union_all([rows, rows.sparkSession.range(1, numPartitions=1).select()])


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that ``columns`` are evaluated only once, regardless of downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression at every reference, which
    would repeat expensive parsing. Filters on a generator's output are not pushed down.
    """
    return rows.select(
        *rows.drop(*columns).columns, F.inline(F.array(F.struct(*columns)))
    )


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def unpivot_features(
    rows: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot ``features`` to long format, with ``id_cols``, ``feature`` and its ``value`` as a double."""
    cast_df = rows.select(
        *id_cols, *(F.col(name).cast("double").alias(name) for name in features)
    )
    return cast_df.unpivot(list(id_cols), list(features), "feature", "value")


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
