"""Exact order statistics without Spark's ``percentile``, which buffers a group's distinct values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyrisk.operators.running import Running


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count ``n``. Nulls have a count of 0."""
    return df.groupBy(*group_cols, "value").agg(F.count("value").alias("n"))


def with_cumulative_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the count of smaller values (``below``) and the group's ``total`` to ``value_counts`` output."""
    running = Running(sums={"below": "n"}, totals={"total": "n", **(totals or {})})
    if _has_integral_values(counts):
        return running.over_integers(counts, group_cols, "value")
    return running.over_ranges(counts, group_cols, ["value"])


def value_at(position: Column) -> Column:
    """Return the value at a zero-based position in the sorted group, as an aggregate over ``with_cumulative_counts``."""
    return F.max(F.when(F.col("below") <= position, F.col("value")))


def quantile(probability: float) -> Column:
    """Return a quantile as an aggregate over ``with_cumulative_counts``.

    The value is linearly interpolated at position ``probability * (total - 1)``.
    """
    position = (F.col("total") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def summarize(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, the named quantiles and ``max`` of ``value`` per group.

    Nulls are ignored. The input is scanned once; later stages operate on its distinct values.
    """
    return summarize_counts(value_counts(df, group_cols), group_cols, quantiles)


def summarize_counts(
    counts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``summarize`` statistics from pre-aggregated ``value_counts`` output."""
    value, n = F.col("value"), F.col("n")
    exact_value = value.cast("decimal(19,0)") if _has_integral_values(counts) else value
    counts = counts.withColumn("subtotal", exact_value * n)
    mean = F.try_divide(F.col("grand_total").cast("double"), F.col("total"))
    sum_of_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(n * (value - mean) * (value - mean))
    )
    return (
        with_cumulative_counts(counts, group_cols, totals={"grand_total": "subtotal"})
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum(n)).alias("count"),
            F.max(mean).alias("mean"),
            F.when(F.sum(n) > 1, F.sqrt(sum_of_squares / (F.sum(n) - 1))).alias("std"),
            F.min(value).alias("min"),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max(value).alias("max"),
        )
    )


def _has_integral_values(df: DataFrame) -> bool:
    return isinstance(df.schema["value"].dataType, IntegralType)
