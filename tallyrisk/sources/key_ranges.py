"""Convert a set of keys into range predicates for Parquet data skipping.

A sample of a table's keys, its *range boundaries*, divides it into intervals of similar size. The lookup keys in
each interval form one range. In files sorted by key, row groups and pages outside all ranges are skipped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.sources.filesystem import join_path, exists
from tallyrisk.sources.writers import write_table

_NUM_RANGE_BOUNDARIES = 63


def write_range_boundaries(df: DataFrame, key: str, path: str) -> None:
    """Write a hash-based sample of ``key`` values to use as range boundaries."""
    write_table(
        df.select(key).orderBy(F.xxhash64(key)).limit(_NUM_RANGE_BOUNDARIES), path
    )


def build_key_range_filter(
    lookup_df: DataFrame, key: str, boundaries_path: str
) -> Column:
    """Build a predicate covering every ``key`` in ``lookup_df``. Without saved boundaries it is a single range."""
    spark = lookup_df.sparkSession
    interval_id = F.lit(0)
    if exists(spark, join_path(boundaries_path, "_SUCCESS")):
        boundaries = [
            row[key]
            for row in spark.read.schema(lookup_df.select(key).schema)
            .parquet(boundaries_path)
            .collect()
        ]
        interval_id = F.size(
            F.filter(F.lit(boundaries), lambda boundary: boundary <= F.col(key))
        )
    ranges = (
        lookup_df.withColumn("_stretch", interval_id)
        .groupBy("_stretch")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_,
        (F.col(key).between(min_key, max_key) for _, min_key, max_key in ranges),
        F.lit(False),
    )
