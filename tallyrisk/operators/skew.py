"""Skew-aware joins that spread hot keys across tasks and never broadcast data of unknown size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import shift_left
from tallyrisk.operators.rows import make_unique_column_name
from tallyrisk.runtime import checkpoint, get_shuffle_partition_count

HOT_KEY_ROWS_SETTING = "spark.tallyrisk.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.tallyrisk.broadcastBytes"

_DEFAULT_HOT_KEY_ROWS = 1_000_000
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_MIN_ROWS_TO_SPLIT = 5_000
_TYPICAL_HOT_KEY_COUNT = 10_000
_BYTES_PER_HASHED_ROW = 48
_BITMAP_WORDS = 2**21


def count_rows_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Count the rows for each non-null value of ``key_col``."""
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(F.col(key_col).alias("key"))
        .count()
    )


def find_hot_keys(counts: DataFrame) -> dict:
    """Return a mapping from each hot key to the number of salt buckets it needs.

    ``counts`` holds each key and its row count. A key is hot when its count reaches the average rows per
    shuffle partition or the configured threshold. Only the largest keys are collected, but at least as many
    as there are partitions, so every key above the per-partition average is included.
    """
    key_col, count_col = counts.columns
    num_partitions = get_shuffle_partition_count(counts.sparkSession)
    configured_threshold = _get_int_setting(
        counts, HOT_KEY_ROWS_SETTING, _DEFAULT_HOT_KEY_ROWS
    )
    is_candidate = F.col(count_col) >= min(configured_threshold, _MIN_ROWS_TO_SPLIT)
    # Small keys are grouped under null and the rollup adds the grand total, so a single pass is enough.
    candidate_counts = counts.select(
        F.when(is_candidate, F.col(key_col)).alias("key"),
        F.col(count_col).alias("rows"),
    )
    summary = candidate_counts.rollup("key").agg(F.sum("rows").alias("rows"))
    top_counts = summary.orderBy(F.desc("rows")).take(
        max(num_partitions, _TYPICAL_HOT_KEY_COUNT) + 2
    )
    if not top_counts:
        return {}
    threshold = min(configured_threshold, top_counts[0].rows / num_partitions)
    return {
        key: math.ceil(count / threshold)
        for key, count in top_counts
        if key is not None and count >= threshold
    }


def build_hot_key_predicate(df: DataFrame, key_col: str) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none.

    Callers use it only to choose a processing strategy, never to exclude keys from the result.
    """
    hot_keys = find_hot_keys(count_rows_by_key(df, key_col))
    return F.col(key_col).isin(list(hot_keys)) if hot_keys else None


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast."""
    return _measure_broadcast_ratio(df) <= 1


def split_for_broadcast(df: DataFrame) -> list[DataFrame]:
    """Measure ``df`` and split it by hash into chunks small enough to broadcast (usually just one).

    Process each chunk in a separate job. A plan that uses every chunk would hold them all in memory at once.
    """
    num_chunks = max(math.ceil(_measure_broadcast_ratio(df)), 1)
    chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
    return [F.broadcast(df.filter(chunk_id == i)) for i in range(num_chunks)]


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key. ``how`` must be inner or a left join type.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and the hot keys are salted.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, how)
    return salted_join(
        df, lookup, join_key, find_hot_keys(count_rows_by_key(df, join_key)), how
    )


def join_sparse_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Perform a left ``join_lookup`` optimized for wide rows with a low match rate.

    If the lookup is too large to broadcast, only rows that pass the bitmap filter (see ``prefilter_by_keys``)
    are shuffled. The rest are read in another scan and padded with nulls without a shuffle.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, "left")
    keys = lookup.select(F.col(join_key).cast(df.schema[join_key].dataType))
    candidate_df, unmatched_df = (
        _join_key_bitmap(df, keys, how) for how in ("left_semi", "left_anti")
    )
    joined_df = salted_join(
        candidate_df,
        lookup,
        join_key,
        find_hot_keys(count_rows_by_key(candidate_df, join_key)),
        "left",
    )
    return joined_df.union(unmatched_df.join(lookup.limit(0), join_key, "left"))


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, hot_keys: dict, how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that salts ``hot_keys`` (from ``find_hot_keys``) and replicates only their lookup rows."""
    if not hot_keys:
        return df.join(lookup, join_key, how)
    salt_col = make_unique_column_name("salt", df, lookup)
    # Build from literals, since reading a DataFrame created from a Python list would require Python workers.
    hot_keys_df = df.sparkSession.range(1).select(
        F.inline(F.arrays_zip(F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))))
    )
    salt_counts = F.broadcast(
        hot_keys_df.toDF(join_key, salt_col).withColumn(
            join_key, F.col(join_key).cast(df.schema[join_key].dataType)
        )
    )
    num_salts = F.coalesce(F.col(salt_col), F.lit(1))
    # Salt by partition ID: a hot key spans many input partitions even if its rows are identical,
    # and the ID is stable across task retries.
    salted_df = df.join(salt_counts, join_key, "left").withColumn(
        salt_col, F.spark_partition_id() % num_salts
    )
    replicated_lookup = lookup.join(salt_counts, join_key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [join_key, salt_col], how).drop(salt_col)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys`` on its columns, plus some false positives, without shuffling ``df``.

    The keys are hashed into a bitmap (a single-hash Bloom filter) of at most 2^21 words, so the broadcast size
    is bounded for any number of keys. A million keys give a false positive rate of about 1%.
    """
    return _join_key_bitmap(df, keys, "left_semi")


def _join_key_bitmap(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * _BITMAP_WORDS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = shift_left(1, bit_index % 64)
    word_col = make_unique_column_name("word", df)
    bits_col = make_unique_column_name("bits", df)
    bitmap = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col(word_col)) & (F.col(bits_col).bitwiseAND(bit_mask) != 0),
        how,
    )


def _measure_broadcast_ratio(df: DataFrame) -> float:
    string_cols = (F.col(name).cast("string") for name in df.columns)
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_HASHED_ROW
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return total_bytes / _get_int_setting(
        df, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES
    )


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
