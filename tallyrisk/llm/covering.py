"""Link 64-bit fingerprints within a Hamming radius using covering LSH, which has no false negatives.

Based on Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit position is assigned a vector
of radius + 1 bits. Each non-zero vector v defines one hash table, keyed by the positions whose vector has an odd
dot product with v. The positions in which a close pair differs span too few dimensions to cover every v, so at
least one table masks out all of them and hashes the pair to the same bucket.
"""

from collections.abc import Iterator
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.components import EDGE_SCHEMA, UnionFind
from tallyrisk.operators.rows import union_all
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import materialize_to_parquet

MAX_RADIUS = 7

_BITS = [1 << position for position in range(63)] + [-(1 << 63)]


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks that include ``base_mask``. Any ``radius`` other bits are all excluded by some mask."""
    # With the unit vectors first, every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = list(zip((bit for bit in _BITS if not base_mask & bit), cycle(vectors)))
    return sorted(
        {
            base_mask
            + sum(bit for bit, vector in free_bits if (vector & v).bit_count() % 2)
            for v in vectors
        }
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same components as all pairs within ``radius``.

    Each bucket yields fewer edges than it has members. Buckets larger than ``max_bucket_size`` are not collected
    but rehashed on the bits their key does not use. Each level roughly halves the free bits, and a bucket with
    f free bits has at most 2^f members, so a few levels suffice for any input.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket_size < 2**radius:
        raise ValueError(
            f"The radius must be 0 to {MAX_RADIUS}, and the bucket limit at least 2 to its power."
        )
    members, masks, level_edges = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        bucketed = _assign_buckets(members, masks, radius)
        bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized_buckets = materialize_to_parquet(
            bucket_sizes.filter(F.col("size") > max_bucket_size)
        )
        masks = []
        if not oversized_buckets.isEmpty():
            members = materialize_to_parquet(
                join_lookup(bucketed, oversized_buckets, "bucket", "left_semi")
            )
            masks = [row.mask for row in members.select("mask").distinct().collect()]
            bucketed = join_lookup(bucketed, oversized_buckets, "bucket", "left_anti")
        level_edges.append(
            materialize_to_parquet(_find_edges_within_buckets(bucketed, radius))
        )
    return union_all(level_edges)


def _assign_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one ``bucket`` in every hash table that refines its ``mask``."""
    refinements = [
        {"mask": mask, "finer": refined}
        for mask in masks
        for refined in build_covering_masks(radius, mask)
    ]
    mask_lookup = members.sparkSession.createDataFrame(
        pa.Table.from_pylist(refinements)
    )
    entries = members.join(F.broadcast(mask_lookup), "mask").select(
        "fingerprint", F.col("finer").alias("mask")
    )
    # Deduplicate, since two masks can share a refinement.
    entries = entries.distinct() if len(masks) > 1 else entries
    return entries.withColumn(
        "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )


def _find_edges_within_buckets(bucketed: DataFrame, radius: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            bits = members.view(np.uint64)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            union_find = UnionFind(members)
            indices = np.arange(len(members))
            for offset in count(1):
                indices = indices[indices + offset < bucket_ends[indices]]
                if not len(indices):
                    break
                matches = indices[
                    np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
                ]
                union_find.unite(matches, matches + offset)
            yield union_find.links()

    buckets = bucketed.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return (
        buckets.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )
