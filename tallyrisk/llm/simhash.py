"""Near-duplicate detection with SimHash: group texts whose 64-bit fingerprints are within a small Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group of exact
duplicates costs no more to search than a single document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.components import find_component_roots
from tallyrisk.llm.covering import find_spanning_edges
from tallyrisk.llm.expressions import (
    ascii_lower,
    let,
    shingles,
    text_key,
    text_or_empty,
    split_words,
)
from tallyrisk.llm.frames import with_column_evaluated_once, with_sparse_lookup
from tallyrisk.operators.rows import make_unique_column_name
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import materialize_to_parquet

_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle (``shingle_words``) and maximum Hamming distance (``max_distance``).

    ``bucket_limit`` caps the number of fingerprints that are compared pairwise. It never affects the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_limit: int = 1024

    def shingle_hashes(self, text: Column) -> Column:
        """Return the XXH64 hash of each ASCII-lowercased shingle. Their bitwise majority is the fingerprint.

        Text with fewer than ``shingle_words`` words yields one shingle, and text with no words yields none.
        """

        def hash_shingles(words: Column) -> Column:
            is_short = F.size(words).between(1, self.shingle_words - 1)
            ngrams = F.when(is_short, F.array(F.concat_ws(" ", words))).otherwise(
                shingles(words, self.shingle_words)
            )
            return F.transform(ngrams, lambda shingle: F.xxhash64(shingle))

        return let(split_words(ascii_lower(text)), hash_shingles)


def find_near_duplicate_groups(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component, including its own. Null and empty
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null id are
    matched too, but ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _with_group_representatives(
        _compute_fingerprints(documents, simhash, id_col, text_col), simhash
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, in each group from ``find_near_duplicate_groups``.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    grouped = _with_group_representatives(
        _compute_fingerprints(documents, simhash, id_col, text_col), simhash
    ).filter("leader IS NOT NULL")
    is_representative = F.col("row_key") == F.col("leader.row_key")
    representative_counts = grouped.groupBy("row_key").agg(
        F.count_if(is_representative).alias("leading")
    )
    # A group representative with no exact duplicate is kept by default, so it needs no lookup entry.
    count_lookup = materialize_to_parquet(representative_counts.filter("leading != 1"))

    key_col = make_unique_column_name("row_key", documents)
    count_col = make_unique_column_name("leading", documents)
    annotated = with_sparse_lookup(
        documents, count_col, _row_key(id_col, text_col), count_lookup
    )
    deduplicated = annotated.filter(F.col(count_col).isNull())
    if not count_lookup.filter("leading > 1").isEmpty():
        duplicates = annotated.filter(F.col(count_col) > 1).withColumn(
            key_col, _row_key(id_col, text_col)
        )
        deduplicated = deduplicated.union(
            duplicates.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated.drop(count_col)


def _compute_fingerprints(
    documents: DataFrame, simhash: SimHash, id_col: str, text_col: str
) -> DataFrame:
    keyed = documents.select(
        id_col, _row_key(id_col, text_col), text_or_empty(text_col)
    ).toDF("doc_id", "row_key", "text")
    hashed = with_column_evaluated_once(
        keyed, "hashes", simhash.shingle_hashes(F.col("text"))
    )
    fingerprint = F.arrow_udf(_majority_bits, "long")("hashes")
    return materialize_to_parquet(
        hashed.select("doc_id", "row_key", fingerprint.alias("fingerprint"))
    )


def _with_group_representatives(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Add ``leader``: the ``doc_id`` and ``row_key`` of the group's representative, or null for singleton groups."""
    min_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key"))
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            min_row.alias("first"), F.count("*").alias("rows")
        )
    )
    roots = find_component_roots(
        find_spanning_edges(distinct, simhash.max_distance, simhash.bucket_limit)
    )
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    members = materialize_to_parquet(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    representatives = join_lookup(members, groups.filter("size > 1"), "root").select(
        "fingerprint", "leader"
    )
    return join_lookup(fingerprints, representatives, "fingerprint", "left")


def _row_key(id_col: str, text_col: str) -> Column:
    return text_key(
        F.concat(
            text_or_empty(F.col(id_col).cast("string")),
            F.lit("\x00"),
            text_or_empty(text_col),
        )
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes = hash_lists.flatten().to_numpy().astype("<i8", copy=False)
    sizes = hash_lists.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    bit_counts = np.zeros((len(sizes), 64), np.int64)
    for doc_bit_counts, start, end in zip(
        bit_counts, (ends - sizes).tolist(), ends.tolist()
    ):
        for batch_start in range(start, end, _HASH_BATCH_SIZE):
            batch = hashes[batch_start : min(batch_start + _HASH_BATCH_SIZE, end)]
            doc_bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
    return pa.array(np.packbits(2 * bit_counts > sizes[:, None]).view("<i8"))
