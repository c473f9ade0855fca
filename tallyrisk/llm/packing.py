"""Bin-pack tokenized documents into fixed-capacity training sequences.

Only the length histogram is collected to the driver. The resulting plan assigns the n-th chunk of each length
to a sequence, so packing is global across the corpus while no task processes more than a block of chunks.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import integer_divide
from tallyrisk.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    positions_within_groups,
    split_batches,
)
from tallyrisk.llm.expressions import text_or_empty
from tallyrisk.llm.merges import ID_BYTES
from tallyrisk.llm.packing_plan import PackingPattern, plan_sequences
from tallyrisk.llm.tokens import Encoder, Vocabulary
from tallyrisk.operators.running import Running
from tallyrisk.runtime import materialize_to_parquet

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``capacity``. Null or
    empty text yields one chunk containing only ``end_id``. Each row is treated as a separate document, even if
    its ID is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches, "text"):
            yield _pieces(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, end_id
            )

    texts_df = documents.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with a ``length``, packing them contiguously.

    Other columns are passed through, so drop unneeded ones first. Chunks of equal length are assigned in
    input order. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    indexed_df = chunks.drop("sequence_id", "offset").select(
        "length",
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("place"),
    )
    materialized_df = materialize_to_parquet(indexed_df)
    # Clamp out-of-range lengths to 0 or capacity + 1 so the histogram stays bounded even for invalid input.
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    patterns = plan_sequences(
        dict(materialized_df.groupBy(clamped_length).count().collect()), capacity
    )
    slots_df = chunks.sparkSession.createDataFrame(_build_slot_table(patterns))

    ranked_df = Running(sums={"rank": "one"}).over_integers(
        materialized_df.withColumn("one", F.lit(1)), ["length"], "place"
    )
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return assigned_df.select(
        "row.*",
        (
            F.col("first_sequence")
            + integer_divide(rank_in_slot, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + rank_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(encoded)
    ids = np.insert(data.view("<u4"), byte_offsets[1:] // ID_BYTES, end_id)
    doc_lengths = np.diff(byte_offsets) // ID_BYTES + 1
    chunk_counts = -(-doc_lengths // capacity)
    chunk_indices = positions_within_groups(chunk_counts)
    ends = (
        np.repeat((doc_lengths - 1) % capacity + 1, chunk_counts)
        + chunk_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(
                np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            ),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": unflatten_bytes(
                ids, np.append(0, np.cumsum(lengths)) * ID_BYTES
            ).cast(pa.binary()),
        }
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and chunk length, mapping a range of chunk ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, copies in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * copies,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * copies
            offset += count * length
        first_sequence += copies
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
