"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrisk.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from tallyrisk.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_sequences,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    generate_prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import make_df


def count_sequences(plan: list[PackingPattern]) -> int:
    return sum(pattern.copies for pattern in plan)


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if max(remaining_capacities, default=0) < length:
            remaining_capacities.append(capacity)
        remaining_capacities[
            remaining_capacities.index(
                min(free for free in remaining_capacities if free >= length)
            )
        ] -= length
    return len(remaining_capacities)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_covers_all_chunks_and_is_no_worse_than_best_fit(lengths):
    plan = plan_sequences(Counter(lengths), 30)
    assert sorted(
        length for pattern in plan for length in pattern.lengths * pattern.copies
    ) == sorted(lengths)
    assert all(sum(pattern.lengths) <= 30 for pattern in plan)
    assert (
        count_sequences(plan)
        <= count_sequences(best_fit_decreasing(Counter(lengths), 30))
        == count_best_fit_bins(lengths, 30)
    )


@pytest.mark.parametrize("histogram", [{4: 1000, 3: 2000}, {7: 1000, 6: 3000}])
def test_packing_pairs_and_triples_outperforms_best_fit(histogram):
    capacity = sum(length * count for length, count in histogram.items()) // 1000
    assert (
        count_sequences(plan_sequences(histogram, capacity))
        == 1000
        < count_sequences(best_fit_decreasing(histogram, capacity))
    )


def test_plan_for_trillion_chunks_has_few_patterns_and_little_padding():
    rng = random.Random(0)
    histogram = {
        length: rng.randint(10**6, 2 * 10**6) * (1500 - length)
        for length in range(1, 1025)
    }
    plan = plan_sequences(histogram, 1024)
    assert len(plan) < 4 * 1024
    assert (
        count_sequences(plan)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 1024
    )


def test_documents_round_trip_through_packed_sequences(
    spark, many_partitions, vocabulary, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_prose(seed, seed) for seed in range(60)),
    ]
    chunks_df = tokenize_and_chunk(
        make_texts_df(spark, texts).repartition(3), vocabulary, capacity=64, end_id=2
    )
    packed_df = pack_chunks(with_clashing_columns(chunks_df), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64

    rows = packed_df.sort("doc_id", "piece").collect()
    unpacked_ids = [[] for _ in texts]
    for row in rows:
        assert row.start == len(unpacked_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        unpacked_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert unpacked_ids == [[*library_ids(text), 2] for text in texts]
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked_ids))
    assert_clashing_columns_preserved(rows)


def test_duplicate_rows_get_distinct_positions(spark, many_partitions):
    packed_df = pack_chunks(
        spark.range(100_000, numPartitions=1).selectExpr("5L AS length"), 20
    )
    assert packed_df.distinct().count() == 100_000
    assert packed_df.selectExpr("max(sequence_id)", "max(offset)").first() == (
        24_999,
        15,
    )


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 20 tokens"):
        pack_chunks(make_df(spark, "length long", [(3,), (length,)]), 20)
