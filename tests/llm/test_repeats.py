"""Tests for suffix array construction by induced sorting and the substring deduplication built on it."""

import logging
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrisk.llm.anchors import anchor_segments
from tallyrisk.llm.induced_sort import sort_suffixes
from tallyrisk.llm.repeats import RepeatSearchConfig, remove_repeats
from tallyrisk.llm.suffix_queue import Workspace
from tallyrisk.llm.units import Bytes, Words
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    generate_prose,
    make_texts_df,
    with_clashing_columns,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abaab", b"cccccc", b"\x00", b"\xff"]),
    max_size=50,
)


def assert_matches_brute_force(
    spark, texts: list[str | None], config: RepeatSearchConfig
) -> list:
    rows = (
        remove_repeats(with_clashing_columns(make_texts_df(spark, texts)), config)
        .sort("doc_id")
        .collect()
    )
    assert [
        (row.kept_bytes, row.removed_spans) for row in rows
    ] == plain.remove_repeated_spans(texts, config.window)
    assert all(row.n_bytes == row.n_removed + len(row.kept_bytes) for row in rows)
    assert [row.text for row in rows] == [
        t and row.kept_bytes.decode(errors="ignore") for t, row in zip(texts, rows)
    ]
    assert_clashing_columns_preserved(rows)
    return rows


@settings(max_examples=300, deadline=None)
@given(
    st.binary(max_size=60) | REPETITIVE_CHUNKS.map(b"".join),
    st.sampled_from([1, 7, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path_factory, data, block_size):
    workspace = Workspace(str(tmp_path_factory.getbasetemp()), block_size)
    suffix_array, lcp = sort_suffixes(np.frombuffer(data, np.uint8), workspace)
    expected = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in suffix_array] == expected
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_suffix_sort_peak_heap_is_below_shard_size(tmp_path):
    data = np.frombuffer(generate_prose(150_000, 0).encode(), np.uint8)
    tracemalloc.start()
    try:
        suffix_array, lcp = sort_suffixes(data, Workspace(str(tmp_path), block=1024))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(data) / 2
    assert np.array_equal(np.sort(suffix_array), np.arange(len(data)))
    with_sentinel = np.append(data.astype(int), -1)
    assert (
        with_sentinel[suffix_array[:-1] + lcp[1:]]
        < with_sentinel[suffix_array[1:] + lcp[1:]]
    ).all()
    assert not list(tmp_path.iterdir())


def test_repeats_require_400_bytes_and_do_not_cross_document_boundaries(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 500)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{below_threshold}5",
        f"6{below_threshold}7",
        split_text,
        split_text[:250],
        split_text[250:],
        "y" * 400,
        "z" * 401,
    ]
    rows = assert_matches_brute_force(
        spark, texts + EDGE_CASE_TEXTS, RepeatSearchConfig()
    )
    assert [row.n_removed for row in rows[:9]] == [400, 400, 0, 0, 0, 0, 0, 0, 401]


@pytest.mark.parametrize("window", [1, 9, 40])
def test_removes_random_overlapping_and_periodic_repeats(spark, window):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("abéè日", k=rng.randint(1, 60))) for _ in range(25)
    ] + ["ab" * 40, "a" * 50]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 4)))[rng.randint(0, 9) :]
        for _ in range(30)
    ]
    assert_matches_brute_force(spark, [*texts, "unique"], RepeatSearchConfig(window))


def test_splits_oversized_shard_for_frequent_passage(spark, caplog):
    passage = generate_prose(110, 0)
    texts = [
        f"{generate_prose(40, seed % 50)}{seed % 7}{passage}{seed % 5}{generate_prose(40, seed)}"
        for seed in range(1, 120)
    ]
    with caplog.at_level(logging.INFO, "tallyrisk.llm.repeats"):
        assert_matches_brute_force(
            spark, texts + texts[:3], RepeatSearchConfig(shard_bytes=1500)
        )
    assert caplog.text.count("Splitting") == 2


@pytest.mark.parametrize("unit", [Bytes, Words])
def test_anchor_segments_are_independent_of_batch_position(spark, unit):
    texts_df = make_texts_df(
        spark, [generate_prose(700, 0), "", "la " * 900, "short"] * 800
    ).coalesce(1)
    segments_df = texts_df.select(
        "text",
        anchor_segments(texts_df.text.cast("binary"), unit, 51, 34).alias("found"),
    ).distinct()
    assert sorted(bool(row.found) for row in segments_df.collect()) == [
        False,
        False,
        True,
        True,
    ]


def test_word_hash_collision_is_not_a_repeat(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    texts_df = make_texts_df(
        spark, ["a plumless b", "a buckeroo b", "c plumless d", "c plumless d"]
    )
    rows = (
        remove_repeats(texts_df, RepeatSearchConfig(3, unit=Words))
        .sort("doc_id")
        .collect()
    )
    assert [row.n_removed for row in rows] == [0, 0, 12, 12]


@pytest.mark.parametrize("window", [1, 3, 12])
def test_removes_word_level_repeats_regardless_of_whitespace(spark, window):
    rng = random.Random(window)
    words = ["a", "A", "ab", "é日", "a\N{NO-BREAK SPACE}b", "\x00", "\x1f"]
    separators = [*" \t\n\v\f\r", " \r\n"]
    fragments = [rng.choices(words, k=rng.randint(1, 20)) for _ in range(25)] + [
        ["a", "ab"] * 15,
        ["a"] * 20,
    ]
    word_lists = [
        sum(rng.choices(fragments, k=rng.randint(0, 4)), [f"unique{i}"])
        for i in range(30)
    ]
    texts = [
        "".join(rng.choice(separators) + word for word in word_list)[
            rng.randint(0, 12) :
        ]
        for word_list in word_lists
    ]
    rows = (
        remove_repeats(
            make_texts_df(spark, texts), RepeatSearchConfig(window, unit=Words)
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.removed_spans for row in rows] == plain.find_repeated_passages(
        texts, window
    )
    assert all(row.n_bytes == row.n_removed + len(row.text.encode()) for row in rows)


def test_report_finds_frequent_and_distant_passages_without_affecting_removal(
    spark, caplog
):
    passage = generate_prose(55, 0)
    long_text = generate_prose(34_000, 200)
    texts = [
        f"{generate_prose(40, seed % 50)} {seed % 7} {passage} {seed % 5} {generate_prose(40, seed)}"
        for seed in range(1, 120)
    ]
    texts += [
        long_text,
        "\n".join(long_text.split()[32_740:32_840]),
        "so " * 51,
        "no " * 52,
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_clashing_columns(make_texts_df(spark, texts))
    with caplog.at_level(logging.INFO, "tallyrisk.llm.repeats"):
        rows = (
            remove_repeats(
                documents_df, report=RepeatSearchConfig(51, 1500, unit=Words)
            )
            .sort("doc_id")
            .collect()
        )
    assert caplog.text.count("Splitting") == 2
    assert [row.reported_spans for row in rows] == plain.find_repeated_passages(
        texts, 51
    )
    assert all(
        row.n_reported == sum(end - start for start, end in row.reported_spans)
        for row in rows
    )
    assert [
        (row.kept_bytes, row.removed_spans) for row in rows
    ] == plain.remove_repeated_spans(texts, 400)
    assert [row.text for row in rows] == [
        t and row.kept_bytes.decode(errors="ignore") for t, row in zip(texts, rows)
    ]
    assert_clashing_columns_preserved(rows)
