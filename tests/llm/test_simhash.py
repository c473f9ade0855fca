"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

import random
from itertools import combinations

import pytest

from tallyrisk.llm.components import find_component_roots
from tallyrisk.llm.covering import build_covering_masks, find_spanning_edges
from tallyrisk.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    generate_prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import make_df, settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    matched_bits = 0
    for _ in range(3):
        masks = build_covering_masks(radius, matched_bits)
        free_bits = [
            1 << position for position in range(64) if not matched_bits >> position & 1
        ]
        assert all(
            any(not mask & sum(flipped_bits) for mask in masks)
            for flipped_bits in combinations(free_bits, radius)
        )
        assert all(
            mask & matched_bits == matched_bits
            and (mask != matched_bits or not free_bits)
            for mask in masks
        )
        matched_bits = masks[0]


@pytest.mark.parametrize("bucket_limit", [1024, 16])
def test_spanning_edges_yield_same_components_as_all_pairs_search(spark, bucket_limit):
    rng = random.Random(bucket_limit)
    fingerprints = set()
    for cluster_size in (300, 30, 10, 10, 1, 1):
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            for _ in range(cluster_size)
        }
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), 3, bucket_limit
    )
    expected = plain.connected_components(
        fingerprints, lambda left, right: plain.hamming_distance(left, right) <= 3
    )
    assert dict(find_component_roots(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_finds_components_of_chain_and_star_graphs_across_batches(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 140)), (5, 5)]
    with settings(spark, SMALL_BATCH_CONF):
        roots = dict(
            find_component_roots(make_df(spark, "a long, b long", edges)).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [999, *range(101, 140)], 100
    )


def test_groups_match_reference_on_edge_case_and_edited_texts(spark):
    original = generate_prose(1500, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        original.replace("b", "B"),
        *(original[: -step * 25] for step in range(1, 12)),
    ]
    rows = (
        find_near_duplicate_groups(with_clashing_columns(make_texts_df(spark, texts)))
        .sort("doc_id")
        .collect()
    )
    fingerprints = list(map(plain.fingerprint, texts))
    expected = plain.connected_components(
        list(range(len(texts))),
        lambda a, b: plain.hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < len(set(fingerprints))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (generate_prose(50, seed) for seed in range(4))
    rows = [
        (4, text_a),
        (4, text_a),
        (9, text_a),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(7, None), (6, ""), (8, text_d)]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(make_df(spark, "doc_id long, text string", rows))
    ).collect()
    expected = [(4, text_a), (4, text_b), (None, text_c), (6, ""), (8, text_d)]
    assert sorted((row[:2] for row in deduplicated_rows), key=str) == sorted(
        expected, key=str
    )
    assert_clashing_columns_preserved(deduplicated_rows)
