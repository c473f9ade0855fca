"""Tests that token counts match the tokenizer library."""

import json
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrisk.llm.corpus import DOCUMENTS
from tallyrisk.llm.merges import bytes_to_vocab_string
from tallyrisk.llm.tokens import Encoder, Vocabulary, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_texts_df,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\t\x85\xa0\u3000\x1c'Éª×р7,&|", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15).map(
            "".join
        ),
        max_size=4,
    )
)
def test_token_ids_match_library_for_random_texts(encoder, library_ids, texts):
    assert encode_to_ids(encoder, texts) == list(map(library_ids, texts))


def test_token_ids_match_library_around_line_breaks(encoder, library_ids):
    texts = list(
        map(
            "".join,
            product(
                ["\n", "\r", " ", "a", "é", "×", "'", "s", "\xa0", "<|endoftext|>"],
                repeat=4,
            ),
        )
    )
    assert encode_to_ids(encoder, texts) == list(map(library_ids, texts))


def test_count_tokens_handles_edge_case_texts(spark, vocabulary, library_ids):
    rows = (
        count_tokens(
            with_clashing_columns(make_texts_df(spark, EDGE_CASE_TEXTS)), vocabulary
        )
        .sort("doc_id")
        .collect()
    )
    expected = [
        (len((text or "").encode()), len(library_ids(text))) for text in EDGE_CASE_TEXTS
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected
    assert_clashing_columns_preserved(rows)


def test_fast_path_excludes_vocab_entries_unreachable_by_merges(vocabulary):
    definition = json.loads(vocabulary.definition) | {"added_tokens": []}
    entries = [*bytes_to_vocab_string(bytes(range(256))), "bc", "ab", "abc"]
    definition["model"] |= {
        "vocab": dict(zip(entries, range(259))),
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    small_vocabulary = Vocabulary.prove(json.dumps(definition))
    assert set(entries) - set(small_vocabulary.whole_tokens) == {"abc"}
    assert encode_to_ids(Encoder(small_vocabulary), ["abc", "ab"]) == [
        [ord("a"), 256],
        [257],
    ]


def test_merges_only_pre_tokens_that_miss_fast_path(vocabulary):
    encoder, merged = Encoder(vocabulary), []
    merge_single = encoder._merge
    merge_batch = encoder._merges.apply
    encoder._merge = lambda pre_token: merged.append(
        pre_token.encode()
    ) or merge_single(pre_token)
    encoder._merges.apply = lambda pre_tokens: merged.extend(
        pre_tokens.to_pylist()
    ) or merge_batch(pre_tokens)
    encode_to_ids(encoder, ["Xqzvw and the house, and the garden.\n987654321"])
    assert merged == [b"Xqzvw", b"987654321"]


def test_token_ids_match_library_for_corpus_and_repeated_letters(
    encoder, library_ids, small_dir
):
    texts = pq.read_table(DOCUMENTS.path(small_dir))["text"].to_pylist()
    texts += [
        fragment * repeats
        for fragment in ("a", "ab", "é", " a")
        for repeats in range(40)
    ]
    assert encode_to_ids(encoder, texts) == list(map(library_ids, texts))


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="must have"):
        Vocabulary.load("word_bpe_49k.json")
