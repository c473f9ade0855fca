"""Tests that fast-path token counts match the Hugging Face, SentencePiece and tiktoken libraries."""

import base64
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyrisk.llm.corpus import DOCUMENTS
from tallyrisk.llm.other_tokenizers import (
    HuggingFaceBackend,
    SentencePieceBackend,
    TiktokenBackend,
    WholeTokens,
)
from tallyrisk.llm.tokens import count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, make_texts_df

# The pre-tokenizer regex used to build the BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0\u3000\u0301▁'Éİª×р語😀7,&|",
    "  ",
    "'s",
    "the",
    "</w>",
    "<s>",
    "<0x41>",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"],
)
def shortcut_and_library(request):
    path = tokenizer_file(request.param)
    if path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        return WholeTokens.prove(
            HuggingFaceBackend(path)
        ), lambda text: tokenizer.encode(text, add_special_tokens=False)
    if path.suffix == ".model":
        return (
            WholeTokens.prove(SentencePieceBackend(path)),
            SentencePieceProcessor(model_file=str(path)).encode,
        )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = Encoding(
        "whole", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        WholeTokens.prove(TiktokenBackend(path, PRETOKENIZER_PATTERN)),
        encoding.encode_ordinary,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), max_size=4)
)
def test_counts_match_library_on_arbitrary_texts(shortcut_and_library, texts):
    fast_path, encode = shortcut_and_library
    assert fast_path.counter()(pa.array(texts, pa.string())).to_pylist() == [
        len(encode(text)) for text in texts
    ]


def test_spark_counts_match_library_on_corpus_and_edge_cases(
    spark, small_dir, shortcut_and_library
):
    fast_path, encode = shortcut_and_library
    texts = (
        EDGE_CASE_TEXTS + pq.read_table(DOCUMENTS.path(small_dir))["text"].to_pylist()
    )
    counts_df = count_tokens(make_texts_df(spark, texts).coalesce(2), fast_path).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(encode(text or "")) for doc_id, text in enumerate(texts)
    }


def test_whole_tokens_skip_bpe_merging(shortcut_and_library, monkeypatch):
    fast_path = shortcut_and_library[0]
    merge_calls = []
    monkeypatch.setattr(
        type(fast_path.scheme),
        "merged_length",
        lambda _, pretoken: merge_calls.append(pretoken[-5:]) or 3,
    )
    assert fast_path.counter()(pa.array(["the house xqzvw and xqzvw"])).to_pylist() == [
        9
    ]
    assert merge_calls == ["xqzvw"]


def test_rejects_added_tokens_that_strip_whitespace(tmp_path):
    config = json.loads(tokenizer_file("word_bpe_49k.json").read_bytes())
    config["added_tokens"][0]["lstrip"] = True
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="raw text"):
        HuggingFaceBackend(tmp_path / "altered.json")
