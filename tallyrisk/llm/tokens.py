"""Token counting, with a fast path for pre-tokens that encode to a single token.

A string in the vocabulary does not always encode to one token, because the merge order may never produce it.
Each vocabulary string is therefore encoded once before the job, and those that encode to themselves are stored
in a lookup table. Tasks look pre-tokens up in that table and run the merges only on misses. This module encodes
standard byte-level BPE in batches; ``other_tokenizers.py`` has the same fast path for other tokenizer types.
"""

import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrisk.llm.batches import unflatten_bytes, flatten_bytes, split_batches
from tallyrisk.llm.expressions import text_or_empty
from tallyrisk.llm.merges import ID_BYTES, MergeTable, bytes_to_vocab_string, unspelt
from tallyrisk.llm.other_tokenizers import WholeTokens

# Vectorized merging takes one pass per byte, so longer words fall back to the library and are encoded individually.
_MAX_PLAIN_WORD_LENGTH = 32
# These are letters in every version of Unicode, so a run of them is one pre-token.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x220))))
_PLAIN_WORD_PATTERN = rf"\A ?[{_LATIN_LETTERS}]{{1,{_MAX_PLAIN_WORD_LENGTH}}}\z"
# Lookup table indexed by [previous byte, current byte]: true if the pair ends with one of those letters.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_LETTER[
    *zip(*(letter.encode() for letter in _LATIN_LETTERS if not letter.isascii()))
] = True
# Every character classified as whitespace in any version of Unicode.
_WHITESPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
_WHITESPACE += ["\N{MONGOLIAN VOWEL SEPARATOR}", "\N{ZERO WIDTH SPACE}"]
_MAY_END_WHITESPACE = np.isin(
    np.arange(256), [character.encode()[-1] for character in _WHITESPACE]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the ids of the strings verified to encode to a single token."""

    definition: str
    whole_tokens: dict[str, int]

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file from a local ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name),
            encoding="utf-8",
        ) as file:
            return cls.prove(file.read())

    @classmethod
    def prove(cls, definition: str) -> "Vocabulary":
        """Build the single-token lookup. Raise ``ValueError`` unless the tokenizer is standard byte-level BPE."""
        _require_byte_level_bpe(json.loads(definition))
        tokenizer = Tokenizer.from_str(definition)
        tokenize = tokenizer.model.tokenize
        entries = tokenizer.get_vocab(with_added_tokens=False).items()
        return cls(
            definition,
            {
                entry: id_
                for entry, id_ in entries
                if [token.id for token in tokenize(entry)] == [id_]
            },
        )

    def counter(self) -> Callable[[pa.Array], pa.Array]:
        """Return a per-task function that counts the tokens in each text."""
        encoder = Encoder(self)
        return lambda texts: pc.divide(
            pc.binary_length(encoder.encode(texts)), ID_BYTES
        )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary | WholeTokens, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, without a shuffle.

    The count matches the tokenizer's output for the full text, with no special tokens added. A special token's
    string within a text counts as that token for JSON definitions, and as ordinary text for other tokenizer types.
    Both counts are 0 for null or empty text, and duplicate rows are preserved. Input columns with the same names
    are overwritten.
    """

    @F.arrow_udf("long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = vocabulary.counter()
        for batch in split_batches(
            (pa.record_batch({"text": texts}) for texts in batches), "text"
        ):
            yield count(batch["text"])

    text = text_or_empty(text_col)
    return documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_counts(text)}
    )


class Encoder:
    """Per-task byte-level BPE encoder. Each distinct word in a batch is encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._whole_tokens = vocabulary.whole_tokens
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._special_ids = {
            token.content: id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        punctuation = set(string.punctuation) - set("".join(self._special_ids))
        self._is_mark = np.isin(np.arange(256), list(map(ord, punctuation)))
        first_bytes = {
            letter.encode()[0]
            for letter in _LATIN_LETTERS
            if "\n" not in "".join(self._special_ids)
        }
        first_bytes -= {
            excluded.encode()[0] for excluded in (*_WHITESPACE, *self._special_ids)
        }
        self._opens_word = np.isin(np.arange(256), list(first_bytes))

        model = json.loads(tokenizer.to_str())["model"]
        self._merges = MergeTable(model["vocab"], model["merges"])
        entries = [
            entry for entry in self._whole_tokens if entry not in self._special_ids
        ]
        self._whole_bytes = pa.array(map(unspelt, entries), pa.large_binary())
        self._whole_ids = pa.array(
            [_pack_ids([self._whole_tokens[entry]]) for entry in entries],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value as little-endian uint32."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_borders(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words (one pre-token, the common case) by bulk lookup or merging, and the rest individually."""
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        for special_token in self._special_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        ids = self._whole_ids.take(pc.index_in(words, self._whole_bytes))
        needs_merges = pc.and_(is_plain, ids.is_null())
        needs_fallback = pc.invert(is_plain)
        ids = pc.replace_with_mask(
            ids, needs_merges, self._merges.apply(words.filter(needs_merges))
        )
        fallback_ids = pa.array(
            map(self._encode_word, words.filter(needs_fallback).to_pylist()),
            pa.large_binary(),
        )
        return pc.replace_with_mask(ids, needs_fallback, fallback_ids)

    def _encode_word(self, word: bytes) -> bytes:
        ids = []
        for part in self._around_specials.split(word.decode(errors="replace")):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for pre_token, _ in self._pre_tokenize(part):
                if pre_token in self._whole_tokens:
                    ids.append(self._whole_tokens[pre_token])
                else:
                    ids += [token.id for token in self._merge(pre_token)]
        return _pack_ids(ids)

    def _word_borders(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed to be pre-token boundaries.

        Boundaries fall before a space that follows non-whitespace, before punctuation that follows a letter, and
        on both sides of a newline that precedes a word, since that newline is always its own pre-token.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == ord(" "))
        punctuation = np.flatnonzero(self._is_mark[data])
        is_boundary[spaces] = ~_MAY_END_WHITESPACE[data[spaces - 1]]
        is_boundary[punctuation] = _ENDS_LETTER[
            data.take(punctuation - 2, mode="wrap"), data[punctuation - 1]
        ]
        is_boundary[text_offsets] = True
        newlines = np.flatnonzero(data[:-1] == ord("\n"))
        newlines = newlines[
            self._opens_word[data[newlines + 1]] & ~is_boundary[newlines + 1]
        ]
        is_boundary[newlines] = is_boundary[newlines + 1] = True
        return np.flatnonzero(is_boundary)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _require_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    requirements = {
        "a BPE model without dropout": model.get("type", "BPE") == "BPE"
        and not model.get("dropout"),
        "no marks on word parts": not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        ),
        "a token for every byte": all(
            bytes_to_vocab_string(bytes([byte])) in model["vocab"]
            for byte in range(256)
        ),
        "no normalizer": definition["normalizer"] is None,
        "the byte-level pre-tokenizer": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no added prefix space": not pre_tokenizer.get("add_prefix_space"),
        "added tokens that neither hold nor absorb spaces": not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {' and '.join(unmet)}.")
