"""Single-token fast path for tokenizers other than plain byte-level BPE, to count corpus tokens for any model.

A *backend* splits text into pre-tokens, whose boundaries no token crosses, and encodes each with its library.
``WholeTokens.prove(backend)`` builds the vocabulary object that ``tokens.count_tokens`` expects.
"""

import base64
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from tokenizers import Tokenizer

# Pre-tokens are never empty, so the empty string is a safe sentinel for any special token.
_SPECIAL = ""
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MARKED_WORD = re.compile(f"{_SPACE_MARK}+[^{_SPACE_MARK}]*")


class TokenizerBackend(Protocol):
    """Interface to a tokenizer library. Instances are pickled and sent to the executors."""

    def entries(self) -> Iterable[str]:
        """Return the vocabulary entries in pre-token form."""

    def pre_tokens(self, text: str) -> Iterable[str]:
        """Split text into pre-tokens that are encoded independently."""

    def merged_length(self, pre_token: str) -> int:
        """Return the pre-token's token count after applying merges."""


@dataclass(frozen=True)
class WholeTokens:
    """A tokenizer backend and the strings verified to encode as a single token in isolation."""

    scheme: TokenizerBackend
    proven: frozenset[str]

    @classmethod
    def prove(cls, backend: TokenizerBackend) -> "WholeTokens":
        """Encode every vocabulary entry and record those that produce a single token."""
        single_tokens = (
            entry for entry in backend.entries() if backend.merged_length(entry) == 1
        )
        return cls(backend, frozenset([_SPECIAL, *single_tokens]))

    def counter(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that counts tokens per text, encoding each distinct pre-token at most once per batch."""

        def count_batch(texts: pa.Array) -> pa.Array:
            merged_length = cache(self.scheme.merged_length)
            decoded = (
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            )
            pre_tokenized = map(self.scheme.pre_tokens, decoded)
            counts = [
                sum(1 if part in self.proven else merged_length(part) for part in parts)
                for parts in pre_tokenized
            ]
            return pa.array(counts, pa.int64())

        return count_batch


class HuggingFaceBackend:
    """Backend for a ``tokenizers`` file with any model, normalizer and pre-tokenizer.

    Raises ``ValueError`` if added tokens match after normalization, strip adjacent whitespace or require word
    boundaries, if dropout is enabled, or if the pre-tokenizer treats a text's first word differently.
    """

    def __init__(self, path: str | Path):
        self._tokenizer = tokenizer = Tokenizer.from_file(str(path))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            t.lstrip
            or t.rstrip
            or t.single_word
            or (t.normalized and tokenizer.normalizer)
            for t in added_tokens
        ):
            raise ValueError("The added tokens must match the raw text exactly.")
        if (
            getattr(tokenizer.model, "dropout", None)
            or '"prepend_scheme":"first"' in tokenizer.to_str()
        ):
            raise ValueError("A word must be encoded the same way wherever it stands.")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def entries(self) -> Iterable[str]:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        return {
            entry.removesuffix(suffix)
            for entry in self._tokenizer.get_vocab(with_added_tokens=False)
        }

    def pre_tokens(self, text: str) -> Iterable[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for index, segment in enumerate(self._specials.split(text)):
            if index:
                yield _SPECIAL
            if segment and normalizer is not None:
                segment = normalizer.normalize_str(segment)
            parts = (
                [segment]
                if pre_tokenizer is None
                else (part for part, _ in pre_tokenizer.pre_tokenize_str(segment))
            )
            yield from filter(None, parts)

    def merged_length(self, pre_token: str) -> int:
        return len(self._tokenizer.model.tokenize(pre_token))


class SentencePieceBackend:
    """SentencePiece backend. The model must add a dummy prefix, preserve spaces and have no multi-word pieces."""

    def __init__(self, path: str | Path):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_file=str(path))
        preserves_spaces = self._processor.normalize("a  b ") == " a  b ".replace(
            " ", _SPACE_MARK
        )
        if not preserves_spaces or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._pieces()
        ):
            raise ValueError(
                "The model must mark a text's start, keep spaces and have no piece that spans two words."
            )

    def entries(self) -> Iterable[str]:
        return [piece for piece in self._pieces() if piece.startswith(_SPACE_MARK)]

    def pre_tokens(self, text: str) -> Iterable[str]:
        return _MARKED_WORD.findall(self._processor.normalize(text))

    def merged_length(self, pre_token: str) -> int:
        # SentencePiece re-adds the leading space marker, unless the remaining string is empty.
        return len(self._processor.encode(pre_token[1:])) or 1

    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(len(self._processor))))


class TiktokenBackend:
    """Backend for a tiktoken ranks file and its pre-tokenization regex ``pattern``. Has no special tokens."""

    def __init__(self, path: str | Path, pattern: str):
        import regex
        from tiktoken import Encoding

        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = regex.compile(pattern)
        self._unsplit = Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def entries(self) -> Iterable[str]:
        return {
            token.decode(errors="ignore") for token in self._unsplit.token_byte_values()
        }

    def pre_tokens(self, text: str) -> Iterable[str]:
        return (match[0] for match in self._pattern.finditer(text) if match[0])

    def merged_length(self, pre_token: str) -> int:
        return len(self._unsplit.encode_ordinary(pre_token))
