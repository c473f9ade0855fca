"""Units for measuring repeat length. Each unit interprets UTF-8 bytes as a sequence of symbols."""

import zlib

import numpy as np
import pyarrow as pa

# The spaces make this a separate symbol in both units, so a run of windows never crosses a text boundary.
_TEXT_TERMINATOR = b" \xff "


class Bytes:
    """A symbol sequence with one symbol per byte."""

    def __init__(self, data: np.ndarray):
        self._data = data

    def __len__(self) -> int:
        return len(self._data)

    def hashes(self, positions: slice) -> np.ndarray:
        """Return the hash of each symbol at ``positions``. Hashes are stable across texts, but may collide."""
        return self._data[positions].astype(np.uint64)

    def codes(self) -> np.ndarray:
        """Return a small integer code for each symbol. Codes are collision-free within this text."""
        return self._data

    def count_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols that start before each byte offset."""
        return offsets

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol spans to byte spans."""
        return starts, ends


class Words:
    """Like ``Bytes``, but symbols are words delimited by ASCII whitespace, whose type and length are ignored."""

    def __init__(self, data: np.ndarray):
        self._data = data
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        self._starts, self._ends = (
            (in_word[1:] != in_word[:-1]).nonzero()[0].reshape(-1, 2).T
        )

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self, positions: slice) -> np.ndarray:
        words = (
            self._data[self._starts[positions][0] : self._ends[positions][-1]]
            .tobytes()
            .split()
        )
        return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))

    def codes(self) -> np.ndarray:
        words = pa.array(
            self._data.tobytes().split(), pa.large_binary()
        ).dictionary_encode()
        # Permute the codes: first-seen order would create long ascending runs, which induced sorting handles serially.
        return np.random.default_rng(0).permutation(len(words.dictionary))[
            words.indices.to_numpy()
        ]

    def count_before(self, offsets: np.ndarray) -> np.ndarray:
        return self._starts.searchsorted(offsets)

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[starts], self._ends[ends - 1]


Symbols = Bytes | Words


class JoinedTexts:
    """Texts concatenated into ``symbols``. ``is_window`` marks the start of each window that fits within one text."""

    def __init__(self, texts: list[bytes], unit: type[Symbols], window: int):
        self.symbols = unit(
            np.frombuffer(_TEXT_TERMINATOR.join([*texts, b""]), np.uint8)
        )
        self._starts = np.cumsum(
            [0, *(len(text) + len(_TEXT_TERMINATOR) for text in texts)]
        )
        self._window = window
        symbol_offsets = self.symbols.count_before(self._starts)
        self._sizes = np.diff(symbol_offsets)
        lengths = (
            self.symbols.count_before(self._starts[1:] - len(_TEXT_TERMINATOR))
            - symbol_offsets[:-1]
        )
        num_windows = np.maximum(lengths - window + 1, 0)
        self.is_window = np.tile([True, False], len(texts)).repeat(
            np.ravel([num_windows, self._sizes - num_windows], "F")
        )

    def for_each_symbol(self, values: list) -> np.ndarray:
        """Repeat each text's value for all its symbols."""
        return np.repeat(values, self._sizes)

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each run of windows to its text index and its byte span within that text."""
        starts, ends = self.symbols.in_bytes(starts, ends + self._window - 1)
        text_indices = self._starts.searchsorted(starts, side="right") - 1
        return (
            text_indices,
            starts - self._starts[text_indices],
            ends - self._starts[text_indices],
        )
