"""Data structures for induced sorting: arrays and a priority queue that spill to disk when large."""

import mmap
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """A task's scratch storage for arrays of more than ``block`` entries, which are processed one block at a time.

    Each array is memory-mapped from an anonymous temporary file in ``folder``, which is deleted when the array is
    freed or the process exits. If ``folder`` is None, arrays stay in memory.
    """

    folder: str | None = None
    block: int = 2**14

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array."""
        if self.folder is None or size <= self.block:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            file.truncate(size * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def blocks(self, end: int, start: int = 0) -> list[slice]:
        """Split ``[start, end)`` into consecutive slices of at most ``block`` entries."""
        return [
            slice(offset, min(offset + self.block, end))
            for offset in range(start, end, self.block)
        ]


class SuffixBatch:
    """A batch of ``SuffixQueue`` entries, grouped by priority with a stable sort."""

    def __init__(self, priorities: np.ndarray):
        packed = np.sort(priorities.astype(np.int64) << 24 | np.arange(len(priorities)))
        self.order = packed & (2**24 - 1)
        sorted_priorities = packed >> 24
        is_boundary = np.ones(len(sorted_priorities) + 1, bool)
        np.not_equal(
            sorted_priorities[1:], sorted_priorities[:-1], out=is_boundary[1:-1]
        )
        boundaries = is_boundary.nonzero()[0]
        self.starts = boundaries[:-1]
        self.sizes = boundaries[1:] - boundaries[:-1]
        self.priorities = sorted_priorities[self.starts]


class SuffixQueue:
    """A monotone priority queue of (suffix, LCP) entries, FIFO within each priority.

    The number of entries per priority is known in advance, so each priority has a preallocated bucket in the file
    and each entry is written once. The LCP is the longest common prefix with the previous entry in the bucket.
    """

    def __init__(self, bucket_sizes: np.ndarray, workspace: Workspace):
        self._space = workspace
        self._tails = workspace.zeros(len(bucket_sizes) + 1, bucket_sizes.dtype)
        np.cumsum(bucket_sizes, out=self._tails[1:], dtype=bucket_sizes.dtype)
        self.suffixes = workspace.zeros(int(self._tails[-1]), bucket_sizes.dtype)
        self.suffixes.fill(-1)
        self.prefixes = workspace.zeros(len(self.suffixes), bucket_sizes.dtype)

    def push(
        self, batch: SuffixBatch, suffixes: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Enqueue entries. ``suffixes`` and ``lcp`` must already be arranged in ``batch.order``."""
        slots = (self._tails[batch.priorities] - batch.starts).repeat(
            batch.sizes
        ) + np.arange(len(suffixes))
        self._tails[batch.priorities] += batch.sizes
        self.suffixes[slots] = suffixes
        if lcp is not None:
            self.prefixes[slots] = lcp

    def drain(self) -> Iterator[slice]:
        """Pop all entries in order, yielding slices that no later push can precede. Push between iterations."""
        head, lookahead = 0, 1
        while head < len(self.suffixes):
            is_pending = self.suffixes[head : head + lookahead] < 0
            first_pending = int(is_pending.argmax())
            num_ready = first_pending if is_pending[first_pending] else len(is_pending)
            if not num_ready:
                raise RuntimeError("The smallest suffix of the queue was never pushed.")
            yield slice(head, head + num_ready)
            head = head + num_ready
            lookahead = min(4 * num_ready + 1024, self._space.block)


class StreamingRangeMinima:
    """Range minimum queries over a stream. From earlier blocks, only values smaller than all later ones are kept."""

    def __init__(self, dtype: type):
        self._places = np.zeros(0, np.int64)
        self._values = np.zeros(0, dtype)

    def extend(self, block: slice, values: np.ndarray) -> None:
        """Append the next block of values."""
        suffix_minima = np.minimum.accumulate(self._values[::-1])[::-1]
        keep_mask = np.ones(len(self._values), bool)
        np.less(self._values[:-1], suffix_minima[1:], out=keep_mask[:-1])
        self._places = np.concatenate(
            [self._places[keep_mask], np.arange(block.start, block.stop)]
        )
        self._values = np.concatenate([self._values[keep_mask], values])

    def between(
        self, first_positions: np.ndarray, last_positions: np.ndarray
    ) -> np.ndarray:
        """Return the minimum of each inclusive range. All ``last_positions`` must be in the latest block."""
        size = len(self._values)
        table = np.empty((size.bit_length(), size), self._values.dtype)
        table[0] = self._values
        for level in range(1, len(table)):
            half = 1 << (level - 1)
            np.minimum(
                table[level - 1, :-half],
                table[level - 1, half:],
                out=table[level, :-half],
            )
        starts = self._places.searchsorted(first_positions)
        ends = last_positions + (size - self._places[-1])
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
