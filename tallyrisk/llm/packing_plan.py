"""Plan which chunk lengths share a sequence, using only the length histogram.

Runtime depends on the capacity, not on the number of chunks: each combination of lengths is used as many
times as the remaining counts allow, which exhausts or nearly exhausts one of its lengths.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering each chunk exactly once. ``histogram`` maps lengths (1 to ``capacity``) to counts.

    In descending length order, each chunk is matched with up to three others that exactly fill the remaining
    capacity. Unmatched chunks fall back to best fit. On small inputs, triples and pairs can consume short chunks
    that best fit would use better, so plans are also built without them and the one with fewest sequences is chosen.
    """
    if invalid_lengths := [
        length for length in histogram if length is None or not 0 < length <= capacity
    ]:
        raise ValueError(
            f"Pieces must have 1 to {capacity} tokens, not {invalid_lengths[0]}."
        )
    plans = (
        _complement_then_fit(histogram, capacity, max_complement_size)
        for max_complement_size in (3, 2, 1)
    )
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the fullest sequence with room. Identical sequences are updated in bulk."""
    bins = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern = bins.pop(
                bisect.bisect_left(bins, length, key=lambda entry: entry[0])
            )
            per_sequence = min(free_space // length, remaining)
            copies = min(pattern.copies, remaining // per_sequence)
            bisect.insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(pattern.lengths + (length,) * per_sequence, copies),
                ),
            )
            if copies < pattern.copies:
                bisect.insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.lengths, pattern.copies - copies),
                    ),
                )
            remaining -= per_sequence * copies
    return [pattern for _, pattern in bins if pattern.lengths]


def _complement_then_fit(
    histogram: Mapping[int, int], capacity: int, max_complement_size: int
) -> list[PackingPattern]:
    inventory = _ChunkInventory(histogram, capacity)
    exact_fits = []
    for length in sorted(histogram, reverse=True):
        for complement in inventory.combinations(capacity - length):
            if not inventory.counts[length] or len(complement) > max_complement_size:
                break
            if copies := inventory.take((length, *complement)):
                exact_fits.append(PackingPattern((length, *complement), copies))
    return exact_fits + best_fit_decreasing(
        {length: int(inventory.counts[length]) for length in histogram}, capacity
    )


class _ChunkInventory:
    """Counts of unassigned chunks, with hash indexes from a target sum to matching pairs and triples of lengths.

    Each sum is indexed lazily on first lookup. Counts only decrease, so exhausted entries are removed permanently.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._shorter_of_pairs: dict[int, np.ndarray] = {}
        self._shortest_of_triples: dict[int, list[int]] = {}

    def combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield lengths summing to ``total``, fewest chunks first, then most balanced, to conserve short chunks."""
        yield (total,) if total else ()
        yield from self._pairs(total)
        yield from self._triples(total)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of a combination as are available and return the number removed."""
        required_counts = Counter(lengths)
        copies = int(
            min(
                self.counts[length] // count
                for length, count in required_counts.items()
            )
        )
        for length, count in required_counts.items():
            self.counts[length] -= copies * count
        return copies

    def _pairs(self, total: int, at_least: int = 1) -> list[tuple[int, int]]:
        shorter = self._shorter_of_pairs.get(total)
        if shorter is None:
            shorter = np.arange(total // 2, 0, -1)
        shorter = shorter[
            (self.counts[shorter] > 0) & (self.counts[total - shorter] > 0)
        ]
        self._shorter_of_pairs[total] = shorter
        return [
            (total - length, length) for length in shorter[shorter >= at_least].tolist()
        ]

    def _triples(self, total: int) -> Iterator[tuple[int, int, int]]:
        if total not in self._shortest_of_triples:
            self._shortest_of_triples[total] = np.flatnonzero(
                self.counts[: total // 3 + 1]
            ).tolist()
        candidates = self._shortest_of_triples[total]
        while candidates:
            shortest = candidates[-1]
            for pair in self._pairs(total - shortest, at_least=shortest):
                if not self.counts[shortest]:
                    break
                yield (*pair, shortest)
            candidates.pop()
