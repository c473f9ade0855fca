"""Build a shard's suffix and longest common prefix (LCP) arrays by induced sorting with disk-backed queues.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is
*S-type* (rising) if it is smaller than the next one in the text, and *L-type* otherwise. An *LMS* suffix (valley)
is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, a forward pass over a priority queue
sorts the L-type suffixes, and a backward pass sorts the S-type ones. The LMS suffixes are sorted by recursing on
the ranks of the LMS substrings. LCP values are propagated with the suffixes through both passes and the recursion.
"""

import numpy as np

from tallyrisk.llm.batches import positions_within_groups
from tallyrisk.llm.suffix_queue import (
    SuffixBatch,
    StreamingRangeMinima,
    SuffixQueue,
    Workspace,
)


def sort_suffixes(
    data: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a sequence of small integer codes, and each suffix's LCP with its predecessor."""
    symbols = workspace.zeros(
        len(data) + 1, np.int32 if len(data) < 2**30 else np.int64
    )
    for block in workspace.blocks(len(data)):
        symbols[block] = data[block].astype(symbols.dtype) + 1
    suffixes, lcp = _induced_sort(symbols, int(symbols.max()) + 1, workspace)
    return suffixes[1:], lcp[1:]


def _induced_sort(
    symbols: np.ndarray, alphabet_size: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a text that ends in a unique 0 sentinel. Overwrites ``symbols``."""
    if len(symbols) == 1:
        return symbols, symbols
    level = _RecursionLevel(symbols, alphabet_size, workspace)
    return level.induce(*level.sorted_valleys())


class _RecursionLevel:
    """The text at one recursion level. Each code is twice the symbol, plus 1 if the suffix is S-type.

    A suffix's priority is its code, then the length of its leading run of identical symbols. This lets the suffix
    after a run push the whole run at once, so repetitive text needs no extra steps.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, workspace: Workspace):
        self._codes, self._space = symbols, workspace
        self._runs = self._mark_rising_and_measure_runs()
        self._priorities, n_priorities = self._number_priorities(2 * alphabet_size)
        self._sizes, self._upward_sizes = self._zeros(n_priorities), self._zeros(
            n_priorities
        )
        # Length of the run that ends before each suffix, negated if S-type. Position 0 wraps around to the end.
        self._runs_before = self._zeros(len(symbols))
        lms_positions = self._zeros(len(symbols) // 2)
        n_lms = 0
        one = symbols.dtype.type(1)
        for block in workspace.blocks(len(symbols)):
            positions = np.arange(block.start, block.stop)
            codes = self._codes[block]
            run_starts = positions[codes != self._codes[positions - 1]]
            lengths = self._runs[run_starts]
            is_s_type = self._codes[run_starts] & 1 == 1
            self._runs_before[(run_starts + lengths) % len(symbols)] = np.where(
                is_s_type, -lengths, lengths
            )
            block_lms = self._valleys_among(run_starts[is_s_type])
            lms_positions[n_lms : n_lms + len(block_lms)] = block_lms
            n_lms += len(block_lms)
            np.add.at(self._sizes, self._priorities[block], one)
            np.add.at(
                self._upward_sizes,
                self._priorities[np.append(block_lms, positions[codes & 1 == 0])],
                one,
            )
        self._valleys = lms_positions[:n_lms]

    def sorted_valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted LMS suffixes and their LCP values."""
        ranks, alphabet_size = self._valley_names()
        if alphabet_size < len(ranks):
            order, reduced_lcp = _induced_sort(ranks, alphabet_size, self._space)
        else:
            order, reduced_lcp = self._zeros(len(ranks)), self._zeros(len(ranks))
            for block in self._space.blocks(len(ranks)):
                order[ranks[block]] = np.arange(block.start, block.stop)

        suffixes = self._zeros(len(ranks))
        lcp = self._zeros(len(ranks))
        suffixes[0] = self._valleys[-1]
        for block in self._space.blocks(len(ranks), 1):
            suffixes[block] = self._valleys[order[block]]
            current, previous = (
                self._valleys[order[side] + reduced_lcp[block]]
                for side in (block, _before(block))
            )
            lcp[block] = (
                current - suffixes[block] + self._common_prefixes(current, previous)
            )
        return suffixes, lcp

    def induce(
        self, lms_suffixes: np.ndarray, lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run both passes. Given unsorted LMS suffixes and no LCP, sort each suffix up to its next LMS position."""
        forward_queue = self._sweep(lms_suffixes, lcp, downward=False)
        with_lcp = lcp is not None
        backward_queue = self._sweep(
            *self._reversed(forward_queue, with_lcp), downward=True
        )
        return self._reversed(backward_queue, with_lcp)

    def _sweep(
        self, seeds: np.ndarray, seed_lcp: np.ndarray | None, downward: bool
    ) -> SuffixQueue:
        """Pop suffixes in order, pushing the run that precedes each one if it has the type this pass sorts."""

        def make_batch(suffixes: np.ndarray) -> SuffixBatch:
            priorities = self._priorities.take(suffixes)
            return SuffixBatch(
                len(self._sizes) - 1 - priorities if downward else priorities
            )

        with_lcp = seed_lcp is not None
        queue = SuffixQueue(
            self._sizes[::-1] if downward else self._upward_sizes, self._space
        )
        for block in self._space.blocks(len(seeds)):
            indices = (
                block.start
                + (self._codes.take(seeds[block]) & 1 != downward).nonzero()[0]
            )
            batch = make_batch(seeds[indices])
            indices = indices[batch.order]
            queue.push(batch, seeds[indices], seed_lcp[indices] if with_lcp else None)

        minima = StreamingRangeMinima(self._codes.dtype)
        last_inducers = self._zeros(len(self._sizes))
        for popped in queue.drain():
            suffixes = queue.suffixes[popped]
            run_lengths = self._runs_before.take(suffixes)
            inducing = (run_lengths < 0 if downward else run_lengths > 0).nonzero()[0]
            run_lengths = np.abs(run_lengths[inducing], dtype=np.int64)
            inducing = inducing.repeat(run_lengths)
            offsets = positions_within_groups(run_lengths) + 1
            induced = suffixes[inducing] - offsets
            induced[induced < 0] = len(self._codes) - 1
            batch, lcp = make_batch(induced), None
            if with_lcp:
                self._compare_across_priorities(queue, popped)
                minima.extend(popped, queue.prefixes[popped])
                # For adjacent suffixes of equal priority, the LCP is their run length plus the LCP of their inducers.
                inducers = popped.start + inducing[batch.order]
                previous = np.concatenate([inducers[:1], inducers[:-1]])
                previous[batch.starts] = last_inducers[batch.priorities]
                last_inducers[batch.priorities] = inducers[
                    batch.starts + batch.sizes - 1
                ]
                lcp = offsets[batch.order] + minima.between(
                    np.minimum(previous + 1, inducers), inducers
                )
            queue.push(batch, induced[batch.order], lcp)
        return queue

    def _compare_across_priorities(self, queue: SuffixQueue, popped: slice) -> None:
        """Set the LCP of the first suffix of each priority, which is at most the shorter run length."""
        start = max(popped.start - 1, 0)
        suffixes = queue.suffixes[start : popped.stop].astype(np.int64)
        priorities = self._priorities[suffixes]
        boundaries = (priorities[:-1] != priorities[1:]).nonzero()[0]
        left = suffixes[boundaries]
        right = suffixes[boundaries + 1]
        same_symbol = (self._codes[left] ^ self._codes[right]) < 2
        queue.prefixes[start + 1 + boundaries] = (
            np.minimum(self._runs[left], self._runs[right]) * same_symbol
        )

    def _reversed(
        self, queue: SuffixQueue, with_lcp: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return a drained queue's contents in reverse, shifting each LCP value to the other suffix of its pair."""
        if not with_lcp:
            return queue.suffixes[::-1], None
        for block in self._space.blocks(len(queue.prefixes), 1):
            queue.prefixes[_before(block)] = queue.prefixes[block]
        queue.prefixes[-1] = 0
        return queue.suffixes[::-1], queue.prefixes[::-1]

    def _valley_names(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring in text order, and the number of distinct ranks."""
        lms_positions = self._valleys
        lms_indices = self._zeros(len(self._codes) // 2 + 1)
        for block in self._space.blocks(len(lms_positions)):
            lms_indices[lms_positions[block] // 2] = np.arange(block.start, block.stop)

        partially_sorted, _ = self.induce(lms_positions, None)
        ranks = self._zeros(len(lms_positions))
        last = len(lms_positions) - 1
        previous = last
        for block in self._space.blocks(len(partially_sorted), 1):
            order = np.append(
                previous, lms_indices[self._valleys_among(partially_sorted[block]) // 2]
            )
            starts = lms_positions[order]
            lengths = lms_positions[np.minimum(order + 1, last)] - starts + 1
            lcp = self._common_prefixes(starts[:-1], starts[1:], lengths[1:])
            ranks[order[1:]] = ranks[previous] + np.cumsum(
                (lengths[:-1] != lengths[1:]) | (lcp < lengths[1:])
            )
            previous = order[-1]
        return ranks, int(ranks[previous]) + 1

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute LCPs of distinct suffix pairs by direct comparison, stopping early once ``limits`` is reached."""
        codes = self._codes
        lengths = ((codes[left] ^ codes[right]) < 2).astype(np.int64)
        active, width = lengths.nonzero()[0], 1
        while len(active):
            width = min(2 * width, max(self._space.block // len(active), 1))
            offsets = lengths[active, None] + np.arange(width)
            left_codes, right_codes = (
                codes.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
            n_matched = np.logical_and.accumulate(
                (left_codes ^ right_codes) < 2, axis=1
            ).sum(axis=1)
            lengths[active] += n_matched
            active = active[n_matched == width]
            if limits is not None:
                active = active[lengths[active] < limits[active]]
        return lengths

    def _mark_rising_and_measure_runs(self) -> np.ndarray:
        """Encode symbols in place, right to left, and return run lengths. A run before a larger symbol is S-type."""
        codes = self._codes
        run_lengths = self._zeros(len(self._codes))
        codes[-1] = run_lengths[-1] = 1
        for block in reversed(self._space.blocks(len(codes) - 1)):
            next_code = codes[block.stop]
            size = block.stop - block.start
            deltas = np.append(
                np.diff(codes[block], append=next_code >> 1), 1 if next_code & 1 else -1
            )
            run_ends = deltas.nonzero()[0]
            lengths = np.diff(run_ends, prepend=-1)
            codes[block] = (
                2 * codes[block] + (deltas[run_ends] > 0).repeat(lengths)[:size]
            )
            run_ends[-1] += run_lengths[block.stop] - 1
            run_lengths[block] = run_ends.repeat(lengths)[:size] + 1 - np.arange(size)
        return run_lengths

    def _number_priorities(self, n_codes: int) -> tuple[np.ndarray, int]:
        """Assign suffix priorities. Within a code, longer runs sort later if L-type and earlier if S-type."""
        offsets = self._zeros(n_codes + 1)
        priorities = self._zeros(len(self._codes))
        max_run_lengths = self._zeros(n_codes)
        for block in self._space.blocks(len(priorities)):
            np.maximum.at(max_run_lengths, self._codes[block], self._runs[block])
        np.cumsum(max_run_lengths, out=offsets[1:], dtype=offsets.dtype)
        for block in self._space.blocks(len(priorities)):
            codes = self._codes[block]
            run_lengths = self._runs[block]
            is_s_type = codes & 1
            priorities[block] = offsets.take(codes + is_s_type) + np.where(
                is_s_type, -run_lengths, run_lengths - 1
            )
        return priorities, int(offsets[-1])

    def _valleys_among(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes[
            self._codes.take(suffixes) & 1 > self._codes.take(suffixes - 1) & 1
        ]

    def _zeros(self, size: int) -> np.ndarray:
        return self._space.zeros(size, self._codes.dtype)


def _before(block: slice) -> slice:
    return slice(block.start - 1, block.stop - 1)
