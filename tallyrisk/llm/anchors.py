"""Fingerprint sliding windows of text so that identical windows get the same key regardless of position.

A window's *anchor* is its minimizer: the smallest hash among the n-grams starting at its first few positions.
Adjacent windows usually share an anchor, so a text's windows group into a small number of *segments*.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.llm.batches import positions_within_groups, split_batches
from tallyrisk.llm.units import JoinedTexts, Symbols

_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", np.int64),
        ("start", np.int32),
        ("size", np.int32),
        ("sightings", np.int32),
    ]
)
_WINDOW_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_segments(
    data: Column, unit: type[Symbols], window_size: int, n_candidates: int
) -> Column:
    """Group windows into segments, returned as an array of ``anchor``, ``start``, ``size`` and ``sightings`` structs.

    Each window belongs to exactly one segment. The anchor is selected from a window's first ``n_candidates``
    positions, and a segment contains at most that many windows. ``start`` and ``size`` give the segment's byte
    range. ``sightings`` is greater than 1 if the anchor occurs more than once in the segment.
    """

    @F.arrow_udf("array<struct<anchor: long, start: int, size: int, sightings: int>>")
    def find_segments(values: pa.Array) -> pa.Array:
        segment_arrays = [np.zeros(0, _SEGMENT_DTYPE)]
        counts = [0]
        for batch in split_batches([pa.record_batch({"data": values})], "data"):
            text_indices, segments = _compute_segments(
                JoinedTexts(batch["data"].to_pylist(), unit, window_size),
                window_size,
                n_candidates,
            )
            segment_arrays.append(segments)
            counts += np.bincount(text_indices, minlength=len(batch)).tolist()
        rows = np.concatenate(segment_arrays)
        offsets = np.cumsum(counts)
        fields = [np.ascontiguousarray(rows[name]) for name in _SEGMENT_DTYPE.names]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            pa.StructArray.from_arrays(fields, _SEGMENT_DTYPE.names),
        )

    return find_segments(data)


def window_hashes(text: Symbols, window_size: int) -> np.ndarray:
    """Hash every full window of ``text``, which must contain at least one."""
    return np.concatenate(
        [
            _sliding_reduce(symbols, window_size, _mix_hashes)
            for _, symbols in _pieces(text, window_size)
        ]
    )


def _pieces(
    text: Symbols, window_size: int, lookahead: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and symbol hashes of each batch of windows, with up to ``lookahead`` extra symbols."""
    for offset in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
        yield offset, text.hashes(
            slice(offset, offset + _WINDOW_BATCH_SIZE + window_size - 1 + lookahead)
        )


def _compute_segments(
    texts: JoinedTexts, window_size: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's text index and the segments. Identical texts are split the same way at any position."""
    runs = np.concatenate(
        [np.zeros(0, _SEGMENT_DTYPE), *_runs(texts, window_size, n_candidates)]
    )
    runs = runs[_changes(runs["anchor"], texts.is_window[runs["start"]])]
    runs["size"] = np.diff(runs["start"], append=len(texts.symbols))
    segments_per_run = -(-runs["size"] // n_candidates) * texts.is_window[runs["start"]]

    segments = runs.repeat(segments_per_run)
    run_offsets = n_candidates * positions_within_groups(segments_per_run)
    first_windows = segments["start"] + run_offsets
    sizes = np.minimum(segments["size"] - run_offsets, n_candidates)
    text_indices, starts, ends = texts.locate(first_windows, first_windows + sizes)
    segments["start"], segments["size"] = starts, ends - starts
    return text_indices, segments


def _runs(
    texts: JoinedTexts, window_size: int, n_candidates: int
) -> Iterator[np.ndarray]:
    """Yield each batch's run boundaries: the positions where the anchor changes or a text's windows end."""
    for offset, symbols in _pieces(texts.symbols, window_size, n_candidates):
        hashes = _mix_hashes(
            _sliding_reduce(symbols, window_size - n_candidates + 1, _mix_hashes),
            np.uint64(1),
        )
        anchors = _sliding_reduce(hashes, n_candidates, np.minimum)[:_WINDOW_BATCH_SIZE]
        starts = _changes(anchors, texts.is_window[offset : offset + len(anchors)])
        padded = np.concatenate([hashes, np.zeros(n_candidates, np.uint64)])
        nearby_hashes = sliding_window_view(padded, 2 * n_candidates - 1)[starts]

        runs = np.zeros(len(starts), _SEGMENT_DTYPE)
        runs["anchor"] = anchors[starts].view(np.int64)
        runs["start"] = offset + starts
        runs["sightings"] = np.count_nonzero(
            nearby_hashes == anchors[starts, None], axis=1
        )
        yield runs


def _changes(anchors: np.ndarray, is_window: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (is_window[1:] != is_window[:-1])
    return is_run_start.nonzero()[0]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span. Combined spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
