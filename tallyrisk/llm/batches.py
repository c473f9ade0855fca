"""Moving between Arrow batches and NumPy inside tasks, without copies and in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a few megabytes of ``column``, which holds no nulls. No row is split."""
    for batch in batches:
        slices = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _SLICE_BYTES
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and the borders of its values among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def unflatten_bytes(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``: a binary array with the bytes between each two borders."""
    buffers = [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for the members of each group in turn, given the sizes of the groups."""
    starts = (sizes.cumsum() - sizes).repeat(sizes)
    return np.arange(len(starts)) - starts
