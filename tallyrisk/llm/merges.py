"""Vectorized byte-pair encoding (BPE) merges for batches of short pre-tokens."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyrisk.llm.batches import unflatten_bytes, flatten_bytes

ID_BYTES = 4

# Byte-level vocabularies map these bytes to their own code points, and all others to code points from 256 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def bytes_to_vocab_string(raw: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return raw.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unspelt(entry: str) -> bytes:
    """Convert a vocabulary entry back to bytes. Inverse of ``bytes_to_vocab_string``."""
    return entry.translate(_UNICODE_TO_BYTE).encode("latin-1")


class MergeTable:
    """A model's BPE merges in rank order, stored as arrays of token ids."""

    def __init__(self, ids: dict[str, int], pairs: list[list[str]]):
        self._byte_ids = np.array(
            [ids[bytes_to_vocab_string(bytes([byte]))] for byte in range(256)], np.int64
        )
        # A pandas Index caches its hash table across lookups.
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int64
        )
        self._byte_pair_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)

    def apply(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens as packed ids. Each iteration merges the leftmost lowest-rank pair, if any, in each one."""
        data, offsets = flatten_bytes(pre_tokens)
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        sizes = np.diff(offsets)
        ranks = np.append(self._byte_pair_ranks[data[:-1], data[1:]], 0)
        final_ids = np.full(len(data), -1)
        while len(sizes):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = len(self._pairs)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - sizes
            )
            can_merge = best >> 32 < len(self._pairs)
            is_active = can_merge.repeat(sizes)
            left = best[can_merge] & (2**32 - 1)
            final_ids[positions[~is_active]] = ids[~is_active]

            ids[left], is_active[left + 1] = self._merged_ids[ranks[left]], False
            ranks[left] = self._ranks(ids[left], ids.take(left + 2, mode="clip"))
            ranks[left - 1] = self._ranks(ids[left - 1], ids[left])
            active = np.flatnonzero(is_active)
            ids = ids[active]
            positions = positions[active]
            ranks = ranks[active]
            sizes = sizes[can_merge] - 1
        token_starts = np.flatnonzero(final_ids >= 0)
        return unflatten_bytes(
            final_ids[token_starts].astype("<u4"),
            np.searchsorted(token_starts, offsets) * ID_BYTES,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if the pair has no merge rule."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)
