"""A cache of token ids for recently seen text segments, with vectorised lookups and inserts.

The cache is fixed-size and direct-mapped: each segment hashes to one slot and evicts the previous entry.
Entries store the segment's bytes, so a hash collision causes a cache miss but never an incorrect id.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from kilnhouse.llm.batches import (
    to_binary_array,
    flatten,
    interleave,
    lengths_to_offsets,
)

# An entry fills one CPU cache line. The few segments that exceed these limits are never cached.
KEY_BYTES, ENTRY_IDS = 15, 11
_ENTRY_DTYPE = np.dtype(
    [("key", "<u8", 2), ("count", "<u4"), ("ids", "<u4", ENTRY_IDS)]
)
# Large odd constants for multiplicative hashing, one for each half of a key.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

# Maps each segment to its token ids, packed as a binary value of 32-bit integers.
EncodeSegments = Callable[[pa.Array], pa.Array]


class SegmentCache:
    """Memoizes `encode` in a table of `capacity_bytes` bytes, encoding only the segments that miss the cache."""

    def __init__(self, encode: EncodeSegments, capacity_bytes: int):
        self._encode = encode
        self._slots = np.zeros(
            max(capacity_bytes // _ENTRY_DTYPE.itemsize, 1), f"V{_ENTRY_DTYPE.itemsize}"
        )

    def __call__(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten(segments)
        keys = _build_cache_keys(data, offsets)
        slots = ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS >> 32).astype(np.intp) * len(
            self._slots
        ) >> 32
        entries = self._slots.take(slots).view(_ENTRY_DTYPE)
        is_hit = (entries["key"][:, 0] == keys[:, 0]) & (
            entries["key"][:, 1] == keys[:, 1]
        )
        counts = entries["count"] * is_hit
        cached = to_binary_array(
            entries["ids"][_prefix_mask(counts, ENTRY_IDS)],
            lengths_to_offsets(counts[is_hit]),
        )

        misses = np.flatnonzero(~is_hit)
        encoded = self._encode(segments.take(misses))
        is_cacheable = (np.diff(offsets)[misses] <= KEY_BYTES) & (
            np.diff(flatten(encoded, "<u4")[1]) <= ENTRY_IDS
        )
        self._store(
            slots[misses[is_cacheable]],
            keys[misses[is_cacheable]],
            encoded.filter(is_cacheable),
        )
        return interleave(is_hit, cached, encoded)

    def _store(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        ids, offsets = flatten(encoded, "<u4")
        entries = np.zeros(len(slots), _ENTRY_DTYPE)
        entries["key"], entries["count"] = keys, np.diff(offsets)
        entries["ids"][_prefix_mask(entries["count"], ENTRY_IDS)] = ids
        self._slots[slots] = entries.view(self._slots.dtype)


def _build_cache_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each segment's leading bytes and length into two uint64 values. Lengths are capped at `KEY_BYTES + 1`."""
    width = KEY_BYTES + 1
    lengths = np.minimum(np.diff(offsets), width)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[
        offsets[:-1]
    ] * _prefix_mask(lengths, width)
    keys[:, -1] = lengths
    return keys.view("<u8")


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with `width` columns in which the first `counts[i]` values of row `i` are true."""
    return np.tri(width + 1, width, -1, bool).take(counts, axis=0)
