"""A minimal perfect hash over 256-bit keys.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller level. A key's slot is the rank of its bit, so n keys map to exactly
the slots 0 to n - 1 using about three bits per key (Limasset et al., "Fast and Scalable Minimal
Perfect Hashing for Massive Key Sets", SEA 2017).
"""

from dataclasses import dataclass

import numpy as np

from kilnhouse.llm.batches import lengths_to_offsets
from kilnhouse.llm.bit_vector import BitVector

NO_SLOT = -1
BITS_PER_UNPLACED_KEY = 2
# 2^64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash whose keys are the rows of a uint64 array."""

    level_sizes: list[int]
    bits: BitVector

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            level_size = BITS_PER_UNPLACED_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), level_size)
            levels.append(np.bincount(positions, minlength=level_size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            BitVector.of(np.concatenate([np.zeros(0, bool), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get `NO_SLOT` or another key's slot, so callers must verify matches."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        for level, offset in enumerate(lengths_to_offsets(self.level_sizes)[:-1]):
            positions = offset + _hash_positions(
                keys[pending], level, self.level_sizes[level]
            )
            is_set = self.bits.get(positions)
            slots[pending[is_set]] = self.bits.rank(positions[is_set])
            pending = pending[~is_set]
        return slots


def _hash_positions(keys: np.ndarray, level: int, level_size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64) * _MULTIPLIER
    for word in keys.T:
        hashes = (hashes ^ word) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes % np.uint64(level_size)).astype(np.int64)
