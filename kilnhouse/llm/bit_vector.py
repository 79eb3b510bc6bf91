"""A packed bit vector supporting scalar and vectorized rank and select queries."""

from functools import cached_property

import numpy as np

from kilnhouse.llm.batches import lengths_to_offsets

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
_LOW_BITS = np.array([(1 << width) - 1 for width in range(65)], np.uint64)


class BitVector:
    """Bits stored in 512-bit blocks. A cumulative popcount per block gives O(1) rank for 12.5% space overhead."""

    def __init__(self, packed: bytes):
        self.packed = np.frombuffer(packed, np.uint8)
        self._blocks = self.packed.view("<u8").reshape(-1, WORDS_PER_BLOCK)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Pack a boolean array, zero-padding it so that rank is also defined at `len(bits)`."""
        num_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0")
        )

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def ones(self) -> int:
        return int(self._ones_before_block[-1])

    def unpack(self, length: int) -> np.ndarray:
        return np.unpackbits(self.packed, count=length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.packed[positions >> 3] >> (positions & 7)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offset[..., None] - np.arange(0, BLOCK_BITS, 64), 0, 64)
        ]
        return self._ones_before_block[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(-1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each 0-based k in `ranks`."""
        prefix_counts = self._ones_before_block
        if not bit:
            prefix_counts = np.arange(len(prefix_counts)) * BLOCK_BITS - prefix_counts
        blocks, block_indices = np.unique(
            np.searchsorted(prefix_counts, ranks, side="right") - 1, return_inverse=True
        )
        positions = np.flatnonzero(
            np.unpackbits(self._blocks[blocks].view(np.uint8), bitorder="little") == bit
        )
        skipped = (
            prefix_counts[blocks]
            - lengths_to_offsets(prefix_counts[blocks + 1] - prefix_counts[blocks])[:-1]
        )
        return (
            blocks[block_indices] * BLOCK_BITS
            + positions[ranks - skipped[block_indices]] % BLOCK_BITS
        )
