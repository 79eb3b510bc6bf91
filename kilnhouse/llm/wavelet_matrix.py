"""Wavelet matrix: stores a token id sequence as bit planes that can be queried without decoding.

Each plane holds one bit of every symbol, most significant first, and the symbols are stably
partitioned by that bit before the next plane is built. Access and range counts traverse the
planes top-down using rank; locating a symbol's occurrences traverses them bottom-up using
select (Claude and Navarro, "The Wavelet Matrix", SPIRE 2012).
"""

from dataclasses import dataclass

import numpy as np

from kilnhouse.llm.bit_vector import BitVector


@dataclass(frozen=True)
class WaveletMatrix:
    """Symbols index `alphabet`, the ids by descending frequency, so the upper planes are sparse and compress well."""

    length: int
    alphabet: np.ndarray
    planes: list[BitVector]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(token_ids.dtype)
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol.take(token_ids), []
        for bit in reversed(range(cls.plane_count(len(alphabet)))):
            is_set = symbols & (1 << bit) != 0
            planes.append(BitVector.of(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(len(token_ids), alphabet, planes)

    @staticmethod
    def plane_count(alphabet_size: int) -> int:
        return max(alphabet_size - 1, 1).bit_length()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            symbols = 2 * symbols + bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[symbols]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the range [start, end)."""
        return len(
            self._lowest_range(token_id, start, self.length if end is None else end)
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id, in ascending order."""
        bottom_range = self._lowest_range(token_id, 0, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort. Much faster than `access` on every position."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for bit, plane in enumerate(reversed(self.planes)):
            is_set = plane.unpack(self.length)
            num_zeros = self.length - plane.ones
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~is_set)] = symbols[:num_zeros]
            restored[np.flatnonzero(is_set)] = symbols[num_zeros:] | (1 << bit)
            symbols = restored
        return self.alphabet.take(symbols)

    def _descend(
        self, plane: BitVector, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.length - plane.ones + ones_before, positions - ones_before
        )

    def _path(self, token_id: int) -> list[tuple[BitVector, int]]:
        """Return the (plane, bit) pairs that encode a token id, or an empty list if it does not occur."""
        symbols = np.flatnonzero(self.alphabet == token_id).tolist()
        msb = len(self.planes) - 1
        return [
            (plane, symbol >> (msb - level) & 1)
            for symbol in symbols
            for level, plane in enumerate(self.planes)
        ]

    def _lowest_range(self, token_id: int, start: int, end: int) -> range:
        """Map a token id's occurrences in [start, end) to their contiguous range after the last plane's sort."""
        path = self._path(token_id)
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = self._descend(plane, bit, bounds)
        return range(*bounds) if path else range(0)
