"""Keyed permutations of an integer range.

A Feistel network permutes the smallest square domain that covers the range, and cycle walking
reapplies it until the result falls inside the range (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", CT-RSA 2002).
"""

import hashlib
import hmac
import math

ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of `range(size)`, independent for each key and tweak."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._side = math.isqrt(size - 1) + 1
        self._secret = hmac.digest(key, f"{size}:{tweak}".encode(), "sha256")

    def _scramble(self, round_idx: int, half: int) -> int:
        stream = hashlib.shake_256(self._secret + f"{round_idx}:{half:x}".encode())
        return int.from_bytes(stream.digest(self._side.bit_length() // 8 + 16))

    def encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        while True:
            for round_idx in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_idx, right)) % self._side,
                )
            if (value := left * self._side + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        while True:
            for round_idx in reversed(range(ROUNDS)):
                left, right = (
                    right - self._scramble(round_idx, left)
                ) % self._side, left
            if (value := left * self._side + right) < self.size:
                return value

    def advance(self, value: int, steps: int) -> int:
        """Return the value `steps` ahead in the keyed order. Unlike `encrypt`, a single step has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self.size)
