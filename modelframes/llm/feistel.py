"""A keyed permutation of any integer range: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from math import isqrt

_ROUNDS = 12


class FeistelPermutation:
    """A permutation of ``range(size)``. A different secret, size or ``tweak`` gives an independent permutation."""

    def __init__(self, secret: bytes, size: int, tweak: str) -> None:
        self._size = size
        self._half = isqrt(size - 1) + 1
        self._n_bytes = self._half.bit_length() // 8 + 16
        self._keyed = hashlib.shake_256(
            hashlib.sha256(secret).digest() + f"{tweak}:{size:x}:".encode()
        )

    def encrypt(self, value: int) -> int:
        """Encrypt ``value``, re-encrypting until the result falls within ``range(size)`` (cycle walking)."""
        while True:
            left, right = divmod(value, self._half)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._half,
                )
            if (value := left * self._half + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._half, left
            if (value := left * self._half + right) < self._size:
                return value

    def moved(self, value: int, steps: int) -> int:
        """Shift ``value`` by ``steps`` in the permuted order. Unlike encryption, a shift by one has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def _noise(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%x:%x" % (round_index, half))
        return int.from_bytes(hasher.digest(self._n_bytes))
