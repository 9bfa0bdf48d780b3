"""Keyed permutations of arbitrary integer ranges [0, size), built on a Feistel network."""

import hashlib
import math

_ROUNDS = 10


class KeyedCycle:
    """A keyed cyclic permutation of [0, size), in which no value is its own successor.

    A value's position in the cycle is its ciphertext. Each `domain` has its own independent cycles.
    """

    def __init__(self, key: bytes, step: int = 1):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key).digest()
        self._step = step

    def move(self, value: int, size: int, domain: str) -> int:
        """Return the value `step` positions after `value` in the cycle. Negating `step` inverts the mapping."""
        keyed_hash = hashlib.blake2b(f"{domain}|{size:x}|".encode(), key=self._key)
        position = _encrypt_with_cycle_walking(keyed_hash, value, size, backwards=False)
        return _encrypt_with_cycle_walking(
            keyed_hash, (position + self._step) % size, size, backwards=True
        )


def _encrypt_with_cycle_walking(
    keyed_hash: hashlib.blake2b, value: int, size: int, backwards: bool
) -> int:
    """Encrypt `value`, or decrypt it if `backwards`, cycle-walking until the result is below `size`.

    The Feistel network permutes [0, n), where n is the smallest perfect square that is at least `size`.
    """
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        state = keyed_hash.copy()
        state.update(b"%d|%x" % (round_index, half))
        return int.from_bytes(state.digest())

    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        value = left * modulus + right
        if value < size:
            return value
