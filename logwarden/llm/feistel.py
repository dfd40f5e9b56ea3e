"""Keyed permutations of any finite range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FormatPreservingCipher:
    """Encrypts a value by shifting it ``step`` positions along a keyed cyclic ordering of its domain.

    The mapping is a bijection with no fixed points, and negating ``step`` decrypts it.
    Each ``tweak`` produces an independent cycle.
    """

    key: bytes = field(repr=False)
    tweak: str
    step: int = 1

    def _permute(self, value: int, size: int, inverse: bool) -> int:
        modulus = math.isqrt(size - 1) + 1
        keyed_hasher = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{self.tweak}:{size:x}:".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f"{round_index}:{half:x}".encode())
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 9))

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def move(self, value: int, size: int) -> int:
        """Encrypt an integer within ``range(size)``."""
        position = self._permute(value, size, inverse=False)
        return self._permute((position + self.step) % size, size, inverse=True)

    def move_all(self, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Encrypt a sequence as a single mixed-radix integer, keeping each element within its own domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.move(rank, math.prod(map(len, domains)))
        encrypted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            encrypted.append(domain[index])
        return encrypted[::-1]
