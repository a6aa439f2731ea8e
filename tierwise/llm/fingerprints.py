"""64-bit fingerprints of any byte range of a buffer, from one running sum.

The sum adds a random value for each byte times a power of an odd base, modulo
2**64.  The difference of two sums, times the inverse power, depends only on the
bytes between them.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    def __init__(self, data: np.ndarray):
        bits = max(20, len(data).bit_length())
        self.inverse = _powers(pow(_BASE, -1, 2**64), bits)
        self.upto = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, bits)[: len(data)], out=self.upto[1:])

    def all_of(self, size: int) -> np.ndarray:
        """Fingerprints of every range of ``size`` bytes."""
        return mix((self.upto[size:] - self.upto[:-size]) * self.inverse[: len(self.upto) - size])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.upto[end] - self.upto[start]) * self.inverse[start])
