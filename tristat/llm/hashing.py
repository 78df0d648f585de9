"""64-bit hashes of many substrings at once, from one running sum over a buffer."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _table(which: int, n: int) -> np.ndarray:
    """The first ``n`` powers of BASE (0) or of its inverse (1), kept for the next call."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 20), (BASE, INVERSE)[which], np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def running(units: np.ndarray) -> np.ndarray:
    """Sums that ``between`` turns into hashes of substrings of ``units``."""
    total = np.zeros(len(units) + 1, np.uint64)
    np.cumsum((units.astype(np.uint64) + np.uint64(1)) * _table(0, len(units)), out=total[1:])
    return total


def between(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``units[start:end]``; equal strings have equal hashes wherever they stand."""
    return mix((total[ends] - total[starts]) * _table(1, len(total))[starts])
