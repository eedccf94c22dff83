"""64-bit hashes of runs of words, the same in every task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if base not in _known or len(_known[base]) < n:
        factors = np.full(1 << max(16, n.bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        _known[base] = np.cumprod(factors, dtype=np.uint64)
    return _known[base][:n]


def word_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Where each word starts and ends when joined by spaces, and a function that hashes spans of that text.

    A hash is a polynomial over the span's bytes, so differences of one running sum give all of them.
    """
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(data)]])
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64, out=running[1:])

    def spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((running[last] - running[first]) * powers(INVERSE, len(data))[first])

    return starts, ends, spans
