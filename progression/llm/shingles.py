"""Word shingles of texts as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text.

    Words are runs without ASCII white space; A-Z count as a-z (``bytes.lower`` and
    ``bytes.split`` do exactly that).  A text with fewer than ``width`` words is
    one shingle, the whole sequence; a text without words has none.
    """
    words = text.lower().split() if text else []
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(h) - width + 1, min(len(h), 1))
    total = np.zeros(n, np.uint64)
    for i in range(min(width, len(h))):
        total = mix(total * _STEP + h[i : i + n])
    total.sort()
    return total[np.r_[True, total[1:] != total[:-1]]] if n else total
