"""Hashes of all words of many texts at once, as numpy arrays.

A word's hash is a polynomial of its bytes over 64-bit integers.  Differences of
a running sum give the polynomials of all words of a buffer without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NO_LETTERS = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])  # of ASCII
CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; different salts give independent hashes."""
    x = x + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(256, dtype=np.uint64), 7)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Position of the first text and the UTF-8 of consecutive texts, about ``CHUNK_BYTES`` at a time."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if text else b""
        if held and size + len(data) > CHUNK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


def word_hashes(texts: list[bytes], between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case) and the number of words before each text and at the end.

    ``between`` marks the byte values that separate words; the space must be one."""
    data = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    blank = between[data]
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[data] * _power(_BASE, len(data)), dtype=np.uint64)))
    words = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    edges = np.cumsum([0] + [len(t) + 1 for t in texts])
    return words, np.searchsorted(starts, edges + 1)


_PLACES = [np.uint64(int(x) | 1) for x in mix(np.arange(64, dtype=np.uint64), 11)]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all windows of ``size`` words; fewer words are one window, none are none."""
    if not len(words):
        return words
    n = min(size, len(words))
    windows = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        windows += words[i : len(words) - n + 1 + i] * _PLACES[i]
    return np.unique(mix(windows, n))
