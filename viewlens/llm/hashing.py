"""64-bit hashes of words and of runs of words, computed over many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)), dtype=np.uint64)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    return _powers(max(21, int(n).bit_length()), pow(BASE, -1, 1 << 64) if inverse else BASE)[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of ``data`` (bytes, or wider code points) follows; see ``stretch_hashes``."""
    values = BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
    return np.append(np.uint64(0), np.cumsum(values * powers(len(data)), dtype=np.uint64))


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where all words (runs without ASCII white space) start and end; none crosses from one document to the next."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[inner - 1] = solid[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each document's offsets in them. With ``fold``, A to Z count as a to z."""
    starts, ends = word_bounds(data, offsets)
    hashes = stretch_hashes(prefix_hashes(LOWER[data] if fold else data), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i : i + n]
    return mix(total + np.uint64(length))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Each document's distinct runs of ``length`` words, sorted; a shorter text is one run; without words, none."""
    words, bounds = word_hashes(data, offsets)
    runs = run_hashes(words, length)
    sets = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - first >= length:
            sets.append(np.unique(runs[first : end - length + 1]))
        else:
            sets.append(run_hashes(words[first:end], end - first) if end > first else np.zeros(0, np.uint64))
    return sets
