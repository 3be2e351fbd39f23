"""Hashes of words and of runs of words, computed for whole texts at once."""

from __future__ import annotations

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


_cache: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    if not _cache or len(_cache[0]) < n:
        size = max(1 << 16, 1 << n.bit_length())
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _cache[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, f)]), dtype=np.uint64) for f in (_BASE, inverse)]
    return _cache


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs `codes[start:end]`, which depend on nothing
    but their content.

    A run's hash is a polynomial in its codes. The powers count from the
    first code of all and are brought back to the run's by the inverse power.
    """
    powers, inverses = _powers(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end. Words are runs without
    ASCII white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[np.frombuffer(text, np.uint8)], [True]])))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, fold_case: bool = False, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, with A-Z lower-cased if
    `fold_case`. bounds: the text's `word_bounds`, where they are known."""
    starts, ends = bounds or word_bounds(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    return run_hashes(_BYTE_CODES[_LOWER[raw] if fold_case else raw], starts, ends)
