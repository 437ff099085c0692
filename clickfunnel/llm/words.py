"""Words of a text and 64-bit hashes of word runs, computed on numpy arrays.

A word is a run of characters other than ASCII white space. Hashes are polynomial sums over a fixed
table of random numbers, so they are the same in every process and for equal runs at any position.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"

_is_space = np.zeros(256, bool)
_is_space[list(WHITE_SPACE)] = True
_byte_values = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)  # of the base and of its inverse modulo 2**64


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, 1 << n.bit_length()), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 2**64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs get equal hashes."""
    power, inverse = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = _is_space[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of ``text``, in order; none for null or blank text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_bounds(raw)
    return run_hashes(_byte_values[raw], starts, ends)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; a shorter text has one run, all its words."""
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - length + 1))
    return run_hashes(words, starts, np.minimum(starts + length, len(words)))
