"""Suffix arrays by induced sorting and common prefixes in text order, computed on numpy arrays.

Suffixes that are smaller than their right neighbour but follow a larger one are leftmost-smaller. The substrings between
them are sorted by an induced pass and named; as long as names repeat, names of neighbours are joined and named again, recursively.
The order of these few suffixes then induces that of all others in two linear scans. A scan takes as many entries at
once as don't depend on each other.
"""

from __future__ import annotations

import numpy as np


def _scan(order: np.ndarray, heads: np.ndarray, text: np.ndarray, wanted: np.ndarray) -> None:
    """Reads ``order`` from its start and appends each suffix's left neighbour, if ``wanted``, to the bucket of its first symbol."""
    at, step = 0, 1024
    while at < len(order):
        left = order[at : at + step] - 1
        places = np.flatnonzero(left >= 0)
        places = places[wanted[left[places]]]
        symbols = text[left[places]]
        end = min(at + step, len(order))
        if len(places):
            end = min(end, int(heads[symbols].min()))  # entries from here on may still be missing
            keep = np.searchsorted(places, end - at)
            symbols, left = symbols[:keep], left[places[:keep]]
            if keep:
                by_symbol = np.argsort(symbols, kind="stable")
                symbols = symbols[by_symbol]
                first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
                sizes = np.diff(first, append=keep)
                order[np.repeat(heads[symbols[first]] - first, sizes) + np.arange(keep)] = left[by_symbol]
                heads[symbols[first]] += sizes
        step = max(64, (end - at) * 3 // 2)
        at = end


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the leftmost-smaller ones, ``seeds``, induce."""
    order = np.full(len(text), -1, np.int32)
    symbols = text[seeds]
    by_symbol = np.argsort(symbols, kind="stable")
    symbols = symbols[by_symbol]
    order[ends[symbols] - np.searchsorted(symbols, symbols, "right") + np.arange(len(seeds))] = seeds[by_symbol]
    _scan(order, np.concatenate(([0], ends[:-1])), text, ~smaller)
    order[smaller[order] & (order >= 0)] = -1
    order[0] = len(text) - 1
    _scan(order[::-1], len(text) - ends, text, smaller)
    return order


def _settled(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of ``names``, which are joined in runs of 1, 2, 4, ... until all runs differ."""
    length = 1
    while True:
        order = np.argsort(names)
        ranks = np.cumsum(np.diff(names[order], prepend=names[order[0]]) != 0)
        if ranks[-1] == len(names) - 1:
            return order
        names = np.empty(len(names), np.int64)
        names[order] = (ranks + 1) * (len(names) + 1)
        names[:-length] += names[length:] // (len(names) + 1)
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in ascending order. Its last symbol is 0 and stands nowhere else."""
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.ones(len(text), bool)
    smaller[:-1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if not len(seeds):
        return np.arange(len(text) - 1, -1, -1, dtype=np.int32)
    ends = np.cumsum(np.bincount(text))
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    order = _induced(text, smaller, seeds, ends)
    order = order[is_seed[order]]

    length = np.zeros(len(text), np.int32)
    length[seeds] = np.diff(seeds, append=len(text))  # up to the next seed, whose first symbol counts too
    same = np.flatnonzero(length[order[1:]] == length[order[:-1]])
    equal, place = np.zeros(len(order) - 1, bool), 0
    while len(same):
        one, two = order[same], order[same + 1]
        ended = place > length[one]
        equal[same[ended]] = True
        alike = ~ended
        alike[alike] = text[one[alike] + place] == text[two[alike] + place]
        same, place = same[alike], place + 1
    names = np.cumsum(np.concatenate(([0], ~equal)))
    if names[-1] < len(order) - 1:
        named = np.zeros(len(text), np.int64)
        named[order] = names
        order = seeds[_settled(named[seeds])]
    return _induced(text, smaller, order, ends)


def common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how many symbols it shares with the one before it in ``order``, ``room`` at most.

    ``text`` has bytes, and ``room`` falls by one from a suffix to the next until it starts anew. Where the symbols on the left are equal
    too, the number is one less than that of the suffix on the left, so only the others are compared.
    """
    before = np.zeros(len(text), np.int32)
    before[order[1:]] = order[:-1]
    places = np.arange(len(text), dtype=np.int32)
    fresh = np.ones(len(text), bool)
    fresh[1:] = (before[1:] == 0) | (text[:-1] != text[before[1:] - 1]) | (room[1:] >= room[:-1])
    fresh[order[0]] = True
    if order[0] + 1 < len(text):
        fresh[order[0] + 1] = True
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    shared, active = np.zeros(len(text), np.int32), np.flatnonzero(fresh & (room > 0) & (places != order[0]))
    while len(active):
        one, two = active + shared[active], before[active] + shared[active]
        differ = eight[np.minimum(one, len(text))] ^ eight[np.minimum(two, len(text))]
        lowest = differ & (~differ + np.uint64(1))
        alike = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[active] += alike
        active = active[(alike == 8) & (shared[active] < room[active])]
    first = np.maximum.accumulate(np.where(fresh, places, 0))
    return np.clip(shared[first] - (places - first), 0, room)
