"""Two-stage suffix sorting in numpy.

Only suffixes smaller than their successor (the suffix one byte on) are sorted by
comparing text.  All others follow from them: scanning the order from its smallest
suffix, each suffix puts its predecessor at the next free place of that one's bucket.

If only some suffixes are wanted, the others are left out, except those that place a
wanted one.
"""

from __future__ import annotations

import numpy as np

# Suffixes compared in one sort; each holds a copy of its first bytes meanwhile.
SORTED_AT_ONCE = 200_000


def _needed(smaller: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted suffixes and those after them, up to the next one that is sorted directly."""
    at = np.arange(len(wanted))
    last_wanted = np.maximum.accumulate(np.where(wanted, at, -1))
    last_smaller = np.maximum.accumulate(np.where(smaller, at, -1))
    return last_wanted > np.append(-1, last_smaller[:-1])


def suffix_order(data: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Start of every suffix, ordered by its first ``depth`` bytes (equal ones in any order).

    With ``wanted``, a flag for each start, the order holds those starts and the few others
    that their places follow from.
    """
    text = np.frombuffer(data, dtype=np.uint8)
    n = len(text)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.append(np.diff(text.astype(np.int16)), np.int16(-1))
    place = np.where(change != 0, np.arange(n), n)
    place = np.minimum.accumulate(place[::-1])[::-1]
    smaller = change[place] > 0

    needed = np.ones(n, dtype=bool) if wanted is None else _needed(smaller, wanted)
    sizes = np.bincount(text[needed], minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.full(ends[-1], -1, dtype=np.int64)
    direct = _sort_directly(data, text, np.flatnonzero(smaller & needed), depth)
    counts = np.bincount(text[direct], minlength=256)
    first = np.cumsum(counts) - counts
    for c in np.flatnonzero(counts):  # they are the largest of their bucket
        order[ends[c] - counts[c]:ends[c]] = direct[first[c]:first[c] + counts[c]]

    free = starts.copy()
    if needed[-1]:
        order[free[text[-1]]] = n - 1
        free[text[-1]] += 1
    for c in np.flatnonzero(ends > starts):
        done = starts[c]
        while done < free[c]:  # predecessors with the same byte stay in this bucket
            before = order[done:free[c]] - 1
            done = free[c]
            before = before[before >= 0]
            before = before[needed[before] & (text[before] == c)]
            order[done:done + len(before)] = before
            free[c] += len(before)
        before = order[starts[c]:ends[c]] - 1
        before = before[before >= 0]
        before = before[needed[before] & (text[before] > c)]
        before = before[np.argsort(text[before], kind="stable")]
        bucket = text[before]
        sizes = np.bincount(bucket, minlength=256)
        order[free[bucket] + np.arange(len(before)) - (np.cumsum(sizes) - sizes)[bucket]] = before
        free += sizes
    return order


def _sort_directly(data: bytes, text: np.ndarray, chosen: np.ndarray, depth: int) -> np.ndarray:
    following = np.append(text[1:], np.uint8(0))
    pair = text[chosen].astype(np.int32) * 256 + following[chosen]
    chosen = chosen[np.argsort(pair, kind="stable")]
    cuts = np.cumsum(np.bincount(pair, minlength=65536))
    out, start = [], 0
    while start < len(chosen):
        # As many whole two-byte buckets as fit, at least one.
        i = np.searchsorted(cuts, start + SORTED_AT_ONCE, side="right")
        end = int(cuts[i - 1]) if i and cuts[i - 1] > start else int(cuts[np.searchsorted(cuts, start, side="right")])
        out += sorted(chosen[start:end].tolist(), key=lambda at: data[at:at + depth])
        start = end
    return np.array(out, dtype=np.int64)


def repeated_starts(data: bytes, valid: np.ndarray, length: int) -> np.ndarray:
    """Which ``valid`` starts begin a string of ``length`` bytes that another valid start begins too.

    Neighbours in suffix order are compared: a common prefix of ``length`` bytes is a repeat.
    """
    order = suffix_order(data, length, valid)
    order = order[valid[order]]
    text = np.frombuffer(data, dtype=np.uint8)
    repeated = np.zeros(len(text), dtype=bool)
    if len(order) < 2:
        return repeated
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    for i in range(0, len(order) - 1, 4096):
        part = order[i:i + 4097]
        rows = strings[part]
        same = (rows[1:] == rows[:-1]).all(axis=1)
        repeated[part[1:][same]] = True
        repeated[part[:-1][same]] = True
    return repeated
