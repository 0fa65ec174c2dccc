"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out |= padded[i : i + len(text)] << np.uint64(56 - 8 * i)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes) in sorted order.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes form groups; only
    groups of more than one are sorted on, by the rank of the suffix h bytes further, which
    doubles h.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    key = packed(text)
    # Zeros after the end look like zero bytes of the text; the shorter suffix comes first.
    order = np.lexsort((-np.arange(n), key)) if n <= 8 or not text.all() else np.argsort(key, kind="stable")
    head = np.ones(n, bool)
    head[1:] = key[order[1:]] != key[order[:-1]]
    # Suffixes shorter than eight bytes are complete: each is a group of its own.
    short = order > n - 8
    head |= short
    head[1:] |= short[:-1]
    first = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order] = first + 1
    rank[n] = 0
    open_ = np.flatnonzero(~(head & np.append(head[1:], True)))
    h = 8
    while len(open_):
        at = order[open_]
        group, beyond = rank[at], rank[np.minimum(at + h, n)]
        by = np.lexsort((beyond, group))
        at, group, beyond = at[by], group[by], beyond[by]
        order[open_] = at
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1])
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        open_ = open_[~(new & np.append(new[1:], True))]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` and the one before it.

    Kasai's rule: a suffix shares at least one byte less with its predecessor than the suffix
    one position earlier did, and exactly one less if the bytes before both agree. So bytes are
    compared only where they differ, and a running maximum carries the lengths on.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    places = np.arange(n)
    apart = (before <= 0) | (places == 0)
    apart[1:] |= text[:-1] != text[np.maximum(before[1:] - 1, 0)]
    key, p = packed(text), np.flatnonzero(apart & (before >= 0))
    length = np.zeros(n, np.int64)
    q = before[p]
    active = np.arange(len(p))
    same = np.zeros(len(p), np.int64)
    while len(active):
        a, b = p[active] + same[active], q[active] + same[active]
        room = n - np.maximum(a, b)
        inside = room > 0
        differ = np.where(inside, key[np.minimum(a, n - 1)] ^ key[np.minimum(b, n - 1)], np.uint64(1 << 63))
        equal = np.full(len(active), 8)
        for i in range(7, -1, -1):
            equal[(differ >> np.uint64(56 - 8 * i)) != 0] = i
        same[active] += np.minimum(equal, np.maximum(room, 0))
        active = active[(equal == 8) & (room > 8)]
    length[p] = same
    carried = np.maximum.accumulate(np.where(apart, length + places, 0)) - places
    carried[before < 0] = 0
    return np.maximum(carried, 0)[order]
