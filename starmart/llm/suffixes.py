"""Suffix arrays by induced sorting, and permuted common prefixes, on NumPy arrays.

A suffix is small if it sorts before the one that starts a symbol later.
Only the leftmost small suffixes of each descent are sorted themselves, as shorter
strings of named substrings; all others follow from them in two linear
passes over the buckets of first symbols.
"""

from __future__ import annotations

import numpy as np


def _ranks_by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix array of a string over a large alphabet: pairs of names get new names until all differ."""
    rank, reach = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        pair = rank * (len(rank) + int(rank.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        rank, reach = new, reach * 2
        if rank[order[-1]] == len(rank) - 1 or reach >= 2 * len(rank):
            return order


def _deal(values: np.ndarray, buckets: np.ndarray, free: np.ndarray, out: np.ndarray, step: int) -> None:
    """Append ``values`` in order to their buckets in ``out``; ``free`` holds each bucket's next place."""
    if not len(values):
        return
    order = np.argsort(buckets, kind="stable")
    sorted_buckets = buckets[order]
    starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    counts = np.diff(starts, append=len(order))
    nth = np.arange(len(order)) - np.repeat(starts, counts)
    out[free[sorted_buckets] + step * nth] = values[order]
    free[sorted_buckets[starts]] += step * counts


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    begins = np.concatenate([[0], ends[:-1]])
    out = np.full(len(s), -1, np.int64)
    seed_symbols = s[seeds]
    seed_ends = np.cumsum(np.bincount(seed_symbols, minlength=len(ends)))
    heads = begins.copy()
    last = len(s) - 1
    _deal(np.array([last]), s[last:], heads, out, 1)
    for c in range(len(ends)):
        at = begins[c]
        while at < heads[c]:
            before = out[at : heads[c]] - 1
            at = heads[c]
            before = before[before >= 0]
            before = before[~small[before]]
            _deal(before, s[before], heads, out, 1)
        before = seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]] - 1
        before = before[before >= 0]
        _deal(before, s[before], heads, out, 1)
    tails = ends - 1
    for c in range(len(ends) - 1, -1, -1):
        at = ends[c] - 1
        while at > tails[c]:
            before = out[tails[c] + 1 : at + 1][::-1] - 1
            at = tails[c]
            before = before[before >= 0]
            before = before[small[before]]
            _deal(before, s[before], tails, out, -1)
        before = out[begins[c] : heads[c]][::-1] - 1
        before = before[before >= 0]
        before = before[small[before]]
        _deal(before, s[before], tails, out, -1)
    return out


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``s`` (small non-negative integers) in ascending order."""
    n = len(s)
    if n < 2:
        return np.arange(n)
    step = np.sign(np.diff(s.astype(np.int32), append=-1))
    deciding = np.where(step != 0, np.arange(n), n)
    deciding = np.minimum.accumulate(deciding[::-1])[::-1]
    small = step[deciding] > 0
    ends = np.cumsum(np.bincount(s))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(s, small, leftmost, ends)
    by_symbol = leftmost[np.argsort(s[leftmost], kind="stable")]
    order = _induce(s, small, by_symbol, ends)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]  # the leftmost small substrings, sorted
    following = np.append(leftmost[1:], n - 1)
    length = np.zeros(n, np.int64)
    length[leftmost] = following - leftmost + 1
    one, two = order[:-1], order[1:]
    differs = length[one] != length[two]
    left = np.flatnonzero(~differs)
    offset = 0
    while len(left):
        unequal = s[one[left] + offset] != s[two[left] + offset]
        differs[left[unequal]] = True
        offset += 1
        left = left[~unequal & (length[one[left]] > offset)]
    # The last substring ends with the string and equals no other.
    differs |= (one == leftmost[-1]) | (two == leftmost[-1])
    names = np.empty(n, np.int64)
    names[order] = np.concatenate([[0], np.cumsum(differs)])
    if differs.all():
        return _induce(s, small, order, ends)
    return _induce(s, small, leftmost[_ranks_by_doubling(names[leftmost])], ends)


def permuted_common_prefixes(s: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix sorted just before its own (-1: none), and their common prefix length.

    Lengths are compared only where a match can't be continued to the left;
    elsewhere a length is that of the position before, less one.
    """
    n = len(s)
    previous = np.full(n, -1, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    at = np.arange(n)
    carried = (at > 0) & (previous > 0)
    carried[carried] = s[at[carried] - 1] == s[previous[carried] - 1]
    compared = np.flatnonzero(~carried)
    length = np.zeros(n, np.int64)
    padded = np.concatenate([s.astype(np.int16), np.full(8, -1, np.int16)])
    wide = np.ndarray((n + 5,), np.uint64, padded.tobytes(), strides=(2,))
    active = compared[previous[compared] >= 0]
    while len(active):  # four symbols at a time
        i, j = active + length[active], previous[active] + length[active]
        same = (i < n - 4) & (j < n - 4)
        same[same] = wide[i[same]] == wide[j[same]]
        ending = active[~same]
        while len(ending):  # and the last few one by one
            i, j = ending + length[ending], previous[ending] + length[ending]
            inside = (i < n) & (j < n)
            inside[inside] = s[i[inside]] == s[j[inside]]
            ending = ending[inside]
            length[ending] += 1
        active = active[same]
        length[active] += 4
    source = np.zeros(n, np.int64)
    source[compared] = compared
    source = np.maximum.accumulate(source)
    return previous, np.maximum(length[source] - (at - source), 0)
