"""Suffix arrays of byte strings by induced sorting, and the strings that occur twice in them.

A suffix is small if the next one is larger, else large. The leftmost small suffix of each run is
sorted first: by its text up to the next such place, then by runs of two, four, eight of these
pieces. All other suffixes follow from them in one pass over the buckets of their first byte from
either side (Nong, Zhang and Chan, 2009). NumPy handles a bucket at a time.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8


def shared_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at each ``a`` and ``b``, at most ``most``."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    most = np.minimum(most, len(data) - np.maximum(a, b))
    out, left = most.copy(), np.flatnonzero(most > 0)
    done = 0
    while len(left):
        x = words[a[left] + done] ^ words[b[left] + done]
        ends = x != 0
        low = x[ends] & (~x[ends] + np.uint64(1))
        out[left[ends]] = np.minimum(done + (np.log2(low.astype(np.float64)) // 8).astype(np.int64), most[left[ends]])
        left, done = left[~ends], done + 8
        left = left[most[left] > done]
    return out


def _small(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one. The empty suffix is the smallest."""
    ends = np.r_[np.flatnonzero(data[1:] != data[:-1]), len(data) - 1]
    rises = np.r_[data[ends[:-1]] < data[ends[:-1] + 1], False]
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _induce(data: np.ndarray, small: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the leftmost small ones in order."""
    n = len(data)
    order = np.empty(n, np.int32)
    sizes = np.bincount(data, minlength=256)
    larges = np.bincount(data[~small], minlength=256)
    begin = np.cumsum(sizes) - sizes
    seeds = np.split(first[np.argsort(data[first], kind="stable")], np.cumsum(np.bincount(data[first], minlength=256))[:-1])

    def preceding(found: np.ndarray, kind: bool) -> np.ndarray:
        before = found[found > 0] - 1
        return before[small[before] == kind]

    head = begin.copy()
    order[head[data[-1]]] = n - 1
    head[data[-1]] += 1
    for c in np.flatnonzero(sizes):
        at, parts = begin[c], []
        while at < head[c]:
            before = preceding(order[at : head[c]], False)
            own = data[before] == c
            parts.append(before[~own])
            at = head[c]
            order[at : at + own.sum()] = before[own]
            head[c] += own.sum()
        before = np.concatenate([*parts, preceding(seeds[c], False)]).astype(np.int32)
        letters = data[before]
        by, counts = np.argsort(letters, kind="stable"), np.bincount(letters, minlength=256)
        place = np.repeat(head - np.cumsum(counts) + counts, counts) + np.arange(len(by))
        order[place] = before[by]
        head += counts
    tail = begin + sizes  # small suffixes fill the buckets from their ends
    for c in np.flatnonzero(sizes)[::-1]:
        at, parts = begin[c] + sizes[c], []
        while at > tail[c]:
            before = preceding(order[tail[c] : at][::-1], True)
            own = data[before] == c
            parts.append(before[~own])
            at = tail[c]
            order[at - own.sum() : at] = before[own][::-1]
            tail[c] -= own.sum()
        # A large suffix is preceded by a small one only if that starts with a smaller byte.
        before = np.concatenate([*parts, preceding(order[begin[c] : begin[c] + larges[c]][::-1], True)]).astype(np.int32)
        letters = data[before]
        by, counts = np.argsort(letters, kind="stable"), np.bincount(letters, minlength=256)
        place = np.repeat(tail - 1 + np.cumsum(counts) - counts, counts) - np.arange(len(by))
        order[place] = before[by]
        tail -= counts
    return order


def _sort_runs(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of numbers, by runs that double in length."""
    order = np.argsort(names, kind="stable")
    change = np.r_[True, names[order][1:] != names[order][:-1]]
    rank = np.empty(len(names) + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(change, np.arange(len(order)), 0))
    rank[-1] = -1
    run = 1
    while not change.all():
        tied = np.flatnonzero(~change | np.r_[~change[1:], False])
        own = order[tied]
        key = rank[own] * (len(names) + 1) + rank[np.minimum(own + run, len(names))] + 1
        by = np.argsort(key, kind="stable")
        order[tied], key = own[by], key[by]
        change[tied] = np.r_[True, key[1:] != key[:-1]]
        rank[order[tied]] = np.maximum.accumulate(np.where(change[tied], tied, 0))
        run *= 2
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``data`` (bytes), in ascending order."""
    if not len(data):
        return np.zeros(0, np.int32)
    small = _small(data)
    first = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(first):
        return _induce(data, small, first)
    is_first = np.zeros(len(data), bool)
    is_first[first] = True
    pieces = _induce(data, small, first)
    pieces = pieces[is_first[pieces]].astype(np.int64)  # leftmost small suffixes, by their piece of text
    length = np.full(len(data), -1)
    length[first[:-1]] = np.diff(first) + 1  # the last piece ends with the text and is like no other
    a, b = pieces[:-1], pieces[1:]
    same = (length[a] == length[b]) & (length[a] > 0)
    same[same] = shared_prefixes(data, a[same], b[same], length[a[same]]) == length[a[same]]
    names = np.empty(len(data), np.int64)
    names[pieces] = np.cumsum(np.r_[0, ~same])
    return _induce(data, small, first[_sort_runs(names[first])])


def repeated(data: np.ndarray, length: int) -> np.ndarray:
    """Mark the bytes covered by a string of ``length`` bytes that starts at two places, none with a separator."""
    covered = np.zeros(len(data) + 1, np.int64)
    order = suffix_array(data).astype(np.int64)
    if len(order) < 2:
        return covered[:-1] > 0
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    # Where both suffixes continue a shared text to their left, a longer match covers this one.
    left = np.where((at > 0) & (before[at] > 0), data[at - 1] == data[before[at] - 1], False) & (data[at - 1] != SEPARATOR)
    at = at[~left]
    ends = np.r_[np.flatnonzero(data == SEPARATOR), len(data)]
    shared = shared_prefixes(data, at, before[at], ends[np.searchsorted(ends, at)] - at)
    at, shared = at[shared >= length], shared[shared >= length]
    for start in (at, before[at]):
        np.add.at(covered, start, 1)
        np.add.at(covered, start + shared, -1)
    return np.cumsum(covered[:-1]) > 0
