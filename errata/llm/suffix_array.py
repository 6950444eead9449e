"""Suffix arrays in numpy: sorting, common prefixes, and search in another array."""

from __future__ import annotations

import numpy as np


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort like the bytes; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)]).view(">u8").ravel() \
        .astype(np.uint64)


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in the order of their suffixes, and the place of each position in that order.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes have
    the place of their group as rank; groups of more than one are sorted again
    by the rank of the suffix h positions on, which doubles h.
    """
    n = len(data)
    first = byte_words(data)
    order = np.argsort(first)
    # A suffix that the end cuts off within the first word sorts before its padded equals.
    cut = order[order > n - 8]
    if len(cut):
        order = order[np.lexsort((np.minimum(n - order, 8), first[order]))]
    length = np.minimum(n - order, 8)
    new = np.concatenate(([True], (first[order[1:]] != first[order[:-1]]) | (length[1:] != length[:-1])))[:n]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    single = new & np.append(new[1:], True)[:n]
    unsorted, h = np.flatnonzero(~single), 8
    while len(unsorted):
        starts = order[unsorted]
        group, after = rank[starts], rank[np.minimum(starts + h, n)]
        again = np.argsort(group * (n + 1) + after)
        starts, group, after = starts[again], group[again], after[again]
        order[unsorted] = starts
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])))
        rank[starts] = unsorted[new][np.cumsum(new) - 1]
        unsorted = unsorted[~(new & np.append(new[1:], True))]
        h *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, limit: int) -> np.ndarray:
    """For each place in ``order``, the common prefix with the suffix before it, up to ``limit`` bytes.

    Kasai's scan in text order: the next suffix keeps all but one byte of the
    last one's prefix.  Many stretches of the text are scanned side by side.
    """
    n = len(data)
    out = np.zeros(n, np.int64)
    step = 512
    at = np.arange(0, n, step)
    stop = np.minimum(at + step, n)
    h = np.zeros(len(at), np.int64)
    padded = np.concatenate((data.astype(np.int16), np.full(limit + 1, -1, np.int16)))
    before = np.where(rank[at] > 0, order[rank[at] - 1], n)
    while len(at):
        # -1 behind the end equals nothing, as the two positions differ.
        left, right = padded[at + h], padded[np.minimum(before + h, n)]
        same = (left == right) & (left >= 0) & (h < limit)
        h[same] += 1
        done = np.flatnonzero(~same)
        out[rank[at[done]]] = h[done]
        at[done] += 1
        h[done] = np.maximum(h[done] - 1, 0)
        ended = at >= stop
        if ended.any():
            at, stop, h, before = (x[~ended] for x in (at, stop, h, before))
            done = np.arange(len(at))
        place = rank[at[done]]
        before[done] = np.where(place > 0, order[place - 1], n)
    return out


def find_strings(words: np.ndarray, order: np.ndarray, queries: np.ndarray, starts: np.ndarray,
                 length: int) -> np.ndarray:
    """Binary search of strings in a suffix array: the first place not below each, or -1 if it isn't there.

    The strings have ``length`` bytes, a multiple of 8, and begin at ``starts``
    of the text with :func:`byte_words` ``queries``; ``words`` are those of the
    array's text, and ``order`` may hold some of its suffixes only.
    """
    def compare(places: np.ndarray) -> np.ndarray:
        result, left = np.zeros(len(places), np.int8), np.arange(len(places))
        for k in range(0, length, 8):
            a = words[np.minimum(order[places[left]] + k, len(words) - 1)]
            b = queries[np.minimum(starts[left] + k, len(queries) - 1)]
            result[left] = (a > b).astype(np.int8) - (a < b)
            left = left[a == b]
            if not len(left):
                break
        return result

    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        full = np.zeros(len(starts), np.int64)
        full[active] = middle
        below = compare(full)[active] < 0
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
    inside = low < len(order)
    equal = compare(np.where(inside, low, 0)) == 0 if len(order) else np.zeros(len(starts), bool)
    return np.where(inside & equal, low, -1)
