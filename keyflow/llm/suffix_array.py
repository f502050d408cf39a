"""Suffix arrays by induced sorting, a whole bucket of suffixes at a time.

A text is an array of bytes that ends in a 0, which stands nowhere else.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes, in the order of the suffixes."""
    runs = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[runs[:-1]] < text[runs[:-1] + 1], True)
    smaller = np.repeat(rises, np.diff(runs, prepend=-1))  # than the suffix one byte later
    leftmost = smaller.copy()
    leftmost[0] = len(text) == 1
    leftmost[1:] &= ~smaller[:-1]
    starts = np.flatnonzero(leftmost)
    order = _induce(text, smaller, starts)
    names = _names(text, starts, order[leftmost[order]])
    return _induce(text, smaller, starts[_sorted_by_names(names)])


def _names(text: np.ndarray, starts: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A number for each leftmost-smaller substring, equal for equal ones and in their order."""
    lengths = np.zeros(len(text), np.int64)
    lengths[starts[:-1]] = np.diff(starts)
    a, b = ordered[:-1], ordered[1:]
    same = lengths[a] == lengths[b]
    same[same] = common_prefix(text, a[same], b[same], lengths[a[same]]) > lengths[a[same]]
    names = np.zeros(len(text), np.int64)
    names[b] = np.cumsum(~same)
    return names[starts]


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of ``names``; each step sorts those still tied by twice as many names as before."""
    order = np.argsort(names, kind="stable")
    slots, keys, span = np.arange(len(names)), names[order], 1
    ranks = np.empty(len(names), np.int64)
    while True:
        starts = np.append(True, keys[1:] != keys[:-1])
        ranks[order[slots]] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))]
        tied = ~(starts & np.append(starts[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        members = order[slots]
        keys = ranks[members] * len(names) + ranks[members + span]  # the last suffixes differ, so none is tied that far
        by_key = np.argsort(keys)
        order[slots], keys = members[by_key], keys[by_key]
        span *= 2


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Place all suffixes, given the leftmost smaller ones in order."""
    seeds = _deal(text, leftmost)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger = []
    for byte in range(256):  # larger suffixes follow from those one byte later, smallest first
        found = _bucket(text, ~smaller, byte, waiting[byte])
        larger.append(found)
        before = np.concatenate([found, *seeds.get(byte, [])]) - 1
        before = before[before >= 0]
        for key, part in _deal(text, before[~smaller[before] & (text[before] > byte)]).items():
            waiting[key] += part
    waiting = [[] for _ in range(256)]
    waiting[0] = [np.array([len(text) - 1])]
    placed = []
    for byte in range(255, -1, -1):  # smaller suffixes likewise, largest first
        found = np.concatenate([_bucket(text, smaller, byte, waiting[byte]), larger[byte][::-1]])
        placed.append(found)
        before = found - 1
        before = before[before >= 0]
        for key, part in _deal(text, before[smaller[before] & (text[before] < byte)]).items():
            waiting[key] += part
    return np.concatenate(placed)[::-1]


def _bucket(text: np.ndarray, kind: np.ndarray, byte: int, waiting: list[np.ndarray]) -> np.ndarray:
    """The suffixes that wait for this byte's bucket, and those that runs of the byte add to it."""
    found = [np.concatenate(waiting) if waiting else np.zeros(0, np.int64)]
    while len(found[-1]):
        before = found[-1] - 1
        before = before[before >= 0]
        found.append(before[kind[before] & (text[before] == byte)])
    return np.concatenate(found)


def _deal(text: np.ndarray, starts: np.ndarray) -> dict[int, list[np.ndarray]]:
    """The starts by their first byte, in unchanged order."""
    if not len(starts):
        return {}
    first = text[starts]
    order = np.argsort(first, kind="stable")
    first, starts = first[order], starts[order]
    cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
    return {int(text[part[0]]): [part] for part in np.split(starts, cuts)}


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, enough: np.ndarray | None = None) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and at ``b``, which differ, have in common.

    Where they share more than ``enough``, any count above it may come back.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, np.dtype("<u8"), padded, strides=(1,))
    out = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        differing = eight[a[open_] + out[open_]] ^ eight[b[open_] + out[open_]]
        low = differing & (~differing + np.uint64(1))
        out[open_] += np.where(differing == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
        open_ = open_[differing == 0]
        if enough is not None:
            open_ = open_[out[open_] <= enough[open_]]
    return out


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start, the suffix sorted just before it and how many bytes both share.

    Where the bytes before both are equal, the count is one less than that of the start before,
    so only the other starts are compared byte by byte. The first suffix shares none.
    """
    previous = np.empty(len(text), np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = order[0]
    at = np.arange(len(text))
    compared = (at == 0) | (previous == 0) | (text[at - 1] != text[previous - 1]) | (at == order[0])
    compared[1:] |= at[:-1] == order[0]
    starts = np.flatnonzero(compared)
    counts = np.zeros(len(text), np.int64)
    real = starts[starts != order[0]]
    counts[real] = common_prefix(text, real, previous[real])
    last = np.maximum.accumulate(np.where(compared, at, 0))
    return previous, counts[last] - (at - last)
