"""Suffix arrays in linear time by grouping suffixes, without sorting a renamed text recursively.

A suffix belongs to the group of its Lyndon prefix: the symbols before the next smaller suffix. Groups start out as the
suffixes of equal first symbol and are processed from the largest down. Each suffix of a finished group points to the
closest suffix before it in a smaller group, whose prefix grows by that of the finished group; so it moves to a new
group right above its old one, the higher the more suffixes point to it. After that, one pass over the array from the
smallest suffix on puts each suffix in its place within its group.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order. The last symbol must be smaller than all others."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    firsts = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
    sizes = np.diff(firsts, append=n)
    group_of = np.empty(n, np.int64)  # a group is named by its first place in the order
    group_of[by_symbol] = np.repeat(firsts, sizes)
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)
    ends = dict(zip(firsts.tolist(), (firsts + sizes).tolist(), strict=True))
    order, group, place = by_symbol.tolist(), group_of.tolist(), place.tolist()
    smaller = _group_by_lyndon_prefix(order, group, place, ends)
    return np.array(_ordered(group, smaller), np.int64)


def _group_by_lyndon_prefix(order: list[int], group: list[int], place: list[int], ends: dict[int, int]) -> list[int]:
    """Refine the groups in place; returns each suffix's pointer to the previous suffix of a smaller group, or -1."""
    smaller = [-1] * len(order)
    end = len(order)
    while end:
        first = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[first:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= first:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        by_count: dict[int, list[int]] = {}
        for suffix, count in pointed.items():
            by_count.setdefault(count, []).append(suffix)
        for count in sorted(by_count, reverse=True):
            _move_up(by_count[count], order, group, place, ends)
        end = first
    return smaller


def _move_up(suffixes: list[int], order: list[int], group: list[int], place: list[int], ends: dict[int, int]) -> None:
    """Take the suffixes out of their groups; those of one group form a new group right above it."""
    old_ends: dict[int, int] = {}
    for suffix in suffixes:
        own = group[suffix]
        end = ends[own]
        old_ends.setdefault(own, end)
        ends[own] = end = end - 1
        other, at = order[end], place[suffix]
        order[at], place[other] = other, at
        order[end], place[suffix] = suffix, end
    new = {own: ends[own] for own in old_ends}
    for suffix in suffixes:
        group[suffix] = new[group[suffix]]
    for own, end in old_ends.items():
        ends[new[own]] = end


def _ordered(group: list[int], smaller: list[int]) -> list[int]:
    """Place the suffixes: the one before each placed suffix, and those its pointers lead to, are next in their groups."""
    n = len(group)
    array = [-1] * n
    array[0] = n - 1
    free = list(range(n))  # by group, its next free place
    is_placed = bytearray(n)
    is_placed[n - 1] = 1
    for at in range(n):
        suffix = array[at] - 1
        while suffix >= 0 and not is_placed[suffix]:
            own = group[suffix]
            array[free[own]] = suffix
            free[own] += 1
            is_placed[suffix] = 1
            suffix = smaller[suffix]
    return array
