"""Suffix array by grouping, in linear steps and without recursive renaming.

First all suffixes are gathered into groups that share their Lyndon prefix: the
groups of first characters are processed in descending order, and the suffixes
that the pointers to the previous smaller suffix lead to are moved into new
groups behind their old ones. Then the array is filled from the front: each
finished suffix tells which suffix comes next in its neighbours' groups.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in ascending order."""
    n = len(text) + 1  # one more symbol than the text, below all others
    symbols = np.zeros(n, np.int64)
    symbols[:-1] = np.frombuffer(text, np.uint8)
    symbols[:-1] += 1
    order = np.argsort(symbols, kind="stable")
    firsts = np.searchsorted(symbols[order], symbols)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    members, group, place = order.tolist(), firsts.tolist(), place.tolist()
    size = np.bincount(firsts, minlength=n).tolist()  # by the first place of a group
    previous = _group_by_lyndon_prefix(members, group, place, size)
    return np.array(_fill(n, group, previous)[1:], np.int64)


def _group_by_lyndon_prefix(members: list[int], group: list[int], place: list[int], size: list[int]) -> list[int]:
    previous = [-1] * len(members)
    end = len(members)
    while end > 0:
        own = group[members[end - 1]]
        found: dict[int, int] = {}
        for i in sorted(members[own:end]) if end - own > 1 else (members[own],):
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                found[j] = found.get(j, 0) + 1
        end = own
        if not found:
            continue
        if len(found) > 1 and max(found.values()) > 1:
            levels: dict[int, list[int]] = {}
            for j, times in found.items():
                levels.setdefault(times, []).append(j)
            turns = [levels[t] for t in sorted(levels, reverse=True)]
        else:
            turns = [list(found)]
        for turn in turns:
            moved: dict[int, int] = {}
            for j in turn:  # swap to the end of the group
                old = group[j]
                taken = moved.get(old, 0) + 1
                moved[old] = taken
                to, at = old + size[old] - taken, place[j]
                other = members[to]
                members[to], members[at] = j, other
                place[j], place[other] = to, at
            for old, taken in moved.items():
                size[old] -= taken
                new = old + size[old]
                if new != old:
                    size[new] = taken
                    for k in range(new, new + taken):
                        group[members[k]] = new
                else:
                    size[old] = taken
    return previous


def _fill(n: int, group: list[int], previous: list[int]) -> list[int]:
    array = [-1] * n
    array[0] = n - 1
    free = list(range(n))  # next open place of each group
    done = bytearray(n)
    done[n - 1] = 1
    for i in range(n):
        j = array[i] - 1
        while j >= 0 and not done[j]:
            own = group[j]
            array[free[own]] = j
            free[own] += 1
            done[j] = 1
            j = previous[j]
    return array


def repeated_windows(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts`` the class of its ``length`` bytes: equal numbers for equal bytes."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    array = suffix_array(text)
    array = array[wanted[array]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    new = np.ones(len(array), np.int64)
    for at in range(1, len(array), 1 << 15):
        part = slice(at, at + (1 << 15))
        new[part] = (windows[array[part]] != windows[array[at - 1 : len(array) - 1][: 1 << 15]]).any(axis=1)
    classes = np.empty(len(text), np.int64)
    classes[array] = np.cumsum(new)
    return classes[starts]
