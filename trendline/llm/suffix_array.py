"""Suffix array of a sequence in linear time, by grouping Lyndon prefixes.

First, suffixes are grouped by their longest Lyndon prefix. Groups are visited
from the highest down; each member points to the nearest earlier suffix of a
lower group, and suffixes that get more pointers from a group move further up
within their own. Then one pass over the emerging order places every suffix,
following the same pointers, without renaming or recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (numbers from 0) in their order."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    text = np.asarray(text)
    order = np.argsort(text, kind="stable")
    symbols, begin = np.unique(text[order], return_index=True)
    members = [part.tolist() for part in np.split(order, begin[1:])]
    group = np.searchsorted(symbols, text).tolist()
    # The end of the text is the lowest suffix; it is its own group and has no list.
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    pointer = [0] * n
    visited = bytearray(n)

    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = own
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and visited[j]:
                j = pointer[j]
            pointer[i] = j
            visited[i] = 1
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        if times:
            moves: dict[tuple[int, int], list[int]] = {}
            for j, count in times.items():
                moves.setdefault((-count, group[j]), []).append(j)
            for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
                new = len(members)
                members.append(moved)
                for j in moved:
                    group[j] = new
                up = above[old]
                above.append(up)
                below.append(old)
                above[old] = new
                if up >= 0:
                    below[up] = new
        current = below[current]

    lowest = group[0]
    while below[lowest] >= 0:
        lowest = below[lowest]
    free = [0] * len(members)
    place = 0
    while lowest >= 0:
        free[lowest] = place
        place += len(members[lowest])
        lowest = above[lowest]

    out = [-1] * n
    placed = bytearray(n)
    at, j = -1, n - 1
    while True:
        while j >= 0 and not placed[j]:
            placed[j] = 1
            out[free[group[j]]] = j
            free[group[j]] += 1
            j = pointer[j]
        at += 1
        if at == n:
            return np.array(out)
        j = out[at] - 1
