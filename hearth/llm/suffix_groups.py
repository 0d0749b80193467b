"""Suffix arrays in linear time, by groups of suffixes with the same Lyndon prefix.

Suffixes start in groups by their first symbol.  Groups are taken from the highest down.  For
each suffix of a group, the nearest earlier suffix of a lower group is extended by the group's
prefix, and so moves up within its own group.  In the end every group shares its longest Lyndon
prefix, and one pass over the order, from its lowest suffix up, puts each group in order.
"""

from __future__ import annotations


def _groups(text: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix the place where its group starts, and the nearest earlier suffix of a
    lower group (-1: none)."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, start, size, before = [0] * n, [0] * n, [0] * n, [-1] * n
    first = 0
    for i, s in enumerate(order):
        if text[s] != text[order[first]]:
            first = i
        place[s], start[s] = i, first
        size[first] += 1
    end = n
    while end:
        group = start[order[end - 1]]
        times: dict[int, int] = {}
        for s in sorted(order[group:end]):
            p = s - 1
            while p >= 0 and start[p] > group:
                p = before[p]
            if p >= 0 and start[p] == group:
                p = before[p]
            before[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        end = group
        if not times:
            continue
        for most in sorted(set(times.values()), reverse=True):
            moved = [p for p, k in times.items() if k == most]
            for p in moved:  # to the back of its group, which then ends before it
                g = start[p]
                size[g] -= 1
                back, i = g + size[g], place[p]
                q = order[back]
                order[i], order[back] = q, p
                place[q], place[p] = i, back
            own = [start[p] + size[start[p]] for p in moved]
            for p, g in zip(moved, own):
                start[p] = g
                size[g] += 1
    return start, before


def suffix_array(text: list[int]) -> list[int]:
    """The suffixes of ``text`` (symbols from 1 up) in order."""
    start, before = _groups([*text, 0])
    n = len(start)
    free, out, done = list(range(n)), [-1] * n, bytearray(n)
    out[0], done[n - 1] = n - 1, 1
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not done[s]:
            g = start[s]
            out[free[g]] = s
            free[g] += 1
            done[s] = 1
            s = before[s]
    return out[1:]
