"""Suffix trees of number sequences, built left to right, with constant-time longest common extensions."""

from __future__ import annotations

import numpy as np


def _ukkonen(codes: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """The suffix tree of ``codes``, whose last element must be unique.

    Returns the children by ``node * base + first code``, each node's edge as
    start and end in ``codes`` (end -1: to the end, so the node is a leaf),
    and ``base``.  Node 0 is the root.
    """
    base = max(codes) + 1
    child: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node, edge, length, todo = 0, 0, 0, 0
    for i, code in enumerate(codes):
        todo += 1
        last = 0
        while todo:
            if not length:
                edge = i
            key = node * base + codes[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                end.append(-1)
                link.append(0)
                if last:
                    link[last] = node
                    last = 0
            else:
                at, stop = start[below], end[below]
                span = (i + 1 if stop < 0 else stop) - at
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if codes[at + length] == code:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle = len(start)
                child[key] = middle
                child[middle * base + codes[at + length]] = below
                child[middle * base + code] = middle + 1
                start += (at, i)
                end += (at + length, -1)
                link += (0, 0)
                start[below] = at + length
                if last:
                    link[last] = middle
                last = middle
            todo -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - todo + 1
    return child, start, end, base


class CommonExtensions:
    """How far two suffixes of a sequence of positive numbers agree.

    The Euler tour of the suffix tree is kept as the suffixes in the order of
    its leaves and the shallowest depth between neighbours.  The depth of the
    lowest common ancestor of two leaves is then a range minimum, looked up in
    two overlapping ranges of a power of two.  ``rank`` is each suffix's place
    in the order, a suffix coming before those that continue it.
    """

    def __init__(self, codes: np.ndarray):
        text = [*codes.tolist(), 0]
        size = len(text)
        child, start, end, base = _ukkonen(text)
        below: list[list[int]] = [[] for _ in start]
        for key in sorted(child, reverse=True):
            below[key // base].append(child[key])
        order, shared, lowest = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:
                # Back at an inner node between two of its children.
                lowest = min(lowest, depth)
            elif end[node] < 0:
                order.append(start[node] - depth)
                shared.append(lowest)
                lowest = size
            else:
                depth += end[node] - start[node]
                for i, under in enumerate(below[node]):
                    if i:
                        stack.append((-1, depth))
                    stack.append((under, depth))
        self.size = size - 1
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        self.ranges = [np.array(shared, np.int32)]
        while (step := 1 << (len(self.ranges) - 1)) * 2 <= size:
            self.ranges.append(np.minimum(self.ranges[-1][:-step], self.ranges[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different positions, the number of equal elements from there on."""
        one, two = self.rank[a], self.rank[b]
        low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.ranges[k][low[here]], self.ranges[k][high[here] - (1 << int(k))])
        return out
