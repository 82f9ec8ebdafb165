"""Suffix trees of integer sequences, and the longest common extension of two places in constant time."""

from __future__ import annotations

from array import array

import numpy as np


def _tree(symbols: list[int]) -> tuple[array, array, array, list[dict[int, int] | None]]:
    """Ukkonen's suffix tree: first and last symbol of each node's edge, start of its suffix, children.

    The last symbol must occur only once. Node 0 is the root, leaves have None
    for children.
    """
    size = len(symbols)
    first, last, link, suffix = array("i", [0]), array("i", [0]), array("i", [0]), array("i", [-1])
    children: list[dict[int, int] | None] = [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        split = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            branches = children[node]
            child = branches.get(symbols[edge])
            if child is None:
                branches[symbol] = len(first)
                if split:
                    link[split] = node
                    split = 0
            else:
                begin = first[child]
                if last[child] < size:  # an inner node's edge has a fixed end
                    whole = last[child] - begin
                    if length >= whole:
                        node, edge, length = child, edge + whole, length - whole
                        continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if split:
                        link[split] = node
                    break
                inner = len(first)
                first.append(begin)
                last.append(begin + length)
                link.append(0)
                suffix.append(-1)
                children.append({symbols[begin + length]: child, symbol: inner + 1})
                branches[symbols[begin]] = inner
                first[child] = begin + length
                if split:
                    link[split] = inner
                split = inner
            first.append(i)
            last.append(size)
            link.append(0)
            suffix.append(i - waiting + 1)
            children.append(None)
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return first, last, suffix, children


class Extensions:
    """How far the suffixes of a sequence agree.

    An Euler tour through the suffix tree meets the leaves in the order of their
    suffixes. The lowest node that it visits between two leaves is their lowest
    common ancestor, whose depth is the length on which both suffixes agree; a
    sparse table of minima gives it in constant time. ``rank`` is the place of
    each suffix in that order.
    """

    def __init__(self, symbols: list[int]):
        first, last, suffix, children = _tree(symbols)
        order, shared = array("i"), array("i")
        stack = [(0, 0, 0)]  # node, its depth, lowest depth since the last leaf
        while stack:
            node, depth, low = stack.pop()
            branches = children[node]
            if branches is None:
                order.append(suffix[node])
                shared.append(low)
                continue
            ways = sorted(branches.items(), reverse=True)
            stack += [(child, depth + last[child] - first[child], depth) for _, child in ways[:-1]]
            child = ways[-1][1]
            stack.append((child, depth + last[child] - first[child], low))
        self.rank = np.empty(len(symbols), np.int32)
        self.rank[np.frombuffer(order, np.int32)] = np.arange(len(symbols), dtype=np.int32)
        self.least = [np.frombuffer(shared, np.int32)]
        step = 1
        while 2 * step <= len(symbols):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length on which the suffixes from ``a`` and from ``b`` agree; the places of a pair differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for n in np.unique(level):
            at = np.flatnonzero(level == n)
            found[at] = np.minimum(self.least[n][low[at]], self.least[n][high[at] - (1 << n)])
        return found
