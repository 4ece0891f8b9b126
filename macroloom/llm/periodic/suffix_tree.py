"""Constant-time longest common extension queries using a suffix tree.

The common prefix length of two suffixes is the depth of their leaves' lowest common ancestor. That
ancestor is the shallowest node between the leaves on an Euler tour (Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_END = -1


class SuffixTree:
    """Suffix tree over a sequence of non-negative integers.

    `ranks` holds the lexicographic rank of each suffix, including the empty one.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        tour, leaves, suffixes = _euler_tour(*_ukkonen([*symbols, _END]))
        self.ranks = np.argsort(suffixes)
        # Sparse table: row k holds the minimum tour depth from each leaf to the 2^k-th leaf after it.
        self._shallowest = np.empty((len(leaves).bit_length(), len(leaves)), np.int32)
        self._shallowest[0] = np.minimum.reduceat(tour, leaves)
        for k in range(1, len(self._shallowest)):
            previous_row = self._shallowest[k - 1]
            step = 1 << (k - 1)
            np.minimum(
                previous_row[:-step],
                previous_row[step:],
                out=self._shallowest[k, :-step],
            )

    def common_extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        first_ranks = self.ranks[first]
        second_ranks = self.ranks[second]
        low = np.minimum(first_ranks, second_ranks)
        high = np.maximum(first_ranks, second_ranks)
        k = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._shallowest[k, low], self._shallowest[k, high - (1 << k)]
        )


def _ukkonen(text: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Return each internal node's children by first symbol, and its string depth (Ukkonen, 1995).

    Node 0 is the root, and the leaf for the suffix at `i` is encoded as `~i`.
    """
    # A node's path label, read from the root, occurs in the text at `label_starts[node]`.
    children = [{}]
    depths = [0]
    label_starts = [0]
    suffix_links = [0]
    node = suffix = 0
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while suffix <= end:
            length = end - suffix
            child = children[node].get(text[suffix + depths[node]], 0)
            while child > 0 and depths[child] <= length:
                node = child
                child = children[node].get(text[suffix + depths[node]], 0)
            if unlinked_node:
                suffix_links[unlinked_node] = (
                    node if depths[node] == length else len(depths)
                )
                unlinked_node = 0
            if not child:
                children[node][symbol] = ~suffix
            else:
                label_start = label_starts[child] if child > 0 else ~child
                if text[label_start + length] == symbol:
                    break
                unlinked_node = children[node][text[suffix + depths[node]]] = len(
                    depths
                )
                children.append({text[label_start + length]: child, symbol: ~suffix})
                depths.append(length)
                label_starts.append(label_start)
                suffix_links.append(0)
            node, suffix = suffix_links[node], suffix + 1
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int]
) -> tuple[list[int], ...]:
    """Return the depth at each internal node visit, and each leaf's tour index and suffix start."""
    tour, leaves, suffixes = [], [], []
    stack = [(0, iter(sorted(children[0].items())))]
    while stack:
        depth, unvisited = stack[-1]
        tour.append(depth)
        for _, child in unvisited:
            if child > 0:
                stack.append((depths[child], iter(sorted(children[child].items()))))
                break
            leaves.append(len(tour))
            suffixes.append(~child)
            tour.append(depth)
        else:
            stack.pop()
    return tour, leaves, suffixes
