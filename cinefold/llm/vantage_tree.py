"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints using Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CANDIDATES = 4


class Split(NamedTuple):
    """An internal node. Points within ``radius`` of ``vantage`` go ``inside``; leaves are ids."""

    vantage: np.int64
    radius: int
    inside: Split | int
    outside: Split | int


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def build_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[Split | int, list[np.ndarray]]:
    """Build a tree and return its root and each leaf's points. ``points`` must be distinct."""
    leaves = []

    def build_subtree(subset: np.ndarray) -> Split | int:
        if len(subset) <= leaf_size:
            leaves.append(subset)
            return len(leaves) - 1
        vantage, radius = _find_balanced_split(subset)
        is_inside = hamming_distance(subset, vantage) <= radius
        return Split(
            vantage,
            radius,
            build_subtree(subset[is_inside]),
            build_subtree(subset[~is_inside]),
        )

    return build_subtree(np.sort(points)), leaves


def _find_balanced_split(points: np.ndarray) -> tuple[np.int64, int]:
    candidates = points[:: -(-len(points) // _CANDIDATES)]
    cum_counts = [
        np.bincount(hamming_distance(points, vantage), minlength=65).cumsum()
        for vantage in candidates
    ]
    best_idx, radius = divmod(
        int(np.abs(2 * np.array(cum_counts) - len(points)).argmin()), 65
    )
    return candidates[best_idx], radius


def find_candidate_leaves(
    root: Split | int, queries: np.ndarray, reach: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(leaf id, query indices)`` for leaves that may hold a point within ``reach``.

    By the triangle inequality, the distances from a vantage point to a query and to its match
    differ by at most ``reach``. With ``reach=0``, each query is routed to exactly one leaf.
    """
    stack = [(root, np.arange(len(queries)))]
    while stack:
        node, query_indices = stack.pop()
        if not len(query_indices):
            continue
        if isinstance(node, Split):
            distance = hamming_distance(queries[query_indices], node.vantage)
            stack.append((node.inside, query_indices[distance <= node.radius + reach]))
            stack.append((node.outside, query_indices[distance > node.radius - reach]))
        else:
            yield node, query_indices
