"""A subtree of a word-level suffix tree, built from one group of suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cinefold.llm.words import CASE_SENSITIVE, Words, range_ids, concat_ranges


class Subtree:
    """A compact trie of word sequences, as sorted leaves and a longest common prefix (LCP) array.

    This is the enhanced-suffix-array form of a suffix tree (Abouelhoda, Kurtz and Ohlebusch, 2004):
    an internal node of depth ``d`` is a maximal run of leaves in which adjacent leaves share a
    prefix of at least ``d`` words. Words are compared exactly, not by hash.
    """

    def __init__(self, sequences: pa.Array, backwards: bool = False):
        words = Words.of(sequences, CASE_SENSITIVE)
        leaf_idx = range_ids(words.counts)
        depths = concat_ranges(0, words.counts)
        if backwards:
            depths = words.counts[leaf_idx] - 1 - depths
        # Pad each path with a unique sentinel so that any two paths differ at some position.
        sentinels = -1 - np.arange(len(sequences), dtype=np.int32)
        paths = np.repeat(sentinels[:, None], words.counts.max() + 1, axis=1)
        paths[leaf_idx, depths] = words.vocabulary()[1]

        self._leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        sorted_paths = paths[self._leaves]
        self._parting_depths = (sorted_paths[1:] != sorted_paths[:-1]).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least ``depth`` words deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._parting_depths < depth)
        return node_ids
