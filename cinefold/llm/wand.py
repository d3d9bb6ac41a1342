"""An inverted index with batched block-max WAND search (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cinefold.llm.words import range_ids, concat_ranges

BLOCK_SIZE = 32

# Bits per term in the membership filter. Most query terms are not indexed, so reject them early.
_FILTER_SPARSITY = 8


class InvertedIndex:
    """Per-term posting lists of ``(item, impact)``, with the maximum impact stored per block.

    Terms are 64-bit hashes, item ids are zero-based, and impacts are integers so sums are exact.
    Each list ends with a sentinel posting past the last item, where exhausted cursors stop.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        self._terms, list_ids = np.unique(terms, return_inverse=True)
        self._end = int(items.max(initial=0)) + 1
        all_list_ids = np.arange(len(self._terms))
        keys = np.append(self._key(list_ids, items), self._key(all_list_ids, self._end))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros_like(all_list_ids))[order]
        self._items = self._keys % (self._end + 1)

        self._heads = self._seek(all_list_ids, 0)
        self._list_maxima = np.maximum.reduceat(self._impacts, self._heads)
        block_counts = -(-np.diff(self._heads, append=len(keys)) // block_size)
        block_starts = (
            self._heads[range_ids(block_counts)]
            + concat_ranges(0, block_counts) * block_size
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

        self._filter = np.zeros(
            1 << (_FILTER_SPARSITY * len(self._terms)).bit_length(), np.bool_
        )
        self._filter[self._terms & (len(self._filter) - 1)] = True

    def lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the indexed ``terms`` and their posting list ids."""
        candidates = np.flatnonzero(self._filter[terms & (len(self._filter) - 1)])
        list_ids = np.searchsorted(self._terms, terms[candidates])
        is_indexed = self._terms.take(list_ids, mode="clip") == terms[candidates]
        return candidates[is_indexed], list_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each ``(query, item, score)`` whose total impact is at least ``threshold`` (> 0).

        Query ``query_ids[i]`` contains the term of list ``list_ids[i]``; duplicates are ignored.
        Each query has one cursor per term, and each iteration advances all queries by one step.
        """
        cursors = np.sort(query_ids.astype(np.int64) << 32 | list_ids)
        query_ids, list_ids = np.divmod(
            cursors[np.diff(cursors, prepend=-1) > 0], 1 << 32
        )
        items = self._items[self._heads[list_ids]]
        while len(query_ids):
            order = np.argsort(query_ids * (self._end + 1) + items)
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            items = items[order]
            query_starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
            query_idx = range_ids(np.diff(query_starts, append=len(query_ids)))

            # The pivot is the first item whose cumulative score upper bound reaches the threshold.
            max_impacts = self._list_maxima[list_ids]
            upper_bounds = np.cumsum(max_impacts)
            upper_bounds -= (upper_bounds - max_impacts)[query_starts][query_idx]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, items, self._end), query_starts
            )
            to_advance = np.flatnonzero(
                (items <= pivots[query_idx]) & (pivots[query_idx] < self._end)
            )
            scores, targets = self._judge(
                list_ids[to_advance], query_idx[to_advance], pivots, threshold
            )
            is_match = scores >= threshold
            yield from zip(
                query_ids[query_starts][is_match], pivots[is_match], scores[is_match]
            )

            next_items = np.minimum.reduceat(
                np.where(items > pivots[query_idx], items, self._end), query_starts
            )
            targets = np.minimum(targets, next_items)
            items[to_advance] = self._items[
                self._seek(list_ids[to_advance], targets[query_idx[to_advance]])
            ]
            is_active = (items < self._end) & (pivots[query_idx] < self._end)
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            items = items[is_active]

    def _judge(
        self,
        list_ids: np.ndarray,
        query_idx: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's pivot score and the next item to seek to.

        The cursor of ``list_ids[i]`` is at or before the pivot of query ``query_idx[i]``. Postings
        are read only if the summed block maxima at the pivot reach the threshold. Otherwise the
        score is 0 and the search resumes after whichever of those blocks ends first.
        """
        keys = self._key(list_ids, pivots[query_idx])
        block_ids = np.searchsorted(self._block_last_keys, keys)
        is_candidate = (
            np.bincount(query_idx, self._block_maxima[block_ids], len(pivots))
            >= threshold
        )
        skip_targets = np.full(len(pivots), self._end)
        np.minimum.at(
            skip_targets,
            query_idx,
            self._block_last_keys[block_ids] % (self._end + 1) + 1,
        )

        keys = keys[is_candidate[query_idx]]
        query_idx = query_idx[is_candidate[query_idx]]
        postings = np.searchsorted(self._keys, keys)
        impacts = np.where(self._keys[postings] == keys, self._impacts[postings], 0)
        scores = np.bincount(query_idx, impacts, len(pivots)).astype(np.int64)
        return scores, np.where(is_candidate, pivots + 1, skip_targets)

    def _key(self, list_ids: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return list_ids * (self._end + 1) + items

    def _seek(self, list_ids: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        """Return the index of each list's first posting at or after its target item."""
        return np.searchsorted(self._keys, self._key(list_ids, items))
