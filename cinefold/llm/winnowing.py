"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) over a batch of hash sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cinefold.llm.words import RollingHashes, range_ids, concat_ranges

_LOW_32_BITS_MASK = (1 << 32) - 1


class Fingerprints(NamedTuple):
    """Selected n-grams, each with the span ``[start, end)`` of the windows that selected it."""

    sequence: np.ndarray
    value: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def winnow(
    hashes: RollingHashes, bounds: np.ndarray, gram: int, window: int
) -> Fingerprints:
    """Select the minimum-hash n-gram of length ``gram`` in each sliding window of size ``window``.

    Sequence ``s`` spans ``bounds[s]`` to ``bounds[s + 1]``. Ties go to the rightmost n-gram, so
    selection depends only on window content: identical windows select the same n-gram at the same
    offset. Adjacent windows usually select the same n-gram, which is returned only once.
    """
    ngram_hashes = hashes.of_length(gram)
    rolling_min = (ngram_hashes & ~_LOW_32_BITS_MASK) | (
        _LOW_32_BITS_MASK - np.arange(len(ngram_hashes))
    )
    span, ngrams_per_window = 1, window - gram + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step

    window_counts = np.maximum(np.diff(bounds) - window + 1, 0)
    starts = concat_ranges(bounds[:-1], window_counts)
    min_positions = _LOW_32_BITS_MASK - (rolling_min[starts] & _LOW_32_BITS_MASK)
    first_idx = np.flatnonzero(np.diff(min_positions, prepend=-1))
    last_idx = np.flatnonzero(np.diff(min_positions, append=-1))
    positions = min_positions[first_idx]
    return Fingerprints(
        range_ids(window_counts)[first_idx],
        ngram_hashes[positions],
        positions,
        starts[first_idx],
        starts[last_idx] + window,
    )
