"""Partition vectors into tiles along their principal axes and find similar pairs across tiles."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Dot products are accumulated over the first 16 axes, then 32, 64 and so on up to all fitted axes.
_FIRST_AXES = 16
_MAX_AXES = 256

_SAMPLE_PER_CELL = 8

# Vectors per block on each side of a comparison, sized so their dot products fit in the CPU cache.
_BLOCK_SIZE = 512

# Bounds are computed in single precision, so they are relaxed by far more than its rounding error.
_TOLERANCE = 1e-4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, preserving cosines and keeping squares finite."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class TileLayout:
    """Partitioning scheme that assigns vectors of the same dimension to tiles.

    ``axes`` holds orthonormal columns in descending order of variance. The space spanned by the
    leading axes is partitioned into boxes bounded by ``lows`` and ``highs``, and box ``c`` is
    salted across ``slices[c]`` tiles.
    """

    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    slices: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, tile_size: int) -> TileLayout:
        """Fit tiles of about ``tile_size`` for ``total`` vectors. The sample may be empty."""
        axes = np.empty((sample.shape[1], 0))
        points = l2_normalize(sample)
        if len(points):
            principal_axes = np.linalg.svd(
                points - points.mean(axis=0), full_matrices=False
            ).Vh
            axes = principal_axes[: min(_MAX_AXES, math.ceil(sample.shape[1] / 2))].T
        projected = points @ axes[:, :_FIRST_AXES]
        sample_weight = total / max(1, len(points))
        unbounded = np.full(projected.shape[1], np.inf)
        max_points = max(_SAMPLE_PER_CELL, tile_size / sample_weight)
        lows, highs, counts = zip(
            *_split_boxes(projected, -unbounded, unbounded, max_points)
        )
        tiles_per_box = np.ceil(
            np.maximum(counts, 1) * sample_weight / tile_size
        ).astype(np.int64)
        return cls(axes, np.array(lows), np.array(highs), tiles_per_box)

    @property
    def tiles(self) -> int:
        return int(self.slices.sum())

    def meetings(
        self, vectors: np.ndarray, salts: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (candidate rows, their assigned tiles, target tile) for each tile they may match."""
        projected = l2_normalize(vectors) @ self.axes[:, :_FIRST_AXES]
        tile_offsets = np.cumsum(self.slices) - self.slices
        box_ids = np.zeros(len(vectors), np.int64)
        for box_id, (low, high) in enumerate(zip(self.lows, self.highs)):
            box_ids[((low <= projected) & (projected < high)).all(axis=1)] = box_id
        source_tiles = tile_offsets[box_ids] + salts % self.slices[box_ids]
        for low, high, offset, num_tiles in zip(
            self.lows, self.highs, tile_offsets, self.slices
        ):
            squared_distance = np.square(projected - projected.clip(low, high)).sum(
                axis=1
            )
            candidates = np.flatnonzero(
                1 - squared_distance / 2 >= threshold - _TOLERANCE
            )
            if len(candidates):
                yield from (
                    (candidates, source_tiles[candidates], tile)
                    for tile in range(offset, offset + num_tiles)
                )


def _split_boxes(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, max_points: float
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Split a box on its highest-variance axis until each part has at most ``max_points`` points."""
    if len(points) > max_points:
        axis = points.var(axis=0).argmax()
        pivot = points[:, axis].mean()
        is_below = points[:, axis] < pivot
        axis_mask = np.arange(len(low)) == axis
        if is_below.any() and not is_below.all():
            yield from _split_boxes(
                points[is_below], low, np.where(axis_mask, pivot, high), max_points
            )
            yield from _split_boxes(
                points[~is_below], np.where(axis_mask, pivot, low), high, max_points
            )
            return
    yield low, high, len(points)


class Tile:
    """Vectors with their projections onto each group of axes and the residual norm after each."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.vectors = rescale_vectors(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        projected = self.vectors @ axes / self.norms[:, None]
        num_axes = axes.shape[1]
        stage_bounds = sorted(
            {
                0,
                *(
                    min(_FIRST_AXES << step, num_axes)
                    for step in range(num_axes.bit_length())
                ),
            }
        )
        self.stages = [
            (
                projected[:, start:end].astype(np.float32),
                _suffix_norms(projected[:, :end]),
            )
            for start, end in itertools.pairwise(stage_bounds)
        ]

    def blocks(self) -> list[np.ndarray]:
        count = len(self.vectors)
        return [
            np.arange(start, min(start + _BLOCK_SIZE, count))
            for start in range(0, count, _BLOCK_SIZE)
        ]


def _suffix_norms(prefixes: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 1 - np.square(prefixes).sum(axis=1))).astype(
        np.float32
    )


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices of ``left`` and ``right``, and a mask of pairs that reach ``threshold``.

    By Cauchy-Schwarz, the remaining axes add at most the product of the suffix norms. A row is
    pruned once none of its pairs can reach the threshold, and a block exits early when no rows
    remain. The remaining candidates are verified in double precision on the unprojected vectors.
    When a tile is compared with itself, each pair is reported once.
    """
    for rows, columns in itertools.product(left.blocks(), right.blocks()):
        if left is right and rows[0] > columns[0]:
            continue
        partial_dots = np.float32(0)
        for (left_coords, left_residual), (right_coords, right_residual) in zip(
            left.stages, right.stages
        ):
            partial_dots = partial_dots + left_coords[rows] @ right_coords[columns].T
            is_candidate = (
                partial_dots + np.outer(left_residual[rows], right_residual[columns])
                >= threshold - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                break
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_dots = partial_dots[row_mask][:, column_mask]
        else:
            dot_products = left.vectors[rows] @ right.vectors[columns].T
            is_linked = (
                dot_products / np.outer(left.norms[rows], right.norms[columns])
                >= threshold
            )
            yield rows, columns, (
                is_linked & (rows[:, None] < columns) if left is right else is_linked
            )
