"""Cluster near-duplicates using connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.folders import Materializer
from cinefold.llm.tasks import map_batches
from cinefold.operators.graph import choose_leaders, contract_edges, resolve_leaders
from cinefold.operators.skew import lookup_join

# Maximum number of edges a task merges at a time (16 MB).
EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


class DisjointSets:
    """Union-find over ``range(size)``. ``root`` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(self.root, grandparents := self.root[self.root]):
                self.root = grandparents


def spanning_edges(edge_batches: Iterable[Edges]) -> Edges:
    """Reduce the graph to one edge per node, pointing to the smallest node in its component."""

    def merge(buffer: list[Edges]) -> Edges:
        nodes, endpoint_indices = np.unique(np.hstack(buffer), return_inverse=True)
        sets = DisjointSets(len(nodes))
        sets.unite(*endpoint_indices.reshape(2, -1))
        return nodes, nodes[sets.root]

    buffer, unmerged_count = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
    for batch in edge_batches:
        buffer.append(batch)
        unmerged_count += len(batch[0])
        if unmerged_count >= EDGES_PER_TASK:
            buffer, unmerged_count = [merge(buffer)], 0
    return merge(buffer)


def label_components(
    nodes: DataFrame,
    edges: DataFrame,
    materialize: Materializer,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(node, least)``: each connected node and the minimum ``label`` in its component.

    ``nodes`` has a unique bigint ``node`` and a ``label``; ``edges`` is a materialized ``(a, b)``
    table. Distributed contraction shrinks the graph by a constant fraction per pass until at most
    ``edges_per_task`` edges remain for a final union-find pass.
    """
    leader_maps = []
    while edges.count() > edges_per_task:
        leader_maps.append(materialize(choose_leaders(edges, seed=len(leader_maps))))
        edges = materialize(contract_edges(edges, leader_maps[-1]))
    final_map = map_batches(
        edges.coalesce(1), _merge_edge_batches, "node bigint, leader bigint"
    )
    members = materialize(
        resolve_leaders([*leader_maps, final_map]).join(
            nodes.select("node", "label"), "node"
        )
    )
    min_labels = materialize(
        members.groupBy("component").agg(F.min("label").alias("least"))
    )
    return lookup_join(members, min_labels, "component").select("node", "least")


def _merge_edge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = ((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches)
    nodes, leaders = spanning_edges(edge_batches)
    yield pa.record_batch({"node": nodes, "leader": leaders})
