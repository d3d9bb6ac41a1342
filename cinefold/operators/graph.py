"""Iterative algorithms on an undirected graph given as distinct edges ``(a, b)``.

Intermediate results are checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor failure to the work since the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cinefold.folders import ScratchSpace, materialize
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import find_hot_keys, find_hot_keys_per_key, lookup_join

# Adjacency lists longer than this are split into slices of roughly this size.
SLICE_SIZE = 2_000

_ITERATIONS_PER_CHECKPOINT = 5

# BFS prunes traversed edges at this interval so a long tail of small levels avoids full rescans.
_LEVELS_PER_PRUNING = 8


def _to_directed_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``(node, neighbour)`` in a single scan."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    return edges_df.select(inline(array(*directions)))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge, using any member as component id.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node is relabelled with the minimum-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes in expectation, so even a chain needs only a
    logarithmic number of passes, each over a smaller graph.
    """
    with ScratchSpace(edges_df.sparkSession) as scratch:
        leader_dfs = []
        while not (leader_dfs and edges_df.isEmpty()):
            leader_dfs.append(
                scratch.keep(choose_leaders(edges_df, seed=len(leader_dfs)))
            )
            edges_df = scratch.keep(contract_edges(edges_df, leader_dfs[-1]))
        return materialize(resolve_leaders(leader_dfs))


def resolve_leaders(leader_dfs: Sequence[DataFrame]) -> DataFrame:
    """Compose successive ``(node, leader)`` mappings into a final ``(node, component)`` mapping."""
    components_df = leader_dfs[-1].toDF("node", "component")
    for leaders_df in reversed(leader_dfs[:-1]):
        joined_df = lookup_join(
            leaders_df, components_df.toDF("leader", "component"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components_df


def choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, picking the minimum hash among each node and its neighbours."""

    def hash_node(node):
        return xxhash64(lit(seed), node)

    min_neighbour = min_by("neighbour", hash_node("neighbour")).alias("best")
    leader = when(hash_node("best") < hash_node("node"), col("best")).otherwise(
        col("node")
    )
    return (
        _to_directed_edges(edges_df)
        .groupBy("node")
        .agg(min_neighbour)
        .select("node", leader.alias("leader"))
    )


def contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Merge each node into its leader, dropping self-loops and duplicate edges."""
    hot_a, hot_b = find_hot_keys_per_key(edges_df, ["a", "b"])
    with_a_leader_df = lookup_join(
        edges_df, leaders_df.toDF("a", "one"), "a", hot=hot_a
    )
    return (
        lookup_join(with_a_leader_df, leaders_df.toDF("b", "other"), "b", hot=hot_b)
        .where(col("one") != col("other"))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .distinct()
    )


def hop_counts(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` with each reachable node's shortest distance from any source.

    Sources must be distinct. Uses breadth-first search: a level's neighbours are in the previous,
    same or next level, so only the last two levels are checked rather than the full visited set.
    """
    directed_df = _to_directed_edges(edges_df)
    hot_nodes = find_hot_keys(directed_df, "node")
    with ScratchSpace(edges_df.sparkSession) as scratch:
        levels = [scratch.keep(sources_df.select("node"))]
        while not levels[-1].isEmpty():
            frontier_edges_df = lookup_join(
                directed_df, levels[-1], "node", "left_semi", hot_nodes
            )
            candidates_df = frontier_edges_df.select(
                col("neighbour").alias("node")
            ).distinct()
            if len(levels) % _LEVELS_PER_PRUNING == 0:
                expanded_df = union_by_name(levels[-_LEVELS_PER_PRUNING:])
                directed_df = scratch.keep(
                    lookup_join(
                        directed_df, expanded_df, "node", "left_anti", hot_nodes
                    )
                )
            levels.append(
                scratch.keep(
                    candidates_df.join(union_by_name(levels[-2:]), "node", "left_anti")
                )
            )
        hop_dfs = (
            level_df.withColumn("hops", lit(hops))
            for hops, level_df in enumerate(levels)
        )
        return materialize(union_by_name(hop_dfs))


def page_rank(
    edges_df: DataFrame, iterations: int, restart: float, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Compute PageRank, returning ``(node, degree, score)`` for each node with an edge.

    Scores start at 1 and are updated to ``restart + (1 - restart) * sum(neighbour contributions)``.

    Adjacency lists are built once, and each iteration joins one contribution to each list.
    High-degree nodes are split into many short lists to spread the work across tasks.
    """
    num_slices = ceil(col("degree") / slice_size)
    with ScratchSpace(edges_df.sparkSession) as scratch:
        degrees_df = scratch.keep(
            _to_directed_edges(edges_df).groupBy("node").agg(count("*").alias("degree"))
        )
        hubs_df = degrees_df.where(col("degree") > slice_size)
        slice_id = zeroifnull(pmod(xxhash64("neighbour"), num_slices)).alias("slice")
        adjacency_df = scratch.keep(
            lookup_join(_to_directed_edges(edges_df), hubs_df, "node", "left")
            .groupBy("node", slice_id)
            .agg(collect_list("neighbour").alias("neighbours"))
        )
        scores_df = degrees_df.withColumn("score", lit(1.0))
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores_df = scratch.keep(scores_df)
            scores_df = _propagate_scores(scores_df, adjacency_df, num_slices, restart)
        return materialize(scores_df)


def _propagate_scores(
    scores_df: DataFrame, adjacency_df: DataFrame, num_slices: Column, restart: float
) -> DataFrame:
    """Run one PageRank iteration. Each neighbour contributes once, so the count is the degree."""
    contributions_df = scores_df.select(
        "node",
        explode(sequence(lit(0), num_slices - 1)).alias("slice"),
        (col("score") / col("degree")).alias("share"),
    )
    score = restart + (1 - restart) * F.sum("share")
    return (
        adjacency_df.join(contributions_df.hint("merge"), ["node", "slice"])
        .select(explode("neighbours").alias("node"), "share")
        .groupBy("node")
        .agg(count("*").alias("degree"), score.alias("score"))
    )
