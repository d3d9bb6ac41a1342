"""Pack document pieces into training sequences with bulk-synchronous best-fit bin packing.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (a sequence's remaining
capacity) that fits it. Each superstep runs this successor search for all pieces in parallel.

1. Pending pieces and open gaps are range-sorted together by descending size.
2. A sweep in that order pushes each gap onto a stack, and each piece pops the top one, which is the
   tightest available fit. The stack is implicit: its depth is computed as a prefix sum.
3. Pieces competing for the same gap get different depths according to their rank. Each piece is
   matched with the preceding gap at its own depth, so no two pieces get the same one.
4. Gaps shrink by the size of their assigned pieces. Unmatched pieces move to the next superstep.

Every superstep places all pieces in the largest size class, and most classes span a factor of two,
so the number of supersteps scales with the logarithm of the capacity rather than the data size.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cinefold.folders import Materializer, materialize
from cinefold.llm.documents import unique_column_name
from cinefold.llm.prefix_sums import with_prefix_sums
from cinefold.llm.tasks import workspace
from cinefold.operators.combine import union_by_name

# Each state row is a pending piece (null sequence_id), a gap (null item), or a newly placed piece
# (the only kind with a non-null offset).
_STATE_COLUMNS = ("item", "sequence_id", "size", "offset")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    The total ``length`` of a sequence never exceeds ``capacity``. Raises ``ValueError`` if a length
    is null, below 1 or above ``capacity``; ``token_pieces`` never produces such lengths. Every row
    is placed, including duplicates, and pieces of equal length are placed in input order. Empty
    input gives empty output. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    other columns pass through.
    """
    spark = pieces.sparkSession
    item_column = unique_column_name(pieces, "item")
    with workspace(spark) as scratch:
        pieces = pieces.drop("sequence_id", "offset")
        indexed_pieces = materialize(
            pieces.withColumn(item_column, monotonically_increasing_id())
        )
        state = indexed_pieces.select(
            _state_row(item=col(item_column), size=col("length")).alias("row")
        )
        state = state.select("row.*")
        placed_dfs, num_sequences = [state.limit(0)], 0
        while step := _Superstep.plan(state, capacity):
            new_sequences = spark.range(
                num_sequences, num_sequences + step.new_sequences
            ).toDF("sequence_id")
            num_sequences += step.new_sequences
            state = state.unionByName(
                new_sequences.withColumn("size", lit(capacity)), True
            )
            next_state = scratch.keep(
                _update_gaps(
                    _match_pieces_to_slots(step.events(state), scratch.keep), capacity
                )
            )
            placed_dfs.append(next_state.where("offset IS NOT NULL"))
            state = next_state.where("offset IS NULL")
        assignments = materialize(
            union_by_name(placed_dfs)
            .drop("size")
            .withColumnRenamed("item", item_column)
        )
    return indexed_pieces.join(assignments.hint("merge"), item_column).drop(item_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``token_pieces`` into ``(sequence_id, ids, offsets, doc_ids)`` rows."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


@dataclass(frozen=True)
class _Superstep:
    """Parameters shared by all tasks in a sweep, derived from piece and gap size histograms."""

    shortest: int
    longest: int
    new_sequences: int
    most_slots: int

    @classmethod
    def plan(cls, state: DataFrame, capacity: int) -> _Superstep | None:
        """Plan the next superstep, or return None if no pieces are pending."""
        valid_size = when(col("size").between(1, capacity), col("size"))
        piece_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in (
            state.groupBy(isnull("item"), valid_size).count().collect()
        ):
            if size is None:
                raise ValueError(
                    f"{count} pieces do not have a length from 1 to {capacity}"
                )
            counts[int(is_gap), size] = count
        if not piece_counts.any():
            return None
        shortest, longest = map(int, np.flatnonzero(piece_counts)[[0, -1]])
        new_sequences = _sequences_needed(piece_counts, gap_counts, longest)
        gap_counts[capacity] += new_sequences
        slots_per_gap = np.arange(capacity + 1) // longest
        max_slots = bisect.bisect_left(
            range(capacity),
            piece_counts.sum(),
            key=lambda limit: gap_counts @ np.minimum(slots_per_gap, limit),
        )
        return cls(shortest, longest, new_sequences, max_slots)

    def events(self, state: DataFrame) -> DataFrame:
        """Return the sweep events: one per pending piece and one per ``slot`` of each usable gap.

        A gap is usable if any pending piece fits in it. A gap that fits several of the longest
        pieces can accept that many pieces of any length at once. Slots per gap are capped at the
        number needed to cover all pending pieces.
        """
        slots_per_gap = least(floor(col("size") / self.longest), lit(self.most_slots))
        num_slots = when(isnull("item"), greatest(slots_per_gap, lit(1))).otherwise(1)
        usable = state.where(col("size") >= self.shortest).drop("offset")
        return usable.withColumn("slot", explode(sequence(lit(1), num_slots)))


def _sequences_needed(
    piece_counts: np.ndarray, gap_counts: np.ndarray, longest: int
) -> int:
    """Return the minimum number of new sequences needed to place the largest size class.

    For each length in the class, pieces at least that long must fit in gaps at least that large, by
    both token count and piece count. Shorter pieces do not open sequences because they may fit in
    the remaining space.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    pieces_per_sequence = capacity // longest
    next_class_max = capacity // (
        pieces_per_sequence + 1 if pieces_per_sequence < 4 else 2 * pieces_per_sequence
    )
    needed = 0
    for length in sizes[(sizes > next_class_max) & (piece_counts > 0)]:
        tail_pieces = piece_counts[length:]
        tail_gaps = gap_counts[length:]
        tail_sizes = sizes[length:]
        needed_by_tokens = -((tail_gaps - tail_pieces) @ tail_sizes // capacity)
        needed_by_count = -(
            (tail_gaps @ (tail_sizes // length) - tail_pieces.sum())
            // (capacity // length)
        )
        needed = max(needed, needed_by_tokens, needed_by_count)
    return int(needed)


def _match_pieces_to_slots(events: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``(sequence_id, slot, room, item, size)`` for each slot and its matched piece, if any.
    Unmatched pieces are also returned, with null ``sequence_id``, ``slot`` and ``room``.

    At a given stack depth, slots and pieces alternate and each size occurs at most once per kind.
    Each window partition therefore has at most twice as many rows as a sequence has tokens,
    regardless of how many pieces have the same length.
    """
    is_slot = isnull("item")
    order_by = [desc("size"), "item", "sequence_id", "slot"]
    events_with_depth = with_prefix_sums(
        events, order_by, materializer, stacked=when(is_slot, 1).otherwise(-1)
    )
    depth_window = Window.partitionBy(col("stacked") + is_slot.cast("int")).orderBy(
        *order_by
    )
    piece = struct("item", "size")
    paired = events_with_depth.withColumns(
        {
            "piece": when(is_slot, lead(piece).over(depth_window)).otherwise(piece),
            "rank": row_number().over(depth_window),
        }
    )
    return paired.where(is_slot | (col("rank") == 1)).select(
        "sequence_id", "slot", when(is_slot, col("size")).alias("room"), "piece.*"
    )


def _update_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: placed pieces, pending pieces and the remaining gaps."""
    unmatched_item = when(isnull("sequence_id"), col("item"))
    sequence_window = Window.partitionBy("sequence_id", unmatched_item).orderBy("slot")
    with_remaining = matches.withColumns(
        {
            "rest": col("room") - F.sum(zeroifnull("size")).over(sequence_window),
            "is_last": isnull(lead("slot").over(sequence_window)),
        }
    )
    offset = (capacity - col("rest") - col("size")).alias("offset")
    piece = struct("item", "sequence_id", "size", offset)
    gap = _state_row(sequence_id=col("sequence_id"), size=col("rest"))
    rows = array(
        when(isnotnull("item"), piece), when(col("is_last") & (col("rest") > 0), gap)
    )
    return with_remaining.select(inline(array_compact(rows)))


def _state_row(**fields: Column) -> Column:
    return struct(
        *(
            fields.get(name, lit(None)).cast("bigint").alias(name)
            for name in _STATE_COLUMNS
        )
    )
