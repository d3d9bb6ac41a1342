"""Find near-duplicate embeddings with a tiled all-pairs cosine similarity search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cinefold.folders import materialize
from cinefold.llm.components import DisjointSets, label_components
from cinefold.llm.embedding_tiles import TileLayout, Tile, find_similar_pairs
from cinefold.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    workspace,
)
from cinefold.operators.skew import lookup_join

SIMILARITY_THRESHOLD = 0.95

# Maximum number of scalar values per tile. Each task holds two tiles in memory.
TILE_VALUES = 2_000_000

# Maximum vectors and scalar values in the sample used to fit axes and tiles. The sample only
# affects how early comparisons are pruned, never which links are found.
_SAMPLE_VECTORS = 4_096
_SAMPLE_VALUES = 4_000_000


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the
    connected component, and ``kept`` flags the row with that id. The search is exact. Identical
    vectors are deduplicated and weighted by their count, and each tile pair emits link counts and a
    spanning forest instead of every matching pair. A vector skips tiles that are too far away along
    the leading principal axes. The less variance those axes explain, the closer the cost gets to
    quadratic in the number of distinct vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows count as separate vectors. Rows
    with a null id can be linked but are never kept, and a component with only null ids has a null
    ``component_id``. Other columns are ignored. Empty input produces empty output.
    """
    is_valid = _is_valid_vector(col("embedding"))
    digest = struct(
        *(xxhash64(lit(field), "embedding").alias(field) for field in ("hi", "lo"))
    )
    digests_df = materialize(
        vectors_df.select("vec_id", when(is_valid, digest).alias("digest"))
    )
    with workspace(vectors_df.sparkSession) as scratch:
        nodes_df = scratch.keep(
            vectors_df.where(is_valid)
            .groupBy("embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("label"))
            .withColumns({"node": monotonically_increasing_id(), "digest": digest})
        )
        links_df = scratch.keep(
            _TilePairSearch(_fit_layouts(nodes_df, tile_values), threshold).run(
                nodes_df
            )
        )
        edges_df = (
            links_df.where("node != leader")
            .select("node", "leader")
            .distinct()
            .toDF("a", "b")
        )
        components_df = materialize(
            nodes_df.join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                label_components(nodes_df, scratch.keep(edges_df), scratch.keep),
                "node",
                "left",
            )
            .select(
                "digest",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                coalesce("least", "label").alias("least"),
            )
        )
    component_id = coalesce("least", "vec_id")
    return lookup_join(digests_df, components_df, "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _fit_layouts(nodes_df: DataFrame, tile_values: int) -> dict[int, TileLayout]:
    """Fit one layout per embedding size, with enough tile pairs to keep all tasks busy."""
    counts_by_dim = dict(nodes_df.groupBy(size("embedding")).count().collect())
    num_vectors = sum(counts_by_dim.values())
    num_values = sum(dim * n for dim, n in counts_by_dim.items())
    sample_size = min(
        _SAMPLE_VECTORS, _SAMPLE_VALUES * num_vectors // max(1, num_values)
    )
    sample_df = nodes_df.where(
        pmod("digest.hi", lit(max(1, num_vectors))) < sample_size
    ).limit(sample_size)
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    min_tiles = math.isqrt(get_shuffle_partitions(nodes_df))

    def fit_layout(dim: int, total: int) -> TileLayout:
        tile_size = max(1, min(tile_values // dim, math.ceil(num_vectors / min_tiles)))
        dim_sample = sample.filter(pc.equal(sample.value_lengths(), dim))
        return TileLayout.fit(_to_matrix(dim_sample, dim), total, tile_size)

    return {dim: fit_layout(dim, total) for dim, total in counts_by_dim.items()}


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dim)


@dataclass(frozen=True)
class _TilePairSearch:
    """Similarity search over all candidate tile pairs, processing each pair as one group."""

    layouts: Mapping[int, TileLayout]
    threshold: float

    @property
    def tiles(self) -> int:
        return sum(layout.tiles for layout in self.layouts.values())

    def run(self, nodes_df: DataFrame) -> DataFrame:
        """Return a ``(node, links, leader)`` row for each tile pair in which a node has links."""
        input_df = nodes_df.select(
            "node", "copies", "embedding", col("digest.lo").alias("salt")
        )
        schema = (
            input_df.drop("salt").schema.add("pair", "long").add("second", "boolean")
        )
        paired_df = map_batches(input_df, self._deal, schema)
        return map_groups(
            paired_df, "pair", self._compare, "node bigint, links bigint, leader bigint"
        )

    def _deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_tiles = self.tiles
        for batch in batches:
            tile_offset = 0
            for dim, layout in self.layouts.items():
                rows = batch.filter(pc.equal(batch["embedding"].value_lengths(), dim))
                vectors = _to_matrix(rows["embedding"], dim)
                salts = rows["salt"].to_numpy()
                for candidates, source_tiles, target_tile in layout.meetings(
                    vectors, salts, self.threshold
                ):
                    left_id = np.minimum(source_tiles, target_tile)
                    right_id = np.maximum(source_tiles, target_tile)
                    pair_ids = pa.array(
                        (tile_offset + left_id) * num_tiles + tile_offset + right_id
                    )
                    paired_rows = (
                        rows.drop_columns("salt")
                        .take(candidates)
                        .append_column("pair", pair_ids)
                    )
                    yield paired_rows.append_column(
                        "second", pa.array(source_tiles > target_tile)
                    )
                tile_offset += layout.tiles

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = pa.concat_batches(list(batches))
        dim = len(rows["embedding"][0])
        vectors = _to_matrix(rows["embedding"], dim)
        axes = self.layouts[dim].axes
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        is_right = rows["second"].to_numpy(zero_copy_only=False)
        left_indices = right_indices = np.flatnonzero(~is_right)
        left_tile = right_tile = Tile(vectors[left_indices], axes)
        left_id, right_id = divmod(rows["pair"][0].as_py(), self.tiles)
        if left_id != right_id:
            right_indices = np.flatnonzero(is_right)
            right_tile = Tile(vectors[right_indices], axes)

        link_counts = np.zeros(len(rows), np.int64)
        union_find = DisjointSets(len(rows))
        for left_rows, right_rows, is_linked in find_similar_pairs(
            left_tile, right_tile, self.threshold
        ):
            src = left_indices[left_rows]
            dst = right_indices[right_rows]
            link_counts[src] += is_linked @ copies[dst]
            link_counts[dst] += copies[src] @ is_linked
            new_src, new_dst = np.nonzero(
                is_linked & (union_find.root[src, None] != union_find.root[dst])
            )
            union_find.unite(src[new_src], dst[new_dst])
        linked_rows = np.flatnonzero(link_counts)
        yield {
            "node": nodes[linked_rows],
            "links": link_counts[linked_rows],
            "leader": nodes[union_find.root[linked_rows]],
        }
