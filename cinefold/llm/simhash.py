"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, struct, xxhash64

from cinefold.folders import materialize
from cinefold.llm.components import Edges, label_components, spanning_edges
from cinefold.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    unique_column_name,
)
from cinefold.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    make_text_udf,
    workspace,
)
from cinefold.llm.vantage_tree import (
    Split,
    find_candidate_leaves,
    build_tree,
    hamming_distance,
)
from cinefold.llm.words import LOWER_CASED, Words, range_ids, concat_ranges
from cinefold.operators.skew import lookup_join

SHINGLE_SIZE = 3
MAX_DISTANCE = 2

# Target maximum number of fingerprints per shard; each task holds one shard in memory.
SHARD_SIZE = 1_000_000

# Per-shard sample size and overall sample limit for building the routing tree.
# The sample only affects shard balance, never which pairs are found.
_SAMPLE_PER_SHARD = 16
_MAX_SAMPLE = 1_000_000

_SMALL_SHARD = 1_000
_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 10_000
_SHINGLE_BATCH_SIZE = 200_000
_SEED = 42


def simhash(text: Column | str, shingle: int = SHINGLE_SIZE) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in
    the XXH64 hash of more than half of the ``shingle``-word shingles. A shorter text is treated as
    a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle=shingle), "bigint")(
        text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(doc_id, digest, fingerprint, component_id, kept)`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all
    texts without words form one group. ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks the document with that id. Fingerprints are deduplicated before
    the search.

    Rows with a null id are matched normally, but are kept only if every id in their group is null,
    in which case ``component_id`` is null. Identical rows get identical results, and sharing an id
    does not connect two rows. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select(*identity_columns(), simhash("text", shingle).alias("node"))
    )
    label = struct(isnull("doc_id").alias("nameless"), *IDENTITY_COLUMNS)
    with workspace(docs.sparkSession) as scratch:
        nodes = scratch.keep(
            fingerprints.groupBy("node").agg(F.min(label).alias("label"))
        )
        unique_fingerprints = nodes.select(col("node").alias("fingerprint"))
        edges = scratch.keep(
            _search_shards(
                unique_fingerprints, max_distance, shard_size, _spanning_pairs
            )
        )
        components = label_components(nodes, edges, scratch.keep)
        representative = coalesce("least", "label").alias("leader")
        representatives = materialize(
            nodes.join(components, "node", "left").select("node", representative)
        )
    return lookup_join(fingerprints, representatives, "node").select(
        *IDENTITY_COLUMNS,
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (label == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_near_duplicate_groups``."""
    join_key = unique_column_name(docs, "document")
    groups = find_near_duplicate_groups(docs, shingle, max_distance)
    representatives = groups.where("kept").select(
        struct(*IDENTITY_COLUMNS).alias(join_key)
    )
    # Match the join key types exactly, including nullability, to avoid shuffling the texts twice.
    keyed_docs = docs.withColumn(
        join_key,
        struct(*identity_columns()).cast(representatives.schema[join_key].dataType),
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representatives.distinct(), join_key, "left_semi")
        .drop(join_key)
    )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``(a, b)`` within ``max_distance`` bits, with ``a < b``."""
    unique_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    return _search_shards(unique_fingerprints, max_distance, shard_size, _all_pairs)


def _search_shards(
    unique_fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    emit_pairs: Callable[[Iterator[Edges]], Iterable[Columns]],
) -> DataFrame:
    """Find near pairs among each shard's local fingerprints and between those and its replicas.

    Shards are the leaves of the routing tree. Each fingerprint has one primary shard and is
    replicated, flagged as ``visitor``, to every higher-numbered shard whose boundary is within
    ``max_distance``, so every near pair is found exactly once.
    """
    routing_tree = _build_routing_tree(unique_fingerprints, shard_size)
    routed = map_batches(
        unique_fingerprints,
        partial(_route_to_shards, top=routing_tree, reach=max_distance),
        "shard bigint, visitor boolean, fingerprint bigint",
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return emit_pairs(_pairs_in_shard(batches, max_distance))

    return map_groups(
        routed, "shard", search_shard, "a bigint, b bigint", order=["visitor"]
    )


def _build_routing_tree(unique_fingerprints: DataFrame, shard_size: int) -> Split | int:
    total = unique_fingerprints.count()
    target_size = min(
        shard_size,
        max(_SMALL_SHARD, total // get_shuffle_partitions(unique_fingerprints)),
    )
    num_shards = math.ceil(total / target_size)
    if num_shards <= 1:
        return 0
    sample_size = min(total, num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE)
    sample_df = unique_fingerprints.where(
        pmod(xxhash64("fingerprint"), lit(total)) < sample_size
    )
    sample = sample_df.limit(_MAX_SAMPLE).toArrow()["fingerprint"].to_numpy()
    return build_tree(sample, math.ceil(sample_size / num_shards))[0]


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], top: Split | int, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        fingerprints = batch["fingerprint"].to_numpy()
        primary_shards = np.empty(len(fingerprints), np.int64)
        for shard, local_indices in find_candidate_leaves(top, fingerprints, 0):
            primary_shards[local_indices] = shard
        candidate_shards, query_indices = zip(
            *find_candidate_leaves(top, fingerprints, reach)
        )
        shard = np.repeat(candidate_shards, list(map(len, query_indices)))
        rows = np.concatenate(query_indices)
        routes = {
            "shard": shard,
            "visitor": shard != primary_shards[rows],
            "fingerprint": fingerprints[rows],
        }
        yield pa.record_batch(routes).filter(shard >= primary_shards[rows])


def _pairs_in_shard(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[Edges]:
    """Index a shard's local fingerprints in a tree, then query it with them and streamed replicas.

    Local fingerprints must precede replicas in ``batches``.
    """
    local_fingerprints, first_replicas = [], []
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        num_local = batch["visitor"].false_count
        local_fingerprints.append(fingerprints[:num_local])
        if num_local < len(fingerprints):
            first_replicas.append(fingerprints[num_local:])
            break
    local_fingerprints = np.concatenate(local_fingerprints)
    root, leaves = build_tree(local_fingerprints, _LEAF_SIZE)

    def find_neighbours(queries: np.ndarray) -> Iterator[Edges]:
        for leaf, query_indices in find_candidate_leaves(root, queries, reach):
            for offset in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                query_batch = queries[
                    query_indices[offset : offset + _QUERY_BATCH_SIZE]
                ]
                query_hits, leaf_hits = np.nonzero(
                    hamming_distance(query_batch[:, None], leaves[leaf]) <= reach
                )
                yield query_batch[query_hits], leaves[leaf][leaf_hits]

    yield from ((a[a < b], b[a < b]) for a, b in find_neighbours(local_fingerprints))
    remaining_replicas = (batch["fingerprint"].to_numpy() for batch in batches)
    for replicas in itertools.chain(first_replicas, remaining_replicas):
        yield from find_neighbours(replicas)


def _all_pairs(links: Iterator[Edges]) -> Iterator[Columns]:
    return ({"a": np.minimum(a, b), "b": np.maximum(a, b)} for a, b in links if len(a))


def _spanning_pairs(links: Iterator[Edges]) -> Iterator[Columns]:
    """Emit at most one edge per fingerprint, rather than the thousands possible in dense groups."""
    nodes, roots = spanning_edges(edges for edges in links if len(edges[0]))
    yield {"a": roots[nodes != roots], "b": nodes[nodes != roots]}


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = Words.of(texts, LOWER_CASED)
    shingle_counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    text_indices = range_ids(shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = (
        words.starts[np.minimum(first_words + shingle, words.bounds[text_indices + 1])]
        - 1
    )
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [hash_fn(data[start:end], _SEED) for start, end in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        text_starts = np.flatnonzero(np.diff(text_indices[batch_slice], prepend=-1))
        for text_index, text_bits in zip(
            text_indices[batch_slice][text_starts], np.split(bits, text_starts[1:])
        ):
            bit_counts[text_index] += text_bits.sum(axis=0, dtype=np.int32)
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())
