"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, so it is partitioned into subtrees. As in
ERA (Mansour et al., 2011), a prefix is extended until the suffixes that start with it fit in
memory, and one subtree is built per group of prefixes. The tree is sparse (Grabowski and
Raniszewski, 2015): it only indexes suffixes that start at an *anchor*, the n-gram that winnowing
selects in a window. All copies of a window have their anchor at the same offset, so no duplicate is
missed, and with the default lengths only one suffix in eighteen is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from cinefold.folders import Materializer, materialize
from cinefold.functions.arrays import let
from cinefold.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    total_span_length,
    merge_spans_by_document,
    join_findings,
    remove_spans,
)
from cinefold.llm.suffix_tree import Subtree
from cinefold.llm.tasks import (
    Columns,
    to_list_array,
    map_groups,
    to_struct_array,
    get_shuffle_partitions,
    make_text_udf,
    workspace,
)
from cinefold.llm.winnowing import winnow
from cinefold.llm.words import CASE_SENSITIVE, RollingHashes, Words
from cinefold.operators.sizing import fits_broadcast
from cinefold.operators.skew import NO_HOT_KEYS, find_hot_keys, lookup_join

WINDOW_SIZE = 50

# Maximum number of suffixes per prefix; a subtree of this size takes about 100 MB to build.
GROUP_SIZE = 25_000

# Groups may be made smaller than GROUP_SIZE to increase parallelism, down to this limit.
_SMALL_GROUP = 100

_SUFFIXES_SCHEMA = (
    "array<struct<anchor bigint, context bigint, start int, lead int, length int>>"
)

# Suffixes with the same anchor and surrounding words share a leaf.
_LEAF_KEY = ["anchor", "context"]

# A zero-based range of a leaf's windows that first occur in the document ``first_doc``.
_REPEATS_SCHEMA = (
    "anchor bigint, context bigint, first_window int, last_window int, first_doc bigint"
)

_NO_DOCUMENT = np.iinfo(np.int64).max


def split_words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_SIZE, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``.

    Adds ``n_removed``, the number of words removed, replacing any existing column of that name.
    Remaining words keep their trailing whitespace. No rows are dropped: a fully duplicated document
    gets an empty text. Texts without repeated spans, including null and empty ones, are unchanged.
    Other columns pass through.
    """
    joined, spans_col = join_findings(
        docs, find_repeated_spans(docs, window, group_size), "spans"
    )
    spans = col(spans_col)
    spaced_words = regexp_extract_all("text", lit(r"\S+\s*"), 0)
    deduped_text = array_join(remove_spans(spaced_words, spans), "")
    text = when(spans.isNull(), col("text")).otherwise(deduped_text)
    return joined.withColumns(
        {"text": text, "n_removed": total_span_length(spans)}
    ).drop(spans_col)


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_SIZE, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return each document's maximal repeated spans as ``(doc_id, digest, spans)``.

    Spans are zero-based word offsets. A word is in a span if it is one of ``window`` consecutive
    words that also occur in a document with a smaller id. Repeats within one document, or between
    identical rows or rows that share an id, therefore do not count, and rows with a null id are
    ignored. Null, empty and short texts have no windows; long texts are not truncated. The input
    may be empty. Ids must be integers.

    Copies of a passage are merged into one leaf by a 128-bit hash; the trees compare exact words.
    """
    if window < 1 or group_size < 1:
        raise ValueError("window and group_size must be at least 1")
    anchor = max(1, window // 3)
    suffix_udf = make_text_udf(
        partial(_anchored_suffixes, anchor=anchor, window=window), _SUFFIXES_SCHEMA
    )
    docs = docs.where(col("doc_id").isNotNull()).select(*identity_columns(), "text")
    with workspace(docs.sparkSession) as scratch:
        checkpoint = scratch.keep
        suffixes = checkpoint(
            docs.select(*IDENTITY_COLUMNS, inline(suffix_udf("text")))
        )
        suffixes = checkpoint(_filter_shared_suffixes(suffixes, checkpoint))
        leaves = _with_group(
            checkpoint(_leaves(suffixes, docs)), anchor, group_size, checkpoint
        )
        grouped_leaves = leaves.where("group IS NOT NULL")
        hot_leaves = leaves.where("group IS NULL")
        repeats = map_groups(
            grouped_leaves,
            "group",
            partial(_find_subtree_repeats, window=window),
            _REPEATS_SCHEMA,
        )
        if not hot_leaves.isEmpty():
            repeats = repeats.unionByName(
                _find_hot_anchor_repeats(hot_leaves, window, checkpoint)
            )
        duplicates = lookup_join(suffixes, checkpoint(repeats), _LEAF_KEY).where(
            col("first_doc") < col("doc_id")
        )
        spans = duplicates.select(
            *IDENTITY_COLUMNS,
            (col("start") + col("first_window")).alias("start"),
            (col("start") + col("last_window") + window).alias("end"),
        )
        return materialize(merge_spans_by_document(spans))


def _anchored_suffixes(texts: pa.Array, anchor: int, window: int) -> pa.Array:
    """List each text's anchors, whose windows span ``length`` words, ``lead`` before the anchor."""
    words = Words.of(texts, CASE_SENSITIVE)
    hashes = RollingHashes(words.hashes())
    anchors = winnow(hashes, words.bounds, anchor, window)
    suffixes = to_struct_array(
        anchor=anchors.value,
        context=hashes.between(anchors.start, anchors.end),
        start=(anchors.start - words.bounds[anchors.sequence]).astype(np.int32),
        lead=(anchors.position - anchors.start).astype(np.int32),
        length=(anchors.end - anchors.start).astype(np.int32),
    )
    return to_list_array(suffixes, anchors.sequence, len(texts))


def _filter_shared_suffixes(suffixes: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Drop suffixes whose anchor occurs in only one document, to avoid fetching their words."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    shared_anchors = (
        suffixes.groupBy("anchor").agg(is_shared).where("shared").select("anchor")
    )
    return lookup_join(suffixes, checkpoint(shared_anchors), "anchor", "left_semi")


def _leaves(suffixes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each leaf with its first document, its ``suffix`` and the words ``before`` it."""
    first_occurrence = F.min(
        struct(*IDENTITY_COLUMNS, "start", "lead", "length")
    ).alias("first")
    leaves_by_doc = (
        suffixes.groupBy(_LEAF_KEY)
        .agg(first_occurrence)
        .select(*_LEAF_KEY, "first.*")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            collect_list(struct(*_LEAF_KEY, "start", "lead", "length")).alias("wanted")
        )
    )

    def extract_leaf(words: Column, leaf: Column) -> Column:
        start = leaf["start"] + 1
        lead = leaf["lead"]
        length = leaf["length"]
        return struct(
            *(leaf[name].alias(name) for name in (*_LEAF_KEY, "lead", "length")),
            array_join(F.slice(words, start, lead), " ").alias("before"),
            array_join(F.slice(words, start + lead, length - lead), " ").alias(
                "suffix"
            ),
        )

    leaves = let(
        split_words("text"),
        lambda words: transform("wanted", lambda x: extract_leaf(words, x)),
    )
    first_doc = col("doc_id").cast("bigint").alias("first_doc")
    return docs.join(leaves_by_doc, list(IDENTITY_COLUMNS)).select(
        first_doc, inline(leaves)
    )


def _with_group(
    leaves: DataFrame, anchor: int, group_size: int, checkpoint: Materializer
) -> DataFrame:
    """Assign each leaf a ``group`` by its shortest infrequent prefix, or null if it has none.

    Prefix lengths double up to ``anchor`` words, which all the leaves of a repeat have in common.
    Infrequent prefixes are hash-partitioned into groups that average half the maximum size.
    """
    num_leaves = leaves.count()
    max_size = min(
        group_size, max(_SMALL_GROUP, num_leaves // get_shuffle_partitions(leaves))
    )
    depths = sorted({min(1 << step, anchor) for step in range(anchor.bit_length() + 1)})
    prefixes = [xxhash64(substring_index("suffix", " ", depth)) for depth in depths]
    all_prefixes = leaves.select(explode(array(*prefixes)).alias("prefix"))
    frequent_prefixes = checkpoint(
        all_prefixes.groupBy("prefix").count().where(col("count") > max_size)
    )
    hot_keys = (
        NO_HOT_KEYS
        if fits_broadcast(frequent_prefixes)
        else find_hot_keys(all_prefixes, "prefix")
    )

    num_groups = math.ceil(2 * num_leaves / max_size) or 1
    prefix_group = when(col("count").isNull(), pmod("prefix", lit(num_groups)))
    leaves = leaves.withColumn("group", lit(None).cast("bigint"))
    for prefix in prefixes:
        joined = lookup_join(
            leaves.withColumn("prefix", prefix),
            frequent_prefixes,
            "prefix",
            "left",
            hot_keys,
        )
        leaves = joined.withColumn("group", coalesce("group", prefix_group)).drop(
            "prefix", "count"
        )
    return leaves


def _find_subtree_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Find the repeats in one group from the internal nodes of its subtree.

    The leaves under a node of depth ``window - lead`` share a full window if they also share the
    preceding ``lead`` words. A second tree, built on those words in reverse, checks this.
    """
    leaves = pa.concat_batches(list(batches))
    forward_tree = Subtree(leaves["suffix"])
    reverse_tree = Subtree(leaves["before"], backwards=True)
    leads, lengths, doc_ids = (
        leaves[name].to_numpy() for name in ("lead", "length", "first_doc")
    )
    num_leaves = len(leaves)
    window_counts = lengths - window + 1

    first_docs = np.full((num_leaves, window_counts.max()), _NO_DOCUMENT)
    for lead in range(leads.max() + 1):
        active_leaves = np.flatnonzero((leads >= lead) & (leads - lead < window_counts))
        node_ids = forward_tree.nodes_at(
            window - lead
        ) * num_leaves + reverse_tree.nodes_at(lead)
        repeats, repeat_idx = np.unique(node_ids[active_leaves], return_inverse=True)
        min_doc_ids = np.full(len(repeats), _NO_DOCUMENT)
        np.minimum.at(min_doc_ids, repeat_idx, doc_ids[active_leaves])
        first_docs[active_leaves, leads[active_leaves] - lead] = min_doc_ids[repeat_idx]

    padded = np.pad(first_docs, ((0, 0), (1, 1)), constant_values=_NO_DOCUMENT)
    is_valid = first_docs != _NO_DOCUMENT
    leaf_idx, first_window = np.nonzero(is_valid & (first_docs != padded[:, :-2]))
    _, last_window = np.nonzero(is_valid & (first_docs != padded[:, 2:]))
    yield {
        **{name: leaves[name].take(leaf_idx) for name in _LEAF_KEY},
        "first_window": first_window.astype(np.int32),
        "last_window": last_window.astype(np.int32),
        "first_doc": first_docs[leaf_idx, first_window],
    }


def _find_hot_anchor_repeats(
    leaves: DataFrame, window: int, checkpoint: Materializer
) -> DataFrame:
    """Find the repeats of hot anchors, which have more distinct contexts than fit in a group.

    Their prefixes are extended to full windows. Each such prefix already identifies a node at
    window depth, so an aggregation finds its first document without building a subtree.
    """
    starts = sequence(lit(1), col("length") - window + 1)
    window_texts = let(
        split_words(concat_ws(" ", "before", "suffix")),
        lambda words: transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, window))
        ),
    )
    windows = checkpoint(leaves).select(
        *_LEAF_KEY,
        col("first_doc").alias("doc"),
        posexplode(window_texts).alias("at", "words"),
    )
    first_docs = checkpoint(
        windows.groupBy("words").agg(F.min("doc").alias("first_doc"))
    )
    return lookup_join(windows, first_docs, "words").select(
        *_LEAF_KEY,
        col("at").alias("first_window"),
        col("at").alias("last_window"),
        "first_doc",
    )
