"""Test the operators' array routines against plain Python references on generated input."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.folders import materialize
from cinefold.llm.components import label_components, spanning_edges
from cinefold.llm.suffix_tree import Subtree
from cinefold.llm.tasks import make_text_udf, workspace
from cinefold.llm.vantage_tree import find_candidate_leaves, build_tree
from cinefold.llm.wand import InvertedIndex
from cinefold.llm.winnowing import winnow
from cinefold.llm.words import LOWER_CASED, RollingHashes, Words
from tests.llm.corpora import (
    ascii_lower,
    bag,
    create_df,
    find_connected_components,
    split_words,
)

property_test_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
sequences = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14), min_size=1, max_size=6
)


def joined(word_lists):
    return pa.array([" ".join(words) for words in word_lists], pa.string())


@property_test_settings
@given(st.lists(st.text(" \t\n\x0baZÉ\x00\u00a0映", max_size=9), max_size=6))
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:], LOWER_CASED)
    vocabulary, indices = words.vocabulary()
    flat_words = vocabulary.take(indices).to_pylist()
    actual = [flat_words[a:b] for a, b in itertools.pairwise(words.bounds)]
    assert actual == [split_words(ascii_lower(text)) for text in texts]


@property_test_settings
@given(sequences, st.integers(1, 3), st.integers(0, 4))
def test_winnow_selects_one_consistent_fingerprint_per_window(
    word_lists, ngram_size, max_offset
):
    window = ngram_size + max_offset
    words = Words.of(joined(word_lists), LOWER_CASED)
    flat_words = sum(word_lists, [])
    fingerprints = {}
    starts = []
    for _, value, position, start, end in zip(
        *winnow(RollingHashes(words.hashes()), words.bounds, ngram_size, window)
    ):
        for i in range(start, end - window + 1):
            fingerprint = (value, position - i)
            assert 0 <= position - i <= max_offset
            assert (
                fingerprints.setdefault(tuple(flat_words[i : i + window]), fingerprint)
                == fingerprint
            )
            starts.append(i)
    spans = itertools.pairwise(words.bounds)
    assert starts == [i for a, b in spans for i in range(a, b - window + 1)]


@property_test_settings
@given(sequences, st.integers(0, 5), st.booleans())
def test_suffix_tree_leaves_share_nodes_up_to_common_prefix_length(
    word_lists, depth, reverse
):
    nodes = Subtree(joined(word_lists), reverse).nodes_at(depth)
    prefixes = [(words[::-1] if reverse else words)[:depth] for words in word_lists]
    for a, b in itertools.combinations(range(len(word_lists)), 2):
        assert (nodes[a] == nodes[b]) == (
            prefixes[a] == prefixes[b] and len(prefixes[a]) == depth
        )


@property_test_settings
@given(
    st.sets(st.integers(-300, 300), min_size=1),
    st.integers(-300, 300),
    st.integers(0, 3),
)
def test_candidate_leaves_contain_all_points_within_radius(points, query, radius):
    root, leaves = build_tree(np.array(list(points)), leaf_size=2)
    candidates = find_candidate_leaves(root, np.array([query]), radius)
    visited = {point for leaf, _ in candidates for point in leaves[leaf]}
    assert sorted(np.concatenate(leaves)) == sorted(points)
    assert visited >= {
        point for point in points if ((point ^ query) % 2**64).bit_count() <= radius
    }


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    root, leaves = build_tree(points, leaf_size=20)
    visits = sum(
        len(queries)
        for _, queries in find_candidate_leaves(root, points[:200], reach=2)
    )
    assert visits < 0.05 * 200 * len(leaves)


@property_test_settings
@given(
    st.dictionaries(
        st.tuples(st.integers(-3, 3), st.integers(0, 15)), st.integers(1, 9)
    ),
    st.lists(st.tuples(st.integers(0, 3), st.integers(-4, 4))),
    st.integers(1, 20),
    st.integers(1, 4),
)
def test_block_max_wand_matches_exhaustive_scoring(
    postings, query_terms, threshold, block_size
):
    rows = [(*key, impact) for key, impact in postings.items()]
    columns = np.array(rows, np.int64).reshape(-1, 3)
    index = InvertedIndex(*columns.T, block_size)
    queries, terms = np.array(query_terms, np.int64).reshape(-1, 2).T
    indexed, posting_lists = index.lists_of(terms)
    scores = [
        (
            query,
            item,
            sum(postings.get((t, item), 0) for q, t in set(query_terms) if q == query),
        )
        for query, item in itertools.product(range(4), range(16))
    ]
    actual = sorted(index.search(queries[indexed], posting_lists, threshold))
    assert actual == [row for row in scores if row[2] >= threshold]


@property_test_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_map_each_node_to_component_minimum(edges):
    nodes, roots = spanning_edges([tuple(np.array(edges, np.int64).reshape(-1, 2).T)])
    components = find_connected_components(itertools.chain(*edges), edges)
    assert dict(zip(nodes, roots)) == {
        node: min(component) for node, component in components.items()
    }


@pytest.mark.parametrize("links_per_task", [10, 1_000])
def test_component_labels_are_independent_of_links_per_task(strained, links_per_task):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 130)]
    edges_df = materialize(
        create_df(strained, chain + star + star, "a bigint, b bigint")
    )
    nodes_df = create_df(
        strained, [(i, -i) for i in range(140)], "node bigint, label bigint"
    )
    assert bag(
        label_components(nodes_df, edges_df, materialize, links_per_task)
    ) == bag([*((i, -60) for i in range(61)), *((i, -129) for i in range(100, 130))])


def test_text_udf_receives_complete_valid_texts_in_slices(spark):
    # The last text is deliberately invalid UTF-8.
    texts = [None, b"ab", b"x" * 50, b"", b"\xff"]
    df = create_df(spark, enumerate(texts), "id int, text binary").coalesce(1)
    identity_udf = make_text_udf(lambda batch: batch, "string", slice_bytes=4)
    result_df = df.select("id", identity_udf(df.text.cast("string")))
    assert bag(result_df) == bag(enumerate(["", "ab", "x" * 50, "", "\ufffd"]))


def test_workspace_restores_spark_conf_on_error(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "5m")
    with pytest.raises(ZeroDivisionError), workspace(session):
        assert session.conf.get(conf_key) != "5m"
        raise ZeroDivisionError
    assert session.conf.get(conf_key) == "5m"
