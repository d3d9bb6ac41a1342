"""Compare the graph jobs with pure-Python reference implementations on the same data."""

import itertools
import re
from collections import defaultdict

import pytest

from cinefold.folders import materialize
from cinefold.operators.graph import connected_components, hop_counts, page_rank
from cinefold.plans.credit_graph import (
    change_ripple,
    duplicate_person_clusters,
    reindex_components,
    search_boost_scores,
)
from cinefold.plans.polling_sql import CHANGED_ROWS_SQL
from tests.catalogues import create_df
from tests.comparing import run_query

CREDITS_SQL = """
SELECT DISTINCT film_work_id, person_id, full_name
FROM person_film_work JOIN film_work f ON f.id = film_work_id JOIN person p ON p.id = person_id
"""


@pytest.fixture(params=["supplied", "awkward"])
def case(request, spark, strained):
    session = spark if request.param == "supplied" else strained
    return session, request.getfixturevalue(request.param)


def build_adjacency_list(edges, nodes=()):
    adjacency = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def build_credit_graph(source):
    tables = ("film_work", "person")
    nodes = [
        (table, row["id"])
        for table in tables
        for row in run_query(source, f"FROM {table}")
    ]
    edges = [
        [(table, row[f"{table}_id"]) for table in tables]
        for row in run_query(source, CREDITS_SQL)
    ]
    return build_adjacency_list(edges, nodes)


def search(adjacency, start_nodes):
    hops = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def find_connected_components(adjacency):
    unvisited = set(adjacency)
    while unvisited:
        component = frozenset(search(adjacency, [unvisited.pop()]))
        unvisited -= component
        yield component


def compute_pagerank(adjacency, iterations):
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    return scores


def label_components(components):
    return sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_reindex_components(case):
    film_components = [
        [row_id for table, row_id in component if table == "film_work"]
        for component in find_connected_components(build_credit_graph(case[1]))
    ]
    assert sorted(map(tuple, reindex_components(*case).collect())) == label_components(
        film_components
    )


def test_change_ripple(case):
    changed_nodes = [
        (row["source_table"], row["id"]) for row in run_query(case[1], CHANGED_ROWS_SQL)
    ]
    hops = search(
        build_credit_graph(case[1]),
        [node for node in changed_nodes if node[0] != "genre"],
    )
    expected = sorted((*node, distance) for node, distance in hops.items())
    assert sorted(map(tuple, change_ripple(*case).collect())) == expected


def test_search_boost_scores(case):
    adjacency = build_credit_graph(case[1])
    rows = search_boost_scores(*case).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*n, len(adjacency[n])) for n in adjacency
    )
    assert {row[:2]: row.score for row in rows} == pytest.approx(
        compute_pagerank(adjacency, 20), rel=1e-9
    )


def test_duplicate_person_clusters(case):
    ids_by_film_and_name = defaultdict(list)
    for credit in run_query(case[1], CREDITS_SQL):
        if name := re.sub(" +", " ", (credit["full_name"] or "").strip(" ")).lower():
            ids_by_film_and_name[credit["film_work_id"], name].append(
                credit["person_id"]
            )
    pairs = [
        pair
        for group in ids_by_film_and_name.values()
        for pair in itertools.combinations(group, 2)
    ]
    expected = label_components(find_connected_components(build_adjacency_list(pairs)))
    assert (
        expected
        and sorted(map(tuple, duplicate_person_clusters(*case).collect())) == expected
    )


def make_edges_df(spark, pairs):
    return materialize(create_df(spark, list(pairs), "a bigint, b bigint").coalesce(2))


def test_connected_components_on_long_chains(spark):
    chains = [range(0, 300), range(1000, 1040), range(2000, 2002)]
    edges = make_edges_df(
        spark, (pair for chain in chains for pair in itertools.pairwise(chain))
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges).collect()):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [list(chain) for chain in chains]


def test_hop_counts_on_long_odd_cycle(spark):
    edges = make_edges_df(spark, ((node, (node + 1) % 21) for node in range(21)))
    start_nodes = create_df(spark, [(0,), (99,)], "node bigint")
    hops = sorted(map(tuple, hop_counts(edges, start_nodes).collect()))
    assert hops == [*((node, min(node, 21 - node)) for node in range(21)), (99, 0)]


def test_slicing_high_degree_node_preserves_pagerank_scores(spark):
    pairs = [*((0, leaf) for leaf in range(1, 30)), (1, 2), (2, 40)]
    scores = page_rank(
        make_edges_df(spark, pairs), iterations=3, restart=0.15, slice_size=4
    )
    assert dict(scores.select("node", "score").collect()) == pytest.approx(
        compute_pagerank(build_adjacency_list(pairs), 3)
    )
