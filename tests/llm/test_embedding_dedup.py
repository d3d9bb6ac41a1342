import math

import numpy as np
import pytest

from cinefold.llm.embedding_dedup import find_near_duplicate_vectors
from cinefold.llm.embedding_tiles import TileLayout
from cinefold.llm.queries import embedding_groups
from tests.llm.corpora import (
    bag,
    create_df,
    find_connected_components,
    read_supplied_rows,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(rows, threshold):
    ids, vectors = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = find_connected_components(range(len(ids)), zip(*np.nonzero(adjacency)))
    for i, vec_id in enumerate(ids):
        min_id = min(ids[j] for j in components[i])
        yield vec_id, adjacency[i].sum() - 1, min_id, min_id == vec_id


def generate_clustered_vectors(dimensions, count):
    """Generate clusters with cosine similarities on both sides of 0.95.

    One cluster holds about a third of the vectors, and the data includes exact duplicates.
    """
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))[rng.integers(-20, 40, count).clip(0)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.1, 0.35, (count, 1)
    )
    vectors[:50] = vectors[50]
    return list(zip(rng.permutation(count).tolist(), (vectors * 7).tolist()))


@pytest.mark.parametrize(
    ("dimensions", "count", "tile_values"),
    [(3, 400, 60), (64, 1_200, 2_000_000), (130, 300, 700)],
)
def test_clusters_match_brute_force_for_any_tile_size(
    strained, dimensions, count, tile_values
):
    rows = generate_clustered_vectors(dimensions, count)
    result_df = find_near_duplicate_vectors(
        create_df(strained, rows, VECTORS_SCHEMA), tile_values=tile_values
    )
    assert bag(result_df) == bag(brute_force_dedup(rows, 0.95))


def test_supplied_embeddings_match_brute_force(spark, supplied):
    rows = read_supplied_rows(supplied, "embeddings", "vec_id", "embedding")
    assert bag(embedding_groups(spark, supplied)) == bag(brute_force_dedup(rows, 0.95))


def test_threshold_is_applied_in_double_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.95 + 1e-12, 1)),
        (3, make_unit_vector(0.95 - 1e-12, -1)),
    ]
    assert bag(
        find_near_duplicate_vectors(create_df(spark, rows, VECTORS_SCHEMA))
    ) == bag([(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_handles_edge_case_vectors_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = list(enumerate([*invalid_vectors, [1.0, 1.0, 0.0]], start=10))
    parallel = [(1, [1e300, 1e300]), *2 * [(2, [1e-300, 1e-300])], (None, [1.0, 1.0])]
    df = create_df(spark, [*singletons, *parallel, (None, [-1.0, 0.0])], VECTORS_SCHEMA)
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(df, "node", "digest", "label", "kept")
    )
    assert bag(result_df) == bag(
        [
            *((vec_id, 0, vec_id, True) for vec_id, _ in singletons),
            *((vec_id, 3, 1, vec_id == 1) for vec_id, _ in parallel),
            (None, 0, None, False),
        ]
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_prunes_most_tiles_when_variance_is_concentrated_in_few_dimensions():
    vectors = np.random.default_rng(0).normal(size=(4_000, 64)) / np.arange(1, 65)
    layout = TileLayout.fit(vectors, total=len(vectors), tile_size=20)
    visits = sum(
        len(candidates)
        for candidates, _, _ in layout.meetings(vectors, np.arange(4_000), 0.95)
    )
    assert visits < 0.25 * len(vectors) * layout.tiles
