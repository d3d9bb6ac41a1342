import itertools
import random

import pytest
import xxhash

from cinefold.llm.queries import simhash_groups
from cinefold.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    bag,
    create_df,
    find_connected_components,
    split_words,
    random_words,
    read_supplied_rows,
    with_conflicting_columns,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_clusters(docs, max_distance):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    pairs = itertools.combinations(fingerprints, 2)
    components = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )
    return [
        (doc_id, fingerprints[doc_id], min(components[doc_id]))
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(2, 40), (3, 300), (2, 1_000_000)]
)
def test_finds_each_near_pair_once_for_any_shard_size(
    strained, max_distance, shard_size
):
    rng = random.Random(shard_size)
    fingerprints = [rng.randrange(-(2**63), 2**63) for _ in range(200)]
    for _ in range(500):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(63))
    fingerprints += [-1, 2**63 - 1, *range(256)]
    df = create_df(
        strained, [(value,) for value in [*fingerprints, None]], "fingerprint bigint"
    )
    assert bag(find_near_pairs(df, max_distance, shard_size)) == bag(
        (a, b)
        for a, b in itertools.combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_incremental_edits_and_edge_case_texts_match_brute_force(strained):
    rng = random.Random(0)
    words = random_words(rng, 600)
    texts = [" ".join(random_words(rng, 210_000))]
    for _ in range(120):
        words[rng.randrange(600)] = "edit"
        texts.append(" ".join(words))
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, *60 * [texts[-1].upper()]], start=-4)
    )
    rows = find_near_duplicate_groups(create_df(strained, docs), shard_size=8).collect()
    expected = brute_force_clusters(docs, 2)
    assert bag(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == bag(expected)
    assert {row.doc_id for row in rows if row.kept} == {
        min_id for _, _, min_id in expected
    }


def test_supplied_documents_match_brute_force(spark, supplied):
    expected = brute_force_clusters(
        read_supplied_rows(supplied, "documents", "doc_id", "text"), 2
    )
    assert bag(simhash_groups(spark, supplied)) == bag(
        (doc_id, f"{simhash:016x}", min_id, doc_id == min_id)
        for doc_id, simhash, min_id in expected
    )


def test_keeps_one_row_per_group_regardless_of_ids_and_conflicting_columns(spark):
    conflicting_columns = ("document", "digest", "kept", "fingerprint")
    expected = [
        (1, "a b c d"),
        (1, "same id, other text"),
        (None, "no id at all"),
        (5, None),
    ]
    duplicates = [
        (1, "a b c d"),
        (None, "a b c d"),
        (2, "A  B C D"),
        (None, "no id at all"),
        (6, " "),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, expected + duplicates), *conflicting_columns
        )
    )
    assert bag(result_df) == bag(row + conflicting_columns for row in expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
