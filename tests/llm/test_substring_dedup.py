import hashlib
import random

import pytest

from cinefold.llm.queries import substring_dedup_report
from cinefold.llm.substring_dedup import dedup_substrings, find_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bag,
    create_df,
    split_words,
    random_words,
    read_supplied_rows,
    with_conflicting_columns,
)


def brute_force_dedup(docs, window):
    """Remove windows seen in earlier documents and yield ``(doc_id, text, removed word count)``."""
    seen = set()
    for doc_id, text in sorted(docs):
        words = split_words(text)
        ngrams = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(removed)


def assert_matches_brute_force(spark, docs, window, **options):
    rows = dedup_substrings(create_df(spark, docs), window, **options).collect()
    actual = [
        (doc_id, " ".join(split_words(text)), n_removed)
        for doc_id, text, n_removed in rows
    ]
    assert bag(actual) == bag(brute_force_dedup(docs, window))
    assert any(n_removed for _, _, n_removed in actual)


def test_removes_expected_spans_from_small_corpus(spark):
    docs_df = create_df(
        spark,
        [
            (1, "a b c d e"),
            (2, "x\ta\nb  c d\ny\nz"),
            (3, "A b c, a b"),
            (4, "m n o m n o"),
            (5, "c d e c d y end"),
        ],
    )
    assert bag(dedup_substrings(docs_df, window=3).where("n_removed > 0")) == bag(
        [(2, "x\ty\nz", 4), (5, "end", 6)]
    )
    spans = {
        row.doc_id: row.spans
        for row in find_repeated_spans(docs_df, window=3).collect()
    }
    assert spans == {2: [(1, 5)], 5: [(0, 6)]}


@pytest.mark.parametrize(("window", "group_size"), [(7, 25_000), (12, 20), (6, 1)])
def test_small_vocabulary_corpus_matches_brute_force_for_any_partitioning(
    strained, window, group_size
):
    rng = random.Random(window)
    texts = [
        " ".join(random_words(rng, rng.randrange(60), 2 + i % 2)) for i in range(90)
    ]
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, "w0 " * 200, *40 * [texts[1]]], start=-3)
    )
    assert_matches_brute_force(strained, docs, window, group_size=group_size)


def test_passages_near_window_size_match_brute_force_in_large_corpus(strained):
    rng = random.Random(0)
    original = random_words(rng, 30_000)
    passages = [original[i * 99 :][: 48 + i % 5] for i in range(40)] + 40 * [
        original[-70:]
    ]
    texts = [
        original,
        *(
            random_words(rng, 9) + passage + random_words(rng, 9)
            for passage in passages
        ),
    ]
    assert_matches_brute_force(
        strained, list(enumerate(map(" ".join, texts))), 50, group_size=15
    )


def test_supplied_documents_match_brute_force(spark, supplied):
    expected = brute_force_dedup(
        read_supplied_rows(supplied, "documents", "doc_id", "text"), 50
    )
    assert bag(substring_dedup_report(spark, supplied)) == bag(
        (
            doc_id,
            len(split_words(text)) + n_removed,
            n_removed,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, n_removed in expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    conflicting_columns = ("spans", "document", "digest", "start")
    docs = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (1, "a b c d"), (3, None)]
    result_df = dedup_substrings(
        with_conflicting_columns(
            create_df(spark, [*docs, *2 * [(2, "b c d e")]]),
            "n_removed",
            *conflicting_columns,
        ),
        window=3,
    )
    expected = [*((*doc, 0) for doc in docs), *2 * [(2, "e", 3)]]
    assert bag(result_df) == bag(row + conflicting_columns for row in expected)


def test_handles_empty_input(spark):
    assert dedup_substrings(create_df(spark, [])).collect() == []
