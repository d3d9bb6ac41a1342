"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import math
import random
import re

import pytest

from cinefold.llm import decontamination
from cinefold.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    split_benchmark_items,
)
from cinefold.llm.queries import contamination_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bag,
    create_df,
    get_executed_plan,
    random_words,
    read_supplied_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = "Which river flows through the old town of Übermark?"
ANSWER = "The slow green Velm does."


def leaks(spark, texts, items, **options):
    result_df = find_contamination(
        create_df(spark, enumerate(texts)),
        create_df(spark, items, ITEMS_SCHEMA),
        **options,
    )
    return [
        row.leaks for row in sorted(result_df.collect(), key=lambda row: row.doc_id)
    ]


def test_splits_items_at_last_question_mark_or_sentence(spark):
    cases = {
        "Why? Or not? So. Yes.": ("Why? Or not?", " So. Yes."),
        "One. Two.\nThree 3.5.": ("One. Two.", "\nThree 3.5."),
        "only one": ("only one", ""),
        None: (None, None),
    }
    result_df = split_benchmark_items(
        create_df(spark, enumerate(cases), "item_id int, text string")
    )
    assert bag(result_df) == bag((i, *parts) for i, parts in enumerate(cases.values()))


def test_overlaps_and_scores_match_hand_computed_values(spark):
    full_match, question_only, edited, shuffled, answer_only = leaks(
        spark,
        [
            f"Intro. {QUESTION.upper()}\n{ANSWER} Outro.",
            f"{QUESTION} Nobody knows.",
            f"{QUESTION.replace('Which', 'What')} {ANSWER}",
            " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
            f"As for speed: {ANSWER}",
        ],
        [(7, QUESTION, ANSWER)],
    )
    # With a single item, each of its 13 bigrams has this IDF weight.
    weight = math.log(1 + 0.5 / 1.5)
    assert full_match == [pytest.approx((7, 13 * weight, 1, 1, 14))]
    assert question_only == [pytest.approx((7, 8 * weight, 1, 0, 9))]
    assert edited == [pytest.approx((7, 12 * weight, 8 / 9, 1, 13))]
    assert shuffled == answer_only == []


def test_typographic_punctuation_scores_the_same_as_ascii(spark):
    item = (
        1,
        'Who\'s the well-known "Iron Duke" of 12 May?',
        "It isn't Jean-Luc... it's Arthur.",
    )
    unicode_text = "Who’s the well–known “Iron Duke” of 12\u00a0May? It isn’t Jean‑Luc… it’s «Arthur»."
    expected, actual = leaks(spark, [" ".join(item[1:]), unicode_text], [item])
    assert actual == expected and (
        actual[0].question_overlap,
        actual[0].answer_overlap,
    ) == (1, 1)


@pytest.mark.parametrize("words_per_index", [1_000_000, 700])
def test_finds_items_and_fragments_at_any_offset(strained, words_per_index):
    rng = random.Random(0)
    items = [
        random_words(rng, length, vocabulary=60)
        for length in [5, 6, 400, *range(13, 55)]
    ]
    texts = list(EDGE_CASE_TEXTS)
    expected = len(EDGE_CASE_TEXTS) * [[]]
    for i in range(260):
        leaked_item = items[i % len(items)]
        fragment = leaked_item[-13:] if i % 2 else leaked_item
        words = random_words(rng, i, 60) + fragment + random_words(rng, 9, 60)
        texts += [" ".join(words), " ".join(random_words(rng, 300, 60))]
        expected += [[i % len(items)], []]
    texts.append(" ".join(items[4] + random_words(rng, 250_000) + items[3]))
    rows = [
        (i, " ".join(item[:-3]), " ".join(item[-3:])) for i, item in enumerate(items)
    ]
    actual = leaks(strained, texts, rows, words_per_index=words_per_index)
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in actual] == [
        *expected,
        [3, 4],
    ]


@pytest.mark.parametrize("words_per_index", [1_000_000, 4])
def test_short_items_require_full_match(spark, words_per_index):
    items = [
        (1, "Capital of Velmland?", "Übermark."),
        (2, "哪条河流经老城", None),
        (3, "Yes?", "No."),
    ]
    expected = {
        "Quiz: CAPITAL of Velmland — Übermark! Next.": [1],
        "请问哪条河流经老城呢": [2],
        f"{QUESTION} 哪条河流经老城": [2, 4],
        "The capital of Velmland": [],
        "Übermark. Yes? No. 哪条河流经": [],
        "capital of Velmland Übermarkt": [],
    }
    actual = leaks(
        spark,
        expected,
        [*items, (4, QUESTION, ANSWER)],
        words_per_index=words_per_index,
    )
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in actual] == list(
        expected.values()
    )
    assert actual[:2] == [[(1, 0, 1, 1, 4)], [(2, 0, 1, 0, 7)]]


def test_duplicate_items_are_split_across_size_limited_indexes(strained, monkeypatch):
    original_searcher = decontamination._searcher
    index_sizes = []

    def searcher_spy(partition_df, rules):
        index_sizes.append(sum(len(row.words) for row in partition_df.collect()))
        return original_searcher(partition_df, rules)

    monkeypatch.setattr(decontamination, "_searcher", searcher_spy)
    duplicates = [(i, QUESTION, ANSWER) for i in range(30)]
    contaminated, clean = leaks(
        strained, [QUESTION, "clean"], duplicates, words_per_index=140
    )
    assert index_sizes == [140, 140, 140]
    assert [leak.item_id for leak in contaminated] == list(range(30)) and clean == []


def test_supplied_documents_match_brute_force_ngram_overlap(spark, supplied):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {" ".join(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_supplied_rows(supplied, "benchmark", "text")
        )
    )
    docs = read_supplied_rows(supplied, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    report_df = contamination_report(spark, supplied)
    assert get_executed_plan(report_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    assert bag(row[:2] for row in report_df.collect()) == bag(expected)
    assert any(is_contaminated for _, is_contaminated in expected)


def test_handles_edge_case_items_null_ids_duplicate_rows_and_conflicting_columns(spark):
    items = [
        (None, QUESTION, None),
        (None, QUESTION, None),
        (2, None, None),
        (3, "too", "short"),
    ]
    assert [
        [leak.item_id for leak in doc_leaks]
        for doc_leaks in leaks(spark, [QUESTION], items)
    ] == [[None]]
    clean = [(None, "too short"), (1, None), (1, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, [*clean, (1, QUESTION), (None, QUESTION)]), "leaks"
    )
    result_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            create_df(spark, items, ITEMS_SCHEMA), "item", "words"
        ),
    )
    assert bag(result_df) == bag((*row, "leaks") for row in clean)


def test_handles_empty_inputs(spark):
    assert leaks(spark, [QUESTION, None], []) == [[], []]
    assert leaks(spark, [], [(1, QUESTION, ANSWER)]) == []
