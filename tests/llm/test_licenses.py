import re

import pytest

from cinefold.llm.license_templates import Template
from cinefold.llm.licenses import scan_licenses
from cinefold.llm.queries import license_report
from cinefold.llm.template_automaton import TemplateAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    bag,
    create_df,
    get_executed_plan,
    read_supplied_rows,
    with_conflicting_columns,
)

NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The copyright holder is fictional.
BSD = """ * Redistribution and use in source and binary forms, with or without modification,
 * are permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice, this list of
 *   conditions and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of
 *   conditions and the following disclaimer in the documentation and/or other materials
 *   provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY ACME WIDGETS AND FRIENDS "AS IS" AND ANY EXPRESS WARRANTIES"""
THIRD_CLAUSE = """Neither the name of Acme Widgets, Inc. nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""


def scan(spark, texts, *templates):
    rows = scan_licenses(create_df(spark, enumerate(texts)), *templates).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def expected_mentions(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    mentions = [
        (i, label)
        for name, label in NAMES.items()
        for i in range(len(words))
        if words[i : i + len(name.split())] == name.split()
    ]
    starts = [i for i, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(mentions), first, last, labels


def test_matches_optional_and_replaceable_regions(spark):
    markup = """grant <<beginOptional>>a <<beginOptional>>free<<endOptional>><<endOptional>>
        <<var;name="noun";original="right";match="right|legal permit">> to
        <<var;name="who";original="<you>";match=".+">> for ever"""
    expected_spans = {
        "grant right to for ever": [(0, 5)],
        "We GRANT a free, legal permit to Ann Lee for ever!": [(1, 11)],
        "grant a right to me for ever; grant right to you for ever": [(0, 7), (7, 13)],
        "grant free right to me for ever": [],
        "grant a legal to me for ever": [],
        "grant a right to me for": [],
        "ever": [],
        f"grant a right to {20 * 'x '} for ever": [(0, 26)],
        f"grant a right to {21 * 'x '} for ever": [(0, 27)],
    }
    rows = scan(spark, expected_spans, [Template("grant", "text", markup)])
    assert {
        row.text: [match[2:] for match in row.licenses] for row in rows
    } == expected_spans
    assert [row.license_share for row in rows[:4]] == [1, 10 / 11, 1, 0]


@pytest.mark.parametrize(
    "markup",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", '<<var;match=".+">>', "a <<b>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])


def test_builtin_templates_require_mandatory_wording(spark):
    expected = {
        BSD.format(""): {"bsd-2-clause"},
        BSD.format(THIRD_CLAUSE): {"bsd-3-clause"},
        BSD.format("").replace("are permitted", "are not permitted"): set(),
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "Released under the MIT licence": {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "a Creative Commons Attribution-ShareAlike 3.0 work": {"cc-by-sa-3.0"},
        "licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        """under the terms of the GNU Lesser General Public License as published by the Free
        Software Foundation; either version 2.1 of the License""": {
            "gpl",
            "lgpl-2.1",
        },
        "// SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": {"cc-by-nc-sa-4.0"},
        "SPDX-License-Identifier: LicenseRef-MIT": set(),
        "permit license, mit licensed, émit license, mit\u00a0license": set(),
        "filler " * 300_000 + "All rights reserved": {"all-rights-reserved"},
    }
    assert [
        {match.label for match in row.licenses} for row in scan(spark, expected)
    ] == list(expected.values())


def test_matches_copyright_holder_list_of_any_length(spark):
    # The copyright holders are fictional.
    holders = ", ".join(f"Widget Maker {i}" for i in range(500))
    bsd2 = BSD.format("").replace("ACME WIDGETS", holders)
    bsd3 = BSD.format(THIRD_CLAUSE.replace("Acme Widgets", holders))
    rows = scan(spark, [bsd2, bsd3, f"{bsd2} {bsd2}", bsd2.replace('"AS IS"', "")])
    expected = [["bsd-2-clause"], ["bsd-3-clause"], 2 * ["bsd-2-clause"], []]
    assert [[match.label for match in row.licenses] for row in rows] == expected


def test_overlapping_partial_matches_yield_at_most_one_match(spark):
    template = Template("grant", "text", 'grant to <<var;match=".*">> for ever')
    rows = scan(
        spark, [20_000 * "grant to ", 20_000 * "grant to " + "for ever"], [template]
    )
    assert [[match[2:] for match in row.licenses] for row in rows] == [
        [],
        [(0, 40_002)],
    ]


def test_mentions_match_brute_force(spark, supplied, tmp_path):
    three_mentions = "MIT_license mit-LICENSE general public license apache"
    synthetic_texts = ["mit", "license", three_mentions, *EDGE_CASE_TEXTS]
    docs = [
        *read_supplied_rows(supplied, "documents", "doc_id", "text"),
        *enumerate(synthetic_texts, -99),
    ]
    create_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = license_report(spark, str(tmp_path))
    assert get_executed_plan(report_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    rows = report_df.collect()
    assert bag(row[:6] for row in rows) == bag(expected_mentions(*doc) for doc in docs)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, 2 * [(None, "mit license")]), "n_words", "licenses", "other"
    )
    result_df = scan_licenses(docs_df).select(
        "doc_id", "n_words", "license_share", "other"
    )
    assert bag(result_df) == bag(2 * [(None, 2, 1.0, "other")])
    assert scan(spark, []) == []
