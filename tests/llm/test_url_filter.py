"""The URLs in this module are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64

from cinefold.llm.queries import URL_RULES, url_verdicts
from cinefold.llm.url_filter import Rule, UrlModel, classify_urls
from cinefold.llm.url_labels import build_seed_labels
from tests.llm.corpora import (
    ascii_lower,
    bag,
    create_df,
    get_executed_plan,
    read_supplied_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string"


@pytest.fixture(scope="module")
def model(spark):
    incomplete_labels = create_df(
        spark,
        [(None, True), ("https://a.example/", None)],
        "url string, blocked boolean",
    )
    return UrlModel.fit(
        with_conflicting_columns(
            build_seed_labels(spark).union(incomplete_labels), "label", "features"
        )
    )


def run_url_filter(spark, model, urls, rules=()):
    rows = classify_urls(
        create_df(spark, enumerate(urls), PAGES_SCHEMA), model, rules
    ).collect()
    return sorted(rows, key=lambda row: row.page_id)


def test_url_parsing_and_rule_matching(spark, model):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://WWW.Example.NET/en/A?q=/#f": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?x=/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "://org/fr/x://y": ("org", "/fr/x://y", "org/fr/"),
        "a?b://É\n.example.com/de/#/": ("É\n.example.com", "/de/", "example.com/de/"),
        "http://net/" + "é" * 200_000: ("net", "/" + "é" * 200_000, "net/"),
    }
    rows = run_url_filter(spark, model, expected, URL_RULES)
    assert [(row.host, row.path, row.rule) for row in rows] == list(expected.values())
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert [row.verdict for row in rows] == [
        verdict_by_rule.get(row.rule, "allow") for row in rows
    ]


def test_rules_override_model_and_ties_prefer_longer_host_then_block(spark, model):
    rules = [
        Rule("block", "example", "/casino/"),
        Rule("allow", "casino.example", "/"),
        Rule("allow", "news.example", "/"),
        Rule("block", "news.example", "/"),
    ]
    rows = run_url_filter(
        spark, model, ["http://casino.example/casino/", "http://news.example/"], rules
    )
    assert [(row.verdict, row.block_probability > 0.5) for row in rows] == [
        ("allow", True),
        ("block", False),
    ]


def test_accuracy_on_held_out_seed_label_sites(spark):
    site = regexp_extract("url", r"([^./]+)\.example", 1)
    is_held_out = pmod(xxhash64(site), lit(4)) == 0
    labels = build_seed_labels(spark)
    rows = classify_urls(
        labels.where(is_held_out), UrlModel.fit(labels.where(~is_held_out))
    ).collect()
    assert sum(row.blocked == (row.verdict == "block") for row in rows) >= 0.8 * len(
        rows
    )


def test_supplied_pages_are_classified_without_shuffles_or_python_udfs(spark, supplied):
    def parse_and_match(url):
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule.name
            for rule in URL_RULES
            if f".{ascii_lower(host)}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        return ascii_lower(host), path, max(matching_rules, key=len, default=None)

    verdicts = url_verdicts(spark, supplied)
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Exchange|html", get_executed_plan(verdicts)
    )
    rows = verdicts.collect()
    pages = read_supplied_rows(supplied, "pages", "page_id", "url")
    assert bag(row[:4] for row in rows) == bag(
        (page_id, *parse_and_match(url)) for page_id, url in pages
    )
    blocked_host_pattern = re.compile("casino|bets|pills|adult|ads|spam")
    model_outcomes = {
        (bool(blocked_host_pattern.search(row.host)), row.verdict)
        for row in rows
        if row.rule is None
    }
    assert model_outcomes == {(True, "block"), (False, "allow")}


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_tables(spark, model):
    duplicate_pages = create_df(
        spark, 2 * [(None, "http://casino.example")], PAGES_SCHEMA
    )
    pages = with_conflicting_columns(duplicate_pages, "host", "grams")
    result_df = classify_urls(pages, model).select(
        "page_id", "host", "grams", "verdict"
    )
    assert bag(result_df) == bag(2 * [(None, "casino.example", "grams", "block")])
    assert run_url_filter(spark, model, []) == []
    untrained_model = UrlModel.fit(build_seed_labels(spark).limit(0))
    assert {row.verdict for row in classify_urls(pages, untrained_model).collect()} == {
        "allow"
    }


@pytest.mark.parametrize("examples", [0, 1_000])
def test_saved_model_round_trips(spark, work, examples):
    fitted_model = UrlModel.fit(build_seed_labels(spark).limit(examples))
    fitted_model.save(spark, work)
    assert UrlModel.load(spark, work) == fitted_model
