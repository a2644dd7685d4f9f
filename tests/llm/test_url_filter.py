"""Tests for the URL filter. All URLs are synthetic."""

import re

import pytest

from ranklake.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from ranklake.sources.tables import create_small_dataframe
from tests.llm.corpus import prose, with_columns
from tests.support import get_executed_plan

NAMES = sorted(
    {
        word
        for word in prose(0, 400).split()
        if word.isalpha() and word.islower() and len(word) > 5
    }
)


def make_labeled_urls_df(spark, rows):
    return create_small_dataframe(spark, rows, "url string, blocked boolean")


def generate_labeled_urls(names):
    for name in names:
        yield f"https://{name}-casino.test/page", True
        yield f"https://{name}.test/pills/page", True
        yield f"https://{name}.test/page", False
        yield f"https://pills-{name}.test/casino/page", False


def pages(spark, urls):
    return create_small_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_labeled_urls_df(
            spark,
            [
                *generate_labeled_urls(NAMES[:40]),
                (None, True),
                ("https://a.test", None),
            ],
        )
    )


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    urls, expected_blocked = zip(*generate_labeled_urls(NAMES[40:80]))
    assert (
        tuple(
            row.verdict == BLOCK
            for row in classify_urls(pages(spark, urls), model).collect()
        )
        == expected_blocked
    )


def test_fit_converges_to_maximum_likelihood_estimate(spark):
    rows = [(f"https://a.test/?{i}", i < 3) for i in range(4)]
    fitted_model = fit_url_model(
        make_labeled_urls_df(spark, rows), buckets=64, steps=400, penalty=0.0
    )
    [prediction] = classify_urls(
        pages(spark, ["https://a.test/"]), fitted_model
    ).collect()
    assert prediction.block_probability == pytest.approx(0.75, abs=1e-3)


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    rules = [
        UrlRule(BLOCK, "net", "/"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.net", "/en/"),
    ]
    cases = {
        "http://Casino.EXAMPLE.net/en/A?x=/#y": (
            "casino.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://NET/\n://b": ("net", "/\n://b", "net/", BLOCK),
        "http://É.net?to=http://b.net/": ("É.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "a.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    for row, expected in zip(
        classify_urls(pages(spark, cases), model, rules).collect(), cases.values()
    ):
        assert (row.host, row.path, row.rule, row.verdict)[: len(expected)] == expected
        assert row.verdict in (ALLOW, BLOCK)


def test_suffix_of_long_url_affects_score(spark, model):
    prefix = "https://a.test/" + "é" * 100_000
    clean, spam = classify_urls(
        pages(spark, [prefix + "/page", prefix + "/pills/page"]), model
    ).collect()
    assert spam.block_probability > clean.block_probability


def test_handles_empty_input_duplicates_and_column_name_collisions(spark, model):
    assert classify_urls(pages(spark, []), model).collect() == []
    duplicate_pages = with_columns(
        pages(spark, ["https://casino.test"] * 2), "host", "verdict", "rule", "rows"
    )
    verdicts = classify_urls(
        duplicate_pages, fit_url_model(make_labeled_urls_df(spark, []))
    )
    assert [(row.host, row.verdict, row.rows) for row in verdicts.collect()] == [
        ("casino.test", ALLOW, "theirs")
    ] * 2
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(verdicts))
    with pytest.raises(ValueError):
        UrlRule("maybe", "net")
