"""Tests for URL filtering. All URLs here are fictitious."""

from __future__ import annotations

from driftline.llm.queries import URL_RULES, url_verdicts
from driftline.llm.urls import (
    apply_rules,
    fit_url_filter,
    classify_urls,
    load_seed_labels,
)
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

LABELLED_URLS_SCHEMA = "url string, verdict string"


def pages(spark, urls):
    return with_conflicting_columns(make_df(spark, zip(urls), "url string"))


def predict_verdicts(spark, labelled_df, urls, rules=None) -> list[tuple]:
    return collect_rows(
        classify_urls(
            pages(spark, urls), rules or {}, fit_url_filter(labelled_df)
        ).select("url", "verdict")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/#?",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("x://net/fr/\nb://c", "net", "/fr/\nb://c", "net/fr/", "block"),
        ("http://É.example.net/es", "É.example.net", "/es", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        (":///a", "", "/a", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(pages(spark, [url for url, *_ in expected]), URL_RULES)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_seed_labels_generalize_to_unseen_urls_and_rules_take_precedence(spark):
    expected = [
        ("http://royal-casino.example.org/slots/7", "block"),
        ("http://xxx-cams.example.net/adult", "block"),
        ("http://royal-casino.example.com/slots/7", "allow"),
        ("https://www.birdwatching.example.org/articles/2021", "allow"),
        ("https://news.example.net/es/world", "block"),
    ]
    assert_same_rows(
        predict_verdicts(spark, load_seed_labels(spark), dict(expected), URL_RULES),
        expected,
    )


def test_host_and_path_tokens_are_distinct_features(spark):
    rows = [(f"http://tracker.site{n}.example/docs", "block") for n in range(20)]
    rows += [(f"http://docs.site{n}.example/tracker", "allow") for n in range(20)] + [
        (None, "allow"),
        ("x", None),
    ]
    expected = [
        ("http://tracker.new.example/docs", "block"),
        ("http://docs.new.example/tracker", "allow"),
    ]
    assert_same_rows(
        predict_verdicts(
            spark, make_df(spark, rows, LABELLED_URLS_SCHEMA), dict(expected)
        ),
        expected,
    )


def test_handles_edge_case_urls_and_empty_tables(spark):
    urls = [None, None, "", "://", "no address", "http://é.example/" + "雲" * 50_000]
    assert_same_rows(
        predict_verdicts(spark, make_df(spark, [], LABELLED_URLS_SCHEMA), urls),
        [(url, "allow") for url in urls],
    )
    assert predict_verdicts(spark, load_seed_labels(spark), []) == []


def test_url_verdicts_classifies_every_page(spark, data_root):
    rows = collect_rows(url_verdicts(spark, str(data_root / "sf0.01")))
    urls = dict(
        collect_rows(
            run_sql("SELECT page_id, lower(url) FROM pages", data_root / "sf0.01")
        )
    )
    assert len(rows) == len(urls)
    for page_id, host, path, rule, verdict, score in rows:
        assert f"://{host}{path.lower()}" in urls[page_id]
        assert verdict == URL_RULES.get(rule, "block" if score > 0.5 else "allow")
