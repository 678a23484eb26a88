"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from ringlift.llm import queries
from ringlift.llm.url_filter import SiteRule, UrlVocabulary, classify_urls
from ringlift.operators.frames import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/casino?x#y": (
            "a.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "https://example.net?to=/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "http://www.example.com/de/1": (
            "www.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        "example.net/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = classify_urls(
        make_pages_df(spark, enumerate(cases)), queries.SITE_RULES
    )
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://CASINO24.test/casino": ("block", 2, 0, 0.0, ["casino"]),
        "http://a.test/?q=%70orn": ("block", 1, 0, 0.0, ["porn"]),
        "http://essex.test/specialist/alphabet/ésex": ("allow", 0, 0, 0.0, []),
        "http://poker.test/poker/poker": ("allow", 0, 3, 0.75, ["poker"]),
        "http://free.test/buy": ("allow", 0, 2, 0.5, ["buy", "free"]),
        "http://a.test/"
        + "y/" * 200_000
        + "cheap_pills": ("block", 0, 2, 1.25, ["cheap", "pills"]),
    }
    result_df = classify_urls(make_pages_df(spark, enumerate(cases))).drop(
        "host", "path", "rule"
    )
    assert_rows(
        result_df, [(page_id, *result) for page_id, result in enumerate(cases.values())]
    )


def test_handles_tied_rules_edge_case_ids_and_empty_input(spark):
    rules = [SiteRule("block", "a.test", "/"), SiteRule("allow", "test", "/ab")]
    url = "http://a.test/ab"
    result_df = classify_urls(
        make_pages_df(spark, [(1, url), (1, url), (None, url)]),
        rules,
        UrlVocabulary((), {}),
    )
    assert_rows(
        result_df.select("page_id", "verdict"),
        [(1, "block"), (1, "block"), (None, "block")],
    )
    assert classify_urls(make_pages_df(spark, []), rules).count() == 0
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(make_pages_df(spark, []), [SiteRule("maybe", "test", "/")])


def test_classifies_every_page_in_corpus(spark, medium_data):
    result_pdf = queries.url_verdicts(spark, medium_data).toPandas()
    assert len(result_pdf) == 250 and set(
        result_pdf.verdict[result_pdf.rule.isna()]
    ) == {"allow", "block"}
