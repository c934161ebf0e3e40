"""Test URL filter rules and alias resolution on synthetic pages and URLs."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from listinglake.llm.queries import URL_RULES
from listinglake.llm.url_filter import filter_urls
from listinglake.llm.urls import resolve_link
from listinglake.runtime import create_small_frame
from tests.llm.support import uses_python_workers, with_columns


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = create_small_frame(spark, pages, "page_id long, url string, html string")
    result_df = filter_urls(
        with_columns(pages_df, "host", "rule", "node", "targets"),
        create_small_frame(spark, rules, "host string, path string, action string"),
        redirects
        and create_small_frame(spark, redirects, "source string, target string"),
    )
    assert not uses_python_workers(result_df)
    return result_df.orderBy("page_id").collect()


def make_canonical_link_html(url):
    return f'<head><link href="{url}" rel="canonical"></head>'


def test_longest_matching_rule_applies_and_ties_resolve_to_allow(spark):
    cases = {
        "HTTP://A.Example.NET/en/X?y#z": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/?x://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "x://Ü.org/fr/": ("Ü.org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows = run_url_filter(
        spark, [*pages, pages[-1]], [*URL_RULES, ("org", "/fr/", "block")]
    )
    assert [row[1:5] for row in rows] == [*cases.values(), cases[None]]


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, either_join):
    blocked_url = "http://spam.net/a?b=1&c=2"
    allowed_url = "http://example.net/en/ok"
    pages = [
        (
            1,
            "http://mirror.test/x/y",
            make_canonical_link_html(blocked_url.replace("&", "&amp;")),
        ),
        (
            2,
            "https://mirror.test/x/z/",
            "<META HTTP-EQUIV=Refresh content=\"0; URL='../y#top'\">",
        ),
        (3, "http://short.test/0", "long " * 200_000),
        (
            4,
            "http://both.test/",
            make_canonical_link_html("http://spam.net/b")
            + make_canonical_link_html(allowed_url),
        ),
        (5, "http://spam.net/b", None),
        (6, allowed_url, ""),
        (
            7,
            "http://quoting.test/",
            f"<!-- {make_canonical_link_html(blocked_url)} --><a href='{blocked_url}'>",
        ),
        (8, "http://styled.test/", f"<link rel=stylesheet href='{blocked_url}'>"),
        (9, None, make_canonical_link_html(blocked_url)),
    ]
    redirects = [
        (f"http://short.test/{hop}", f"http://short.test/{hop + 1}")
        for hop in range(12)
    ]
    redirects += [
        ("http://short.test/12", "https://MIRROR.test:443/x/z/"),
        (None, blocked_url),
    ]
    rows = run_url_filter(spark, pages, redirects=redirects)
    assert [(row.verdict, row.decided_by) for row in rows] == [
        *[("block", blocked_url)] * 3,
        ("allow", allowed_url),
        ("block", None),
        *[("allow", None)] * 4,
    ]
    assert len({row.alias_class for row in rows[:3]}) == 1


def test_empty_rule_set_allows_all_and_invalid_rules_are_rejected(spark):
    pages = [(None, "http://spam.net/", None)]
    assert [row.verdict for row in run_url_filter(spark, pages, [])] == ["allow"]
    with pytest.raises(ValueError, match="Every rule"):
        run_url_filter(spark, pages, [("net", None, None)])


def test_resolve_link_matches_urljoin(spark):
    base_urls = ["https://a.test", "http://a.test/b/c/d?q"]
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//b.test/g",
        "?y",
        "..",
        "../../../g?x=/..#f",
        "ftp://b/",
    ]
    pairs = [(base, link) for base in base_urls for link in links]
    links_df = create_small_frame(spark, pairs, "base string, link string")
    resolved = links_df.select(resolve_link(F.col("base"), F.col("link"))).collect()
    assert [row[0] for row in resolved] == [urljoin(*pair) for pair in pairs]
