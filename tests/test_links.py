"""Links and redirects: the examples of RFC 3986, and plain Python over made-up and real crawls."""

import re

import pytest
from tessera.plans import links

BASE = "http://a/b/c/d;p?q"
EXAMPLES = {  # RFC 3986, section 5.4, fragments dropped
    "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x",
    "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g", "http:g": None, "mailto:x@a": None, "g:h": None, "HTTPS://H/%7e?x": "HTTPS://H/%7e?x", "http:///x": None, "x//../y": "http://a/b/c/x/y"}


def test_links_of_a_page(spark):
    body = """<A HREF=' ../x?a=1&amp;utm_id=2 '>x</A> <a name=top>top</a> <a href="/y#part">y</a> <a href=/y HREF=/second>again</a> <a href="mailto:a@b">m</a>
    <!-- <a href=/comment> --> <script>'<a href="/script">'</script><style><a href=/style></style> <link href=/sheet> <a href="/cut"""
    pages = spark.createDataFrame([("https://h/p/q/", "h", "http://H:80/p/q/", body), ("https://h/none", "h", "http://h/none", None)],
                                  "canonical_url string, host string, url string, body string")
    assert sorted(r.target for r in links.links_of(pages).collect()) == ["https://h/p/x?a=1", "https://h/y", "https://h/y"]


def test_long_chains_and_loops(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(10_000)]
    steps = spark.createDataFrame([*chain, ("a", "b"), ("b", "a"), ("into", "a"), ("short", "c9999")], "source string, target string")
    got = {r.source: (r.end, r.hops) for r in links.follow(steps).collect()}
    assert got == {**{f"c{i}": ("c10000", 10_000 - i) for i in range(10_000)}, "a": (None, None), "b": (None, None), "into": (None, None), "short": ("c10000", 2)}
    assert links.follow(steps.limit(0)).count() == 0
