"""URL canonicalization, blocklist matching and HTML extraction."""

from tessera.functions.html import extract
from tessera.plans.crawl import match_blocklist

URLS = {
    "http://Example.COM:80/a/b?utm_source=x&id=3&Ref=y#frag": "https://example.com/a/b?id=3",
    "https://example.com.:443": "https://example.com/",
    "https://example.com/p?sessionid=1&page=2&ref=x": "https://example.com/p?page=2",
    "https://h.example:8080/x?UTM_Medium=rss": "https://h.example:8080/x",
    "https://h.example/x?q=a%20b&utm=1": "https://h.example/x?q=a%20b&utm=1",
}


def test_blocklist_exact_and_wildcard(spark):
    hosts = spark.createDataFrame([("a.bad.example",), ("bad.example",), ("good.example",),
                                   ("x.y.bad.example",)], "host string")
    pats = spark.createDataFrame([("*.bad.example", "spam", "bad.example", None),
                                  ("bad.example", "spam", None, "bad.example")],
                                 "pattern string, category string, domain string, exact string")
    got = sorted((r.host, r.pattern) for r in match_blocklist(hosts, pats).collect())
    assert got == [("a.bad.example", "*.bad.example"), ("bad.example", "bad.example"),
                   ("x.y.bad.example", "*.bad.example")]


def test_html_extraction_handles_broken_markup():
    html = ("<HTML lang='EN'><head><title> A &amp; B </title><script>var s='</p><b>';</script></head>"
            "<body><nav>Home</nav><div class='ad'>Buy</div><article><h1>Head</h1><p>One &eacute;"
            "<p>Two <b>bold</article><footer>foot</footer></body></html>")
    lang, title, text = extract(html)
    assert lang == "en" and title == "A & B"
    assert text.split("\n") == ["Head", "One é", "Two bold"]
    assert extract("<div id=\"content\"><p>Only content</p></div>")[2] == "Only content"
    assert extract("plain text, not html")[2] == ""
