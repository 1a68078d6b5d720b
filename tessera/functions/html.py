"""Main-text extraction from raw HTML, as a vectorized UDF over the body column.

Pages are parsed with the standard library's tolerant ``html.parser`` (no
regular expressions over markup: bodies have unclosed tags, upper-case tags
and ``</p>`` inside scripts).  Main text is the content of ``<article>``, or of
``<div id="content">`` when a page has no article, minus scripts, styles,
navigation, ad blocks and footers; entities are decoded and every paragraph
becomes one line.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

SKIP_TAGS = {"script", "style", "nav", "footer", "aside", "noscript", "template", "iframe"}
BLOCK_TAGS = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "br", "tr",
              "blockquote", "pre", "section", "article", "header", "table", "dd", "dt", "figcaption"}
VOID_TAGS = {"br", "img", "hr", "meta", "link", "input", "source", "wbr", "area", "base", "col"}
AD_MARK = re.compile(r"(^|[\s_-])(ad|ads|advert|advertisement|sponsor|sponsored|promo|banner)($|[\s_-])", re.I)
SPACES = re.compile(r"\s+")


class _Extractor(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lang = None
        self.title_parts: list[str] | None = None
        self.title: str | None = None
        self.stack: list[tuple[str, bool, str | None]] = []  # tag, skipping, main kind
        self.skip = 0
        self.main: dict[str, list[str]] = {"article": [], "content": []}
        self.in_main: list[str] = []

    def _open(self, tag, attrs):
        a = {k.lower(): (v or "") for k, v in attrs}
        if tag == "html" and self.lang is None and a.get("lang"):
            self.lang = a["lang"].strip().lower()
        if tag == "title" and self.title is None:
            self.title_parts = []
        skipping = tag in SKIP_TAGS or bool(AD_MARK.search(a.get("class", ""))) or \
            bool(AD_MARK.search(a.get("id", "")))
        kind = None
        if tag == "article":
            kind = "article"
        elif tag == "div" and a.get("id", "").strip().lower() == "content":
            kind = "content"
        return skipping, kind

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        skipping, kind = self._open(tag, attrs)
        if tag in BLOCK_TAGS:
            self._newline()
        if tag in VOID_TAGS:
            return
        if tag == "p" and self.stack and self.stack[-1][0] == "p":
            self._close_top()
        self.stack.append((tag, skipping, kind))
        if skipping:
            self.skip += 1
        if kind:
            self.in_main.append(kind)

    def handle_startendtag(self, tag, attrs):
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            self._newline()

    def _close_top(self):
        tag, skipping, kind = self.stack.pop()
        if skipping:
            self.skip -= 1
        if kind and self.in_main:
            self.in_main.pop()
        if tag == "title" and self.title_parts is not None:
            self.title = SPACES.sub(" ", "".join(self.title_parts)).strip()
            self.title_parts = None
        if tag in BLOCK_TAGS:
            self._newline()

    def handle_endtag(self, tag):
        tag = tag.lower()
        if not any(t == tag for t, _, _ in self.stack):
            if tag in BLOCK_TAGS:
                self._newline()
            return
        while self.stack:
            top = self.stack[-1][0]
            self._close_top()
            if top == tag:
                break

    def _newline(self):
        for kind in set(self.in_main):
            self.main[kind].append("\n")

    def handle_data(self, data):
        if self.title_parts is not None:
            self.title_parts.append(data)
            return
        if self.skip or not self.in_main:
            return
        for kind in set(self.in_main):
            self.main[kind].append(data)

    def result(self):
        if self.title_parts is not None and self.title is None:
            self.title = SPACES.sub(" ", "".join(self.title_parts)).strip()
        parts = self.main["article"] if "".join(self.main["article"]).strip() else self.main["content"]
        lines = [SPACES.sub(" ", ln).strip() for ln in "".join(parts).split("\n")]
        text = "\n".join(ln for ln in lines if ln)
        return self.lang, self.title, text


def extract(html: str):
    """(lang, title, text) of one page."""
    p = _Extractor()
    try:
        p.feed(html)
        p.close()
    except Exception:  # malformed markup: keep what was parsed
        pass
    return p.result()


PAGE_SCHEMA = StructType([StructField("lang", StringType()), StructField("title", StringType()),
                          StructField("text", StringType())])


@pandas_udf(PAGE_SCHEMA)
def extract_page(bodies: pd.Series) -> pd.DataFrame:
    rows = [extract(b) if isinstance(b, str) else (None, None, None) for b in bodies]
    return pd.DataFrame(rows, columns=["lang", "title", "text"])
