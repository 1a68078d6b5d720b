"""BM25 ranking from the written index against the formula in plain Python."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from tessera.plans import search
from tessera.plans.versions import CORPUS_XML_EXCHANGE_SQL


def tokens(text):
    return re.sub(r"[\W_]+", " ", unicodedata.normalize("NFC", text).lower()).split()


def best(docs, queries, k=10):
    held = {i: Counter(tokens(t)) for i, t in docs}
    size, mean = {i: sum(c.values()) for i, c in held.items()}, sum(sum(c.values()) for c in held.values()) / len(held)
    n, found = Counter(t for c in held.values() for t in c), {}
    for q, text in queries:
        wanted = {t: math.log(1 + (len(held) - n[t] + 0.5) / (n[t] + 0.5)) for t in set(tokens(text)) if n[t]}
        scores = {i: sum(w * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * size[i] / mean)) for t, w in wanted.items()) for i, c in held.items() if wanted.keys() & c.keys()}
        found[q] = sorted(((-round(s, 6), i) for i, s in scores.items()))[:k]
    return {(q, r + 1): (i, pytest.approx(-s, abs=2e-6)) for q, rows in found.items() for r, (s, i) in enumerate(rows)}


def test_made_up_documents(spark, tmp_path):
    docs = [(1, "The cat, the CAT!"), (2, "a dog"), (3, "été cat"), (4, "..."), (5, "a dog")]
    queries = [(1, "cat ÉTÉ"), (2, "the a dog dog"), (3, "nothing here"), (4, "")]
    search.write_index(spark.createDataFrame(docs, "doc_id long, text string"), f"{tmp_path}/index")
    asked = spark.createDataFrame(queries, "query_id long, query string")
    got = {(r.query_id, r.rank): (r.doc_id, r.score) for r in search.search(spark, f"{tmp_path}/index", asked, 2).collect()}
    assert got == best(docs, queries, 2) and got[2, 1][0] == 2


def test_prompts_over_the_corpus(spark, sf001, duck):
    got = {(r.eval_id, r.rank): (r.doc_id, r.score) for r in search.fulltext_search_bm25(spark, sf001).collect()}
    docs = duck.sql(f"SELECT doc_id, text FROM ({CORPUS_XML_EXCHANGE_SQL})").fetchall()
    want = best(docs, duck.sql("SELECT eval_id, prompt FROM eval_sets").fetchall())
    assert got.keys() == want.keys()
    # Scores that differ by rounding alone may change places.
    assert all(got[k][1] == want[k][1] for k in want) and sum(got[k][0] != want[k][0] for k in want) <= len(want) / 1000


def test_tasks_pass_on_only_the_best(spark):
    held = spark.range(0, 1000, 1, 3).selectExpr("id AS doc_id", "array(7L) AS terms", "array(1.0D + id % 2) AS parts")
    terms = spark.range(20).selectExpr("id AS query_id", "7L AS term", "1.0D AS weight")
    found = search.best_of_tasks(held, terms, 2).collect()
    assert len(found) == 3 * 20 * 2 and {(r.doc_id, r.score) for r in found} == {(i, 2.0) for i in (1, 3, 333, 335, 667, 669)}
