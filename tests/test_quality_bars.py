"""Jobs without an exact SQL statement, checked against brute force, exact
counterparts or held-out labels."""

import re
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import activity as A
from tessera.plans import corpus as C
from tessera.plans import  scoring


def test_text_stats_match_python_on_odd_rows(spark, odd_dir):
    texts = {r.doc_id: r.text for r in C.normalize_text(spark, odd_dir).collect()}
    got = {r.doc_id: r for r in C.doc_text_stats(spark, odd_dir).collect()}
    for k, t in texts.items():
        ws = [w for w in re.split("[ \n]+", t) if w]
        n = len(ws)
        letters = sum(1 for ch in t if unicodedata.category(ch).startswith("L"))
        upper = sum(1 for ch in t if unicodedata.category(ch) == "Lu")
        g = got[k]
        assert g.n_words == n and g.n_lines == t.count("\n") + 1
        if n:
            assert abs(g.mean_word_len - sum(map(len, ws)) / n) < 1e-9
        assert (g.upper_ratio is None) == (letters == 0)


def test_approx_distinct_users_within_bound(spark, sf001):
    exact = (A.clean_events(spark, sf001).where(F.col("user_id").isNotNull())
             .groupBy("event_date").agg(F.count_distinct("user_id").alias("u")))
    approx = A.approx_daily_distinct_users(spark, sf001)
    for r in approx.join(exact, "event_date").collect():
        assert abs(r.users_approx - r.u) <= 0.03 * r.u
        if r.u < 100:
            assert r.users_approx == r.u


def test_classifiers_reach_their_auc_on_held_out_labels(spark, data_root):
    sf01 = f"{data_root}/sf0.1"
    assert scoring.heldout_auc(spark, sf01, "quality") >= 0.80
    assert scoring.heldout_auc(spark, sf01, "toxicity") >= 0.85
