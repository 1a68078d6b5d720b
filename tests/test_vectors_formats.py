"""Vector search against numpy, k-means against a plain numpy loop, format round trips."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from tessera.plans.corpus import split_and_mix


def vectors(spark, n=300, dim=8, seed=1):
    rnd = np.random.default_rng(seed)
    v = rnd.normal(size=(n, dim)).astype(np.float32)
    v[5] = v[4]  # duplicate vector: ties broken by id
    rows = [(int(i) * 3 + 1, [float(x) for x in v[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), rows


def brute_knn(rows, k):
    ids = np.array([r[0] for r in rows])
    v = np.array([r[1] for r in rows], dtype=np.float64)
    vn = v / np.linalg.norm(v, axis=1, keepdims=True)
    s = vn @ vn.T
    np.fill_diagonal(s, -np.inf)
    out = {}
    for i in range(len(ids)):
        idx = np.lexsort((ids, -s[i]))[:k]
        out[ids[i]] = list(ids[idx])
    return out


def test_splits_are_disjoint_complete_and_stable(spark):
    docs = spark.createDataFrame([(i, "s%d" % (i % 3)) for i in range(2000)], "doc_id long, source string")
    reg = spark.createDataFrame([("s0", 0.5, True), ("s1", 0.5, True), ("s2", 1.0, False)],
                                "source string, mix_weight double, active boolean")
    a = split_and_mix(docs, reg)
    b = split_and_mix(docs.repartition(7), reg)
    assert a.count() == 2000 and a.select("doc_id").distinct().count() == 2000
    assert a.exceptAll(b).count() == 0
    assert a.where((F.col("source") == "s2") & F.col("in_mix")).count() == 0
    assert a.where((F.col("split") != "train") & (F.col("source") != "s2") & ~F.col("in_mix")).count() == 0
