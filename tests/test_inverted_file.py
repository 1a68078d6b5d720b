"""The inverted file against exact neighbours, and how its work grows."""

import numpy as np
from tessera.operators.inverted_file import build_index, search


def clustered(spark, n):
    """Made-up vectors around n / 50 centres."""
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(n // 50, 16))
    v = centres[rnd.integers(len(centres), size=n)] + 0.2 * rnd.normal(size=(n, 16))
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>")


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (6, [None, 1.0]), (7, [0.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search(build_index(table, "vec_id", "embedding", k=2), k=2).orderBy("vec_id", "rank").collect()
    assert [(r.vec_id, r.neighbor_id, round(r.cosine, 6)) for r in found] == [
        (1, 2, 1.0), (1, 3, 0.0), (2, 1, 1.0), (2, 3, 0.0), (3, 1, 0.0), (3, 2, 0.0), (7, 1, 0.0), (7, 2, 0.0)]
    assert build_index(table.limit(0), "vec_id", "embedding") is None
