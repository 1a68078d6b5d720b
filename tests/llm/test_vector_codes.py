"""Vector compression against plain k-means on integers, on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm import vector_codes


def plain(vectors, labels, parts=8, entries=16, rounds=6):
    """The same codes by measuring every entry, with Python integers."""
    values = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    n = len(next(iter(values.values()))) // parts
    part = lambda i, p: values[i][p * n:(p + 1) * n]
    books = [[part(i, p) for i in sorted(values)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((distance(part(i, p), e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i in values}
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [part(i, p) for i in values if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = assign()
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), error[i], sum(e for j, e in error.items() if labels[j] == labels[i]), digest) for i, f in found.items()}


def test_compressed_vectors(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i * 3, [float(np.float32(rng.choice([rng.gauss(0, 1), 0.5, -0.25]))) for _ in range(16)], rng.choice([1, 2, None])) for i in range(200)]
    rows += [(1000 + i, rows[i % 5][1], 3) for i in range(50)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [float("inf"), *[0.0] * 15], 2), (-4, [None, *[0.0] * 15], 2), (-5, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, code string")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.compressed_vectors(spark, str(tmp_path)).collect()}
    assert got == plain({i: v for i, v, _ in rows}, {i: g for i, _, g in rows})
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes.compressed_vectors(spark, f"{tmp_path}/none").count() == 0


def test_nearest_entries_and_ties():
    rng = np.random.default_rng(1)
    for count in (1, 5, 64):
        book = vector_codes.Entries(rng.integers(-4, 5, (count, 3)))
        parts = rng.integers(-6, 7, (500, 3))
        distance = ((parts[:, None] - book.entries) ** 2).sum(axis=2)
        found, least = book.nearest(parts)
        assert (found == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_small_groups_get_totals(spark):
    rows = spark.createDataFrame([(g, v) for g, n in ((None, 2500), (7, 1500), (8, 2), (9, 1)) for v in [1] * n], "g int, v long")
    got = vector_codes.with_group_total(rows, "g", "v", "total").distinct().collect()
    assert {r.g: r.total for r in got} == {None: 2500, 7: 1500, 8: 2, 9: 1}


def test_vectors_that_do_not_fit(spark):
    made = lambda *v: spark.createDataFrame(list(enumerate(v)), "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="compared"):
        vector_codes.train_codebooks(made([1.0] * 8, [1.0] * 16))
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.train_codebooks(made([1.0] * 9))
    with pytest.raises(ValueError, match="too large"):
        vector_codes.train_codebooks(made([1e30] * 8))
