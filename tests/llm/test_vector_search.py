"""Exact inner-product search against all products, on small made-up vectors."""

import math
import random

import numpy as np
import pytest

from tessera.llm import vector_search


def plain(queries, vectors, k=5):
    """All products with Python integers."""
    whole = lambda v: [math.floor(256 * x) for x in v]
    found = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole(x), whole(y))), i) for i, y in vectors if i != q)
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.fixture
def small_blocks(monkeypatch):
    for name, size in (("SLICE", 60), ("BLOCK", 20), ("BUCKET", 16), ("TOGETHER", 7)):
        monkeypatch.setattr(vector_search, name, size)


def made_vectors(kind, n=300, size=6):
    rng = random.Random(kind)
    if kind == "long and short":
        return [(i, [rng.gauss(0, 1) * rng.choice([0.01, 1, 9]) for _ in range(size)]) for i in range(n)]
    if kind == "copies":
        some = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
        return [(i, rng.choice(some)) for i in range(n)]
    if kind == "near copies":
        return [(i, [1 + rng.gauss(0, 0.02), *(rng.gauss(0, 0.02) for _ in range(size - 1))]) for i in range(n)]
    return [(i, [rng.choice([-1.0, 0.0]) for _ in range(size)]) for i in range(n)]


@pytest.mark.parametrize("kind", ["long and short", "copies", "near copies", "no positive product"])
def test_blocks_find_the_best(kind, small_blocks):
    rows = made_vectors(kind)
    block = vector_search.Block(np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows])).astype(np.int64), None)
    block.lengths = np.sqrt((block.values ** 2).sum(axis=1))
    query, id, score = vector_search.best_products(block[:90], block, np.full(90, -np.inf), 5)
    want = plain(rows[:90], rows)
    assert list(zip(query.tolist(), id.tolist(), score.tolist())) == [(q, i, s) for q, _, i, s in want]


@pytest.mark.parametrize("kind", ["long and short", "copies"])
def test_search_in_tables(spark, small_blocks, kind):
    rows = made_vectors(kind)
    odd = [(600, None), (650, [float("nan")] * 6), (601, [None] * 6), (602, [float("-inf")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, score int, slice string")
    got = vector_search.top_products(table.where("vec_id % 7 = 0"), table).collect()
    assert sorted(map(tuple, got)) == plain([r for r in rows if r[0] % 7 == 0], rows)
    if kind == "copies":
        assert vector_search.top_products(table.limit(0), table).count() == 0
        assert vector_search.top_products(table, table.limit(0)).count() == 0


def test_few_and_repeated_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = vector_search.top_products(table.where("vec_id < 2"), table).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 2, -65536), (1, 1, 0, 32768), (1, 2, 2, -32768)]
