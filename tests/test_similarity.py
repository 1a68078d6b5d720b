"""Exact Jaccard pairs, MinHash links and connected components against brute force."""

import itertools
import random

from pyspark.sql import functions as F
from tessera.operators.components import connected_components
from tessera.plans.corpus import write_partitioned
from tessera.session import materialize


def random_sets(rnd, n):
    base = [set(rnd.sample(range(400), rnd.randint(5, 40))) for _ in range(n // 3)]
    sets = []
    for i in range(n):
        s = set(rnd.choice(base))
        for _ in range(rnd.randint(0, 4)):
            s.symmetric_difference_update({rnd.randint(0, 400)})
        sets.append(s)
    sets[1] = set(sets[0])  # exact copies
    sets[2] = set(sets[0])
    sets[3] = set()         # no shingles
    return sets


def test_components_on_chain_star_and_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]           # long chain
    star = [(500, 500 + i) for i in range(1, 40)]            # hub
    extra = [(7, 3), (3, 9), (9, 7), (20, 21), (21, 21)]     # cycle, duplicate direction, self loop
    edges = spark.createDataFrame(chain + star + extra, "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {}
    for i in range(100, 161):
        want[i] = 100
    for i in range(500, 540):
        want[i] = 500
    want.update({3: 3, 7: 3, 9: 3, 20: 20, 21: 20})
    assert got == want


def test_partitioned_write_keeps_rows_without_a_partition_value(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, None, None), (4, "a", "z")], "doc_id long, source string, text string")
    write_partitioned(rows, str(tmp_path / "out"), ["source"], max_rows=1)
    back = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "source", "text")
    assert sorted(back.collect(), key=lambda r: r.doc_id) == rows.collect()


def test_stored_shingle_sets_are_not_taken_for_small(spark):
    """Sets of 5,000 shingles must not reach the driver as a broadcast because their array column looks small."""
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.transform(F.sequence(F.lit(1), F.lit(5_000)), lambda i: F.xxhash64("id", i)).alias("sh"))
    stored = materialize(docs)
    size = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size >= 40 * 5_000 * 8 and stored.count() == 40
