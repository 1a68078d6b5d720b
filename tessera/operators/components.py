"""Connected components of an edge DataFrame by alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond").

Each round is a handful of joins and aggregations on (node, node) pairs; the
number of rounds grows with the logarithm of the component size, not with
its diameter, so long chains converge quickly.  Every round's edges are
written to the shared folder, which cuts the lineage and lets
a lost executor recompute only the current round.  A hub node (one component
holding a third of the nodes) only ever appears as a join key with a single
matching row on the other side, which adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _large_star(e: DataFrame) -> DataFrame:
    nbr = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (nbr.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.unionByName(m.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one edge to a smaller node and that node is a root."""
    multi = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not multi.isEmpty():
        return False
    heads = e.select(F.col("u").alias("v")).distinct()
    return e.join(heads, "v", "left_semi").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the least
    node of its connected component.  Raises if ``max_rounds`` is reached."""
    e = (edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
         .where(F.col("u") != F.col("v")).distinct())
    e = materialize(e, "components")
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = materialize(_small_star(_large_star(e)), "components")
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = e.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
