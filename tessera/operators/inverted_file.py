"""Approximate nearest neighbours by an inverted file with compressed residuals.

Vectors are scaled to length 1 and filed under the nearest of about sqrt(n) centroids.  In
its cell, a vector is held as one byte per component: its rounded difference from the
centroid.  A query visits its nearest cells, draws up a short list from these codes, and only
that list is compared by true cosine.  With the number of cells growing with the data, the
work for clustered vectors grows about as n^1.5.

How many cells a query visits is measured, not fixed: ``TRIAL_QUERIES`` vectors are compared
with all others, and the index takes the fewest cells that hold the wanted share of their true
neighbours.  Vectors without clusters therefore get many visits, clustered ones few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.vectors import usable
from tessera.session import materialize

#: Vectors per cell, at most, that the centroids are fitted to.
TRAINING_ROWS = 100
TRIAL_QUERIES = 200
#: Rows that a task compares queries with, and queries that it gets, at most about.
BLOCK_ROWS, ASKED_ROWS = 100_000, 25_000
#: Queries that are compared at a time.
QUERY_ROWS = 128
#: What ``search`` returns.
NEIGHBOURS = "vec_id bigint, rank int, neighbor_id bigint, cosine double"


@dataclass
class InvertedFile:
    """``vectors`` (id, v, unit, cell), the centroids and sizes of the cells, and cells per query."""

    vectors: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    probes: int


def _stack(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.float32)


def _distances(unit: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids ** 2).sum(axis=1) - 2 * unit @ centroids.T


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            v = np.stack(rows["v"].to_numpy()).astype(np.float64)
            length = np.linalg.norm(v, axis=1, keepdims=True)
            yield rows.assign(unit=list((v / np.where(length == 0, 1, length)).astype(np.float32)))


def _true_neighbours(vectors: DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query, with their cells: one pass over ``vectors``."""
    asked, ids = _stack(queries["unit"]), queries["id"].to_numpy()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            score = asked @ _stack(rows["unit"]).T
            score[ids[:, None] == rows["id"].to_numpy()[None]] = -2
            best = np.argsort(-score, axis=1)[:, :k]
            yield pd.DataFrame({"query": np.repeat(np.arange(len(ids)), best.shape[1]), "cell": rows["cell"].to_numpy()[best].ravel(),
                                "score": np.take_along_axis(score, best, axis=1).ravel()})

    found = vectors.select("id", "unit", "cell").mapInPandas(nearest, "query int, cell int, score float").where("score > -2")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()


def build_index(vectors: DataFrame, id_col: str, vec_col: str, k: int = 10, recall: float = 0.95) -> InvertedFile | None:
    """An index of all rows that have an id and a vector of finite components; None if there are none.

    ``recall`` is the share of the true ``k`` nearest that lie in the cells a query visits.
    """
    rows = usable(vectors, id_col, vec_col).where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    columns = f"id bigint, v {rows.schema['v'].dataType.simpleString()}, unit array<float>"
    rows = materialize(rows.mapInPandas(_unit, columns))
    n = rows.count()
    if not n:
        return None
    cells = int(np.ceil(n ** 0.5))
    by_hash = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.where(by_hash <= TRAINING_ROWS * cells / n).select(array_to_vector("unit").alias("features"))
    model = KMeans(k=cells, maxIter=8, seed=1, initMode="random").fit(sample.cache())
    centroids = np.array(model.clusterCenters(), np.float32)
    sample.unpersist()

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                yield part.assign(cell=np.argmin(_distances(_stack(part["unit"]), centroids), axis=1).astype(np.int32))

    filed = materialize(rows.mapInPandas(file, f"{columns}, cell int"))
    sizes = np.zeros(len(centroids), np.int64)
    for row in filed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    queries = filed.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(TRIAL_QUERIES).select("id", "unit").toPandas()
    truth = _true_neighbours(filed, queries, k)
    place = np.argsort(np.argsort(_distances(_stack(queries["unit"]), centroids), axis=1), axis=1)
    needed = np.sort(place[truth["query"], truth["cell"]])
    probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else 1
    return InvertedFile(filed, centroids, sizes, probes)


def _wanted(unit: np.ndarray, index: tuple[np.ndarray, np.ndarray, int], k: int) -> np.ndarray:
    """Which cells (columns) each query (row) visits.

    A query goes on past the usual number of cells until it has met more than ``k`` rows.
    """
    centroids, sizes, probes = index
    order = np.argsort(_distances(unit, centroids), axis=1)
    met = np.cumsum(sizes[order], axis=1)
    count = np.maximum(probes, (met <= k).sum(axis=1) + 1)
    wanted = np.zeros(order.shape, bool)
    np.put_along_axis(wanted, order, np.arange(order.shape[1]) < count[:, None], axis=1)
    return wanted


def visits(index: InvertedFile, k: int = 10) -> DataFrame:
    """``id``, ``unit`` and ``cell`` for every cell that a query visits."""
    cells = index.centroids, index.sizes, index.probes

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(cells=[np.flatnonzero(w).astype(np.int32) for w in _wanted(_stack(rows["unit"]), cells, k)])

    return index.vectors.select("id", "unit").mapInPandas(route, "id bigint, unit array<float>, cells array<int>").select("id", "unit", F.explode("cells").alias("cell"))


def search(index: InvertedFile, k: int = 10) -> DataFrame:
    """``vec_id``, ``rank``, ``neighbor_id`` and true ``cosine`` of about the ``k`` nearest rows of every row.

    Rows are dealt into large blocks that hold a part of every cell.  A query is sent once to
    each block, not to each cell, and leaves one short list there.
    """
    cells, centroids, listed = (index.centroids, index.sizes, index.probes), index.centroids, 2 * k
    n, cores = int(index.sizes.sum()), index.vectors.sparkSession.sparkContext.defaultParallelism
    blocks, askers = -(-n // BLOCK_ROWS), max(-(-n // ASKED_ROWS), min(cores, -(-n // QUERY_ROWS)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                rest = _stack(rows["unit"]) - centroids[rows["cell"].to_numpy()]
                scale = np.maximum(np.abs(rest).max(axis=1), 1e-12) / 127
                codes = np.rint(rest / scale[:, None]).astype(np.int8)
                yield pd.DataFrame({"id": rows["id"], "cell": rows["cell"], "scale": scale, "code": [c.tobytes() for c in codes]})

    def shortlist(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"vec_id": [], "neighbor_id": [], "score": []})
        cell, others = held["cell"].to_numpy(), held["id"].to_numpy()
        near = np.frombuffer(b"".join(held["code"]), np.int8).reshape(len(held), -1) * held["scale"].to_numpy(np.float32)[:, None]
        near += centroids[cell]
        asked, found = asked.sort_values("cell"), []  # neighbours visit the same cells, and only these are compared
        for low in range(0, len(asked), QUERY_ROWS):
            ids, unit = asked["id"].to_numpy()[low:low + QUERY_ROWS], _stack(asked["unit"].iloc[low:low + QUERY_ROWS])
            wanted = _wanted(unit, cells, k)
            at = np.flatnonzero(wanted.any(axis=0)[cell])
            take = min(listed, len(at))
            if not take:
                continue
            score = unit @ near[at].T
            score[~wanted[:, cell[at]] | (ids[:, None] == others[at][None])] = -2
            best = np.argpartition(-score, take - 1, axis=1)[:, :take]
            found.append(pd.DataFrame({"vec_id": np.repeat(ids, take), "neighbor_id": others[at][best].ravel(),
                                       "score": np.take_along_axis(score, best, axis=1).ravel()}))
        found = pd.concat(found) if found else pd.DataFrame({"vec_id": [], "neighbor_id": [], "score": []})
        return found[found["score"] > -2]

    @F.pandas_udf("double")
    def cosine(one: pd.Series, other: pd.Series) -> pd.Series:
        if not len(one):
            return pd.Series([], dtype=float)
        a, b = (np.stack(x.to_numpy()).astype(np.float64) for x in (one, other))
        length = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        return pd.Series((a * b).sum(axis=1) / np.where(length == 0, 1, length))

    deal = lambda seed, parts: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = index.vectors.select("id", "unit", "cell", deal(2, askers).alias("a"), every(blocks).alias("b"))
    held = (index.vectors.select("id", "unit", "cell").mapInPandas(encode, "id bigint, cell int, scale float, code binary")
            .select("id", "scale", "code", "cell", deal(3, blocks).alias("b"), every(askers).alias("a")))
    near = asked.groupBy("a", "b").cogroup(held.groupBy("a", "b")).applyInPandas(
        shortlist, "vec_id bigint, neighbor_id bigint, score float").repartition("vec_id")
    best = Window.partitionBy("vec_id").orderBy(F.desc("score"), "neighbor_id")
    near = near.dropDuplicates(["vec_id", "neighbor_id"]).withColumn("place", F.row_number().over(best)).where(F.col("place") <= listed)
    full = index.vectors.dropDuplicates(["id"])
    pairs = (near.join(full.select(F.col("id").alias("neighbor_id"), F.col("v").alias("other")), "neighbor_id")
             .join(full.select(F.col("id").alias("vec_id"), F.col("v").alias("one")), "vec_id")
             .select("vec_id", "neighbor_id", cosine("one", "other").alias("cosine")))
    order = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "neighbor_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("vec_id", F.col("rank").cast("int"), "neighbor_id", "cosine"))
