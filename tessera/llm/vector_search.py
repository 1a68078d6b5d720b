"""Exact search for the largest inner products, in groups of vectors of similar length.

No product exceeds the product of two lengths.  Vectors are cut by length into slices, and
each query first meets the slice of the longest ones.  Its k-th best score there is a
floor that later results must reach, so slices of short vectors are often left out.

Inside a slice, vectors are taken in buckets of falling length.  The floor, divided by the
lengths of query and bucket, is the least cosine that a result of this bucket can have.
Where it is high, the query's largest coordinates confine those of a result to narrow
ranges; where it is low, only the lengths of single vectors prune.  What remains is
verified with exact integer products.

Queries and slices meet in cells of bounded size, which Spark spreads over the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.vector_values import integers, only_size, pieces, usable
from tessera.llm.words import long_ranges
from tessera.sources.tables import load

#: Components are compared as multiples of 1 / SCALE.
SCALE = 256
#: Most vectors (about) and queries in a cell, vectors in a bucket, and queries compared at once.
SLICE, BLOCK, BUCKET, TOGETHER = 16_384, 8_192, 1_024, 1_024
#: From this cosine on, coordinates prune; so many of a query's largest ones are looked at.
SHARP, FOCUS = 0.8, 3
#: Far above the rounding errors of cosines and products of doubles, relative to the lengths.
_SLACK = 1e-9


@dataclass
class Block:
    """Ids, integer vectors and lengths."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, scale: int) -> Block:
        values = integers(rows.column("x").combine_chunks(), scale)
        return cls(rows.column("id").to_numpy(), values, np.sqrt((values.astype(float) ** 2).sum(axis=1)))

    def __getitem__(self, rows) -> Block:
        return Block(self.ids[rows], self.values[rows], self.lengths[rows])


Pairs = tuple[np.ndarray, np.ndarray]


def _by_length(queries: Block, bucket: Block, floor: np.ndarray, k: int) -> Pairs:
    """Pairs whose product may reach the floor or the k-th best of the bucket."""
    with np.errstate(divide="ignore", invalid="ignore"):
        shortest = np.nan_to_num(floor / queries.lengths, nan=-np.inf).min()
    bucket = bucket[bucket.lengths >= shortest * (1 - _SLACK)]
    products = queries.values.astype(float) @ bucket.values.T.astype(float)
    products[queries.ids[:, None] == bucket.ids] = -np.inf
    if len(bucket.ids) > k and np.isneginf(floor).any():
        floor = np.maximum(floor, np.partition(products, -k, axis=1)[:, -k])
    slack = _SLACK * queries.lengths * bucket.lengths.max(initial=0)
    return np.nonzero((products >= (floor - slack)[:, None]) & (products > -np.inf))


def _by_coordinates(queries: Block, bucket: Block, floor: np.ndarray) -> Pairs:
    """Pairs whose largest coordinates allow the cosine that the floor asks for."""
    unit = bucket.values / np.maximum(bucket.lengths, 1)[:, None]
    heading = queries.values / queries.lengths[:, None]
    focus = np.argsort(-np.abs(heading), axis=1)[:, :FOCUS]
    angle = np.arccos(np.clip(np.take_along_axis(heading, focus, axis=1), -1, 1))
    apart = np.arccos(np.minimum(floor / (queries.lengths * bucket.lengths[0]), 1))[:, None]
    low, high = np.cos(np.minimum(angle + apart, np.pi)) - 1e-6, np.cos(np.maximum(angle - apart, 0)) + 1e-6
    found = []
    for coordinate in np.unique(focus[:, 0]):
        of = np.flatnonzero(focus[:, 0] == coordinate)
        order = np.argsort(unit[:, coordinate])
        start, end = np.searchsorted(unit[order, coordinate], low[of, 0]), np.searchsorted(unit[order, coordinate], high[of, 0], "right")
        query, place = np.repeat(of, end - start), order[long_ranges(start, end - start)]
        for n in range(1, focus.shape[1]):
            value = unit[place, focus[query, n]]
            inside = (low[query, n] <= value) & (value <= high[query, n])
            query, place = query[inside], place[inside]
        found.append((query, place))
    query, place = (np.concatenate(c) for c in zip(*found))
    other = queries.ids[query] != bucket.ids[place]
    return query[other], place[other]


def best_products(queries: Block, vectors: Block, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, vector ids and scores of each query's k best vectors with another id.

    Scores below a query's ``floor`` are left out; ties go to the lower id.
    """
    vectors = vectors[np.argsort(-vectors.lengths, kind="stable")]
    floor, best = floor.copy(), (np.zeros(0, np.int64),) * 3
    for rows in pieces(len(vectors.ids), BUCKET):
        bucket = vectors[rows]
        reach = queries.lengths * bucket.lengths[0]
        able = np.flatnonzero(floor <= reach * (1 + _SLACK))
        sharp = floor[able] > np.maximum(SHARP * reach[able], 0)
        found = [best]
        for chosen, propose in ((able[sharp], _by_coordinates), (able[~sharp], lambda *a: _by_length(*a, k))):
            for part in pieces(len(chosen), TOGETHER):
                some = chosen[part]
                query, place = propose(queries[some], bucket, floor[some])
                for part in pieces(len(query), 1 << 16):
                    q, p = some[query[part]], place[part]
                    score = np.einsum("ij,ij->i", queries.values[q], bucket.values[p])
                    enough = score >= floor[q]
                    found.append((q[enough], bucket.ids[p[enough]], score[enough]))
        query, id, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((id, -score, query))
        query, id, score = query[order], id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = query[rank < k], id[rank < k], score[rank < k]
        last = rank == k - 1
        floor[query[last]] = np.maximum(floor[query[last]], score[last])
    return best


def _search(queries: DataFrame, vectors: DataFrame, k: int, scale: int) -> DataFrame:
    """``query, id, score`` of the k best vectors of each ``cell`` for the queries of that cell."""

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(asked) and len(held):
            block = Block.of(asked, scale)
            floor = np.nan_to_num(asked.column("floor").to_numpy(), nan=-np.inf, neginf=-np.inf)
            query, id, score = best_products(block, Block.of(held, scale), floor, k)
            found = [block.ids[query], id, score]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in found], ["query", "id", "score"])

    cell = ["block", "slice"]
    return (queries.select(*cell, "id", "x", "floor").groupBy(*cell).cogroup(vectors.select(*cell, "id", "x").groupBy(*cell))
            .applyInArrow(search, "query long, id long, score long"))


def _length(scale: int):
    @F.arrow_udf("double")
    def length(vectors: pa.Array) -> pa.Array:
        return pa.array(np.sqrt((integers(vectors, scale).astype(float) ** 2).sum(axis=1)))

    return length


def _blocks(rows: int, most: int) -> int:
    return max(-(-rows // most), 1)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5, vector: str = "embedding", id: str = "vec_id",
                 scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, id, score``.

    Products are taken of the integers ``floor(scale * x)``.  Ties go to the lower id, and
    vectors with the query's own id are left out.  Ids are whole numbers.  Rows without an id,
    and vectors that are null or hold null or non-finite components, take no part.  Repeated
    rows are ranked one by one; of queries that share an id, the least vector is asked.
    Other columns play no part, and without queries or vectors the result is empty.
    """
    named = lambda rows: rows.where(usable(F.col(vector)) & F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("x"))
    held = named(vectors).withColumn("length", _length(scale)("x"))
    # Ties in length are cut by id, so that copies of one vector don't share a slice.
    held = held.repartitionByRange(_blocks(named(vectors).count(), SLICE), F.desc("length"), "id")
    held = stored(held.withColumn("slice", F.spark_partition_id()), "vectors-by-length")
    asked = named(queries).groupBy("id").agg(F.min("x").alias("x"))
    only_size(held.select("x").unionByName(asked.select("x")), "x")
    asked = stored(asked.withColumn("length", _length(scale)("x")), "vector-queries")
    blocks = _blocks(asked.count(), BLOCK)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    slices = held.groupBy("slice").agg(F.max("length").alias("longest"))
    longest, last = slices.agg(F.min("slice"), F.max("slice")).first()
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    first = stored(_search(asked.withColumns({"slice": F.lit(longest or 0), "floor": F.lit(None).cast("double")}),
                           held.where(F.col("slice") == (longest or 0)).withColumn("block", every), k, scale), "longest-vectors")

    floors = first.groupBy(F.col("query").alias("id")).agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor"))
    asked = asked.join(floors, "id", "left")
    needed = F.when((F.col("floor") > 0) & (F.col("length") > 0), F.col("floor") / F.col("length") * (1 - _SLACK)).otherwise(0)
    cells = asked.groupBy("block").agg(F.min(needed).alias("needed")).select("*", F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias("slice"))
    cells = stored(cells.where(F.col("slice") > (longest or 0)).join(slices, "slice").where("longest >= needed").select("block", "slice"), "vector-cells")
    rest = _search(asked.join(cells, "block"), held.join(cells, "slice"), k, scale)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return first.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors.where("vec_id % 50 = 0"), vectors).withColumnRenamed("id", "vec_id")
