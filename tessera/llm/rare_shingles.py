"""Exact search for similar sets among many that have most of their shingles in common.

All sets sort their shingles in one global order, rare ones first.  Two sets that are
similar enough then share a shingle early in both, so only sets that meet in such an early
shingle are compared.  What a template gives to all its copies is frequent, sorts last,
and brings no sets together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WHITE, pieces, shingle_sets

#: Counters for the frequency of shingles, a table of 4 MB whatever the number of sets.
#: Shingles that share a counter only move in the order; no result depends on it.
COUNTERS = 1 << 20
#: Sets that meet in one shingle are compared in parts of about this many.
PART = 2_000


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for words in pieces(batch.column("text"), WHITE, lower=True):
                for shingles in shingle_sets(words, size):
                    np.add.at(total, shingles % COUNTERS, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["counter", "n"])

    rows = texts.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(COUNTERS, np.uint32)
    found[rows["counter"].to_numpy()] = np.minimum(rows["n"].to_numpy(), 0xFFFFFFFF)
    return found


def crowded_pairs(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (one, other) of ``sets`` (set, component, text) in different components that may be similar.

    No pair with a Jaccard similarity of at least ``percent`` / 100 is missing.  Sets of sizes
    x <= y that reach this share at least p / (100 + p) * (x + y) shingles.  The first one they
    share is therefore among the first x - 2p / (100 + p) * x + 1 of the smaller set and the
    first y - p / 100 * y + 1 of the larger, and enough shingles follow it in both.
    """
    frequency = _frequencies(sets, size)

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in pieces(batch.column("text"), WHITE, lower=True):
                row, shingle, place, length = [], [], [], []
                for s in shingle_sets(words, size):
                    n = len(s) - (percent * len(s) + 99) // 100 + 1
                    s = s[np.lexsort((s, frequency[s % COUNTERS]))]
                    row.append(np.full(n, at))
                    shingle.append(s[:n])
                    place.append(np.arange(1, n + 1))
                    length.append(np.full(n, len(s)))
                    at += 1
                if row:
                    row = pa.array(np.concatenate(row))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("set").take(row), batch.column("component").take(row),
                         pa.array(np.concatenate(shingle).astype(np.uint64).view(np.int64)), pa.array(np.concatenate(place).astype(np.int64)),
                         pa.array(np.concatenate(length).astype(np.int64))], ["set", "component", "shingle", "place", "length"])

    places = sets.select("set", "component", "text").mapInArrow(early, "set binary, component binary, shingle long, place long, length long")
    part = lambda value, share, whole: F.floor((value * share + whole - 1) / whole)
    meeting = (places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("shingle", F.ceil(F.col("n") / PART).alias("parts")))
    places = places.join(meeting, "shingle")
    smaller = places.where(F.col("place") <= F.col("length") - part(F.col("length"), 2 * percent, 100 + percent) + 1).select(
        "shingle", F.pmod(F.xxhash64("set"), "parts").alias("part"), F.struct("length", "set", "place", "component").alias("a"))
    larger = places.select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           F.struct("length", "set", "place", "component").alias("b"))
    ordered = (F.col("a.length") < F.col("b.length")) | ((F.col("a.length") == F.col("b.length")) & (F.col("a.set") < F.col("b.set")))
    close = F.col("a.length") * 100 >= F.col("b.length") * percent
    enough = (F.least(F.col("a.length") - F.col("a.place"), F.col("b.length") - F.col("b.place")) + 1
              >= part(F.col("a.length") + F.col("b.length"), percent, 100 + percent))
    return (smaller.join(larger, ["shingle", "part"]).where((F.col("a.component") != F.col("b.component")) & ordered & close & enough)
            .select(F.col("a.set").alias("one"), F.col("b.set").alias("other")).distinct())
