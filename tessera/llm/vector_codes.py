"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Nearest entries are found by slicing and intersecting bitmasks.  For every dimension the
entries are sorted by coordinate, with a mask of the entries before each place.  The
distance to one entry is the initial radius; the entries within it in one dimension are a
range of the sorted ones, whose mask is the difference of two prefix masks.  The AND of
these masks over all dimensions leaves every entry that can be as near, and only those are
measured.  Distances are integers, so results do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.vector_values import integers, only_size, pieces, usable
from tessera.sources.tables import load

#: Components are compared as multiples of 1 / SCALE.
SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Vectors measured at once.
_BLOCK = 8192


class Entries:
    """The entries of one part's codebook (64 at most), indexed for nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        if not 0 < len(entries) <= 64:
            raise ValueError("a codebook holds 1 to 64 entries")
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T
        bits = np.uint64(1) << order.T.astype(np.uint64)
        none = np.zeros((len(bits), 1), np.uint64)
        self.before = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=1)], axis=1)
        self.widest = int(np.argmax(self.sorted[:, -1] - self.sorted[:, 0]))
        self.by_widest = order[:, self.widest]

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that lie within ``radius`` of each part in every dimension."""
        masks = np.full(len(parts), ~np.uint64(0))
        for values, ordered, before in zip(parts.T, self.sorted, self.before):
            low = np.searchsorted(ordered, values - radius, "left")
            high = np.searchsorted(ordered, values + radius, "right")
            masks &= before[high] & ~before[low]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each part; ties go to the lower number."""
        near = np.searchsorted(self.sorted[self.widest], parts[:, self.widest]).clip(max=len(self.entries) - 1)
        first = self.by_widest[near]
        least = ((parts - self.entries[first]) ** 2).sum(axis=1)
        best = np.full(len(parts), len(self.entries))
        masks = self.candidates(parts, np.ceil(np.sqrt(least)).astype(np.int64) + 1)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks >> np.uint64(number) & np.uint64(1))
            distance = ((parts[rows] - entry) ** 2).sum(axis=1)
            better = (distance < least[rows]) | ((distance == least[rows]) & (number < best[rows]))
            best[rows[better]], least[rows[better]] = number, distance[better]
        return best, least


@dataclass
class Codebooks:
    """One codebook per part: ``values[part, entry]`` is an entry's vector of integers."""

    values: np.ndarray
    scale: int = SCALE

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (one column per part) and squared distances of integer vectors."""
        found = [Entries(entries).nearest(part) for entries, part in zip(self.values, np.split(vectors, len(self.values), axis=1))]
        return np.stack([code for code, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)

    def sha256(self) -> str:
        """Digest of all integers by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.values.flatten().tolist())).encode()).hexdigest()


def _totals(books: Codebooks):
    """For a partition's vectors: how many parts each entry is nearest to, and their sums."""
    parts, entries, size = books.values.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            vectors = integers(batch.column(0), books.scale)
            for rows in pieces(len(vectors), _BLOCK):
                codes, _ = books.nearest(vectors[rows])
                values = vectors[rows].reshape(-1, parts, size)
                np.add.at(total, codes + np.arange(parts) * entries, np.concatenate([np.ones_like(values[:, :, :1]), values], axis=2))
        place = np.flatnonzero(np.repeat(total[:, 0] > 0, size + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.flatten()[place])], ["place", "total"])

    return count


def train_codebooks(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks | None:
    """Codebooks fitted to all vectors by ``rounds`` of k-means, None without vectors.

    They start as the vectors of the least ids (of rows that share an id, the least vector;
    with fewer ids, fewer entries).  Each round reads every vector once and brings a
    fixed number of sums per task to the driver's one; an entry that is nearest to no part stays.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(id).alias("id"), F.col(vector).alias("x"))
    size = only_size(rows, "x")
    if size is None:
        return None
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    least = rows.where("id is not null").select("id").distinct().orderBy("id").limit(entries)
    first = rows.join(F.broadcast(least), "id").groupBy("id").agg(F.min("x").alias("x")).orderBy("id").toArrow()
    if not len(first):
        raise ValueError("no vector has an id to start from")
    start = integers(first.column("x").combine_chunks(), scale)
    books = Codebooks(start.reshape(len(start), parts, size // parts).swapaxes(0, 1).copy(), scale)
    for _ in range(rounds):
        sums = rows.select("x").mapInArrow(_totals(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(books.values.shape[0] * books.values.shape[1] * (size // parts + 1), np.int64)
        total[sums.column("place").to_numpy()] = sums.column("total").to_numpy()
        total = total.reshape(*books.values.shape[:2], -1)
        count = total[:, :, :1]
        books = Codebooks(np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books.values), scale)
    return books


_CODED = "struct<code:binary,error:bigint>"


def compress(vectors: DataFrame, books: Codebooks | None, vector: str = "embedding", output: str = "compressed") -> DataFrame:
    """The rows with usable vectors, with a struct ``output`` of their ``code`` (a byte per
    part) and its ``error`` (squared distances, summed over the parts).

    Null vectors and those with null or non-finite components are left out.  Other columns
    stay, except one that is already called ``output``.
    """
    if books is None:
        return vectors.where("false").withColumn(output, F.lit(None).cast(_CODED))

    @F.arrow_udf(_CODED)
    def encode(batch: pa.Array) -> pa.Array:
        codes, errors = [], []
        values = integers(batch, books.scale)
        for rows in pieces(len(values), _BLOCK):
            code, distance = books.nearest(values[rows])
            codes += [bytes(c) for c in code.astype(np.uint8)]
            errors.append(distance.sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate(errors or [np.zeros(0, np.int64)]))], ["code", "error"])

    return vectors.where(usable(F.col(vector))).withColumn(output, encode(vector))


def with_group_total(rows: DataFrame, group: str, value: str, output: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows with an equal ``group``, nulls together.

    Groups with over a thousandth of all rows, of which there can't be a thousand, are
    broadcast, so that no task receives a large group.
    """
    totals = stored(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(output), F.count("*").alias("_rows")), "group-totals")
    bound = (totals.agg(F.sum("_rows")).first()[0] or 0) / 1000
    large, small = (totals.where(c).drop("_rows") for c in (F.col("_rows") > bound, F.col("_rows") <= bound))
    same = F.col(group).eqNullSafe(F.col("_group"))
    common = rows.join(F.broadcast(large), same).drop("_group")
    return common.unionByName(rows.join(F.broadcast(large), same, "left_anti").join(small, same).drop("_group"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = train_codebooks(vectors)
    coded = stored(compress(vectors, books).select("vec_id", "label", F.lower(F.hex("compressed.code")).alias("code"),
                                                   F.col("compressed.error").alias("error")), "vector-codes")
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256"))
