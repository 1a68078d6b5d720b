"""Toxicity classifier: a linear model on character n-grams scaled by naive Bayes log-count ratios.

An n-gram either occurs in a text or not.  Its value is the logarithm of how much more
often toxic training texts hold it than others do; logistic regression then weighs these
values.  It takes every n-gram whose share differs by more than chance.  Training uses at
most ``TRAINING_ROWS`` labelled texts, chosen by a hash of their ids; scoring reads every
text in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm.storage import stored
from tessera.llm.words import mix
from tessera.sources.tables import load

SIZES = (4, 5)
BUCKETS = 1 << 18
#: Most labelled documents that a model of a corpus is fitted to.
TRAINING_ROWS = 20_000
REGULARIZATION = 1e-3
#: An n-gram counts if its share of texts differs between the classes by so many standard errors.
ERRORS = 3
#: The feature vectors are small, and every step of the regression visits each of their partitions.
TRAINING_PARTITIONS = 12
#: A score from which a text counts as toxic.
TOXIC = 0.7


def ngrams(text: str | None) -> np.ndarray:
    """Distinct hashed character n-grams of a text, without regard to case."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found = []
    for size in SIZES:
        h = np.zeros(max(len(code) - size + 1, 0), np.uint64)
        for i in range(size if len(h) else 0):
            h = h * np.uint64(0x9E3779B97F4A7C15) + code[i:len(code) - size + 1 + i]
        found.append((mix(h) % np.uint64(BUCKETS)).astype(np.int64))
    seen = np.zeros(BUCKETS, bool)
    seen[np.concatenate(found)] = True
    return np.flatnonzero(seen)


@dataclass
class Model:
    """Bias and the weight of every n-gram bucket (a naive Bayes ratio times its coefficient)."""

    bias: float
    weights: np.ndarray

    def scorer(self) -> Callable[[Column], Column]:
        bias, weights = self.bias, self.weights

        @F.arrow_udf(DoubleType())
        def score(texts: pa.Array) -> pa.Array:
            margin = np.array([weights[ngrams(t.as_py())].sum() for t in texts], float) + bias
            return pa.array(1 / (1 + np.exp(-np.clip(margin, -50, 50))))

        return score


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold each n-gram; bucket -1 counts the texts."""
    for batch in batches:
        totals = np.zeros((2, BUCKETS + 1), np.int64)
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            totals[label][ngrams(text.as_py())] += 1
            totals[label][-1] += 1
        held = np.flatnonzero(totals.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.where(held == BUCKETS, -1, held)), pa.array(totals[0][held]), pa.array(totals[1][held])],
                                         ["bucket", "clean", "toxic"])


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> Model:
    """Fit a model to all rows of ``text`` and a 0/1 ``label``; rows with a null label are left out.

    The rows are read several times.  Without both classes, every text gets the share of
    toxic rows (0.5 without rows).
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    counts = rows.mapInArrow(_count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    total = counts[counts.bucket == -1]
    clean, toxic = (int(total.clean.sum()), int(total.toxic.sum())) if len(total) else (0, 0)
    if not clean or not toxic:
        share = np.clip((toxic + 0.5) / (clean + toxic + 1), 0.001, 0.999)
        return Model(float(np.log(share / (1 - share))), np.zeros(BUCKETS))
    counts, ratios = counts[counts.bucket >= 0], np.zeros(BUCKETS)
    p, q = (counts.toxic + 0.5) / (toxic + 1), (counts.clean + 0.5) / (clean + 1)
    errors = np.sqrt(p * (1 - p) / toxic + q * (1 - q) / clean)
    ratios[counts.bucket] = np.where((p - q).abs() >= ERRORS * errors, np.log(p / q), 0)
    coefficients, bias = _regression(rows, ratios)
    return Model(bias, ratios * coefficients)


def _regression(rows: DataFrame, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients of logistic regression on the ratios of the n-grams that a text holds.

    Every step of the regression passes vectors with a place for each feature to and from
    the driver, so only n-grams that have a ratio get a place.
    """
    counted = np.flatnonzero(ratios)
    place = np.full(BUCKETS, -1, np.int32)
    place[counted] = np.arange(len(counted))
    values, width = ratios[counted], max(len(counted), 1)

    @F.arrow_udf(VectorUDT())
    def vector(texts: pa.Array) -> pa.Array:
        held = [p[p >= 0] for p in (place[ngrams(t.as_py())] for t in texts)]
        ends = np.cumsum([0, *map(len, held)]).astype(np.int32)
        at = np.concatenate([np.zeros(0, np.int32), *held])
        lists = [pa.ListArray.from_arrays(ends, v) for v in (pa.array(at), pa.array(values[at]))]
        return pa.StructArray.from_arrays([pa.array(np.zeros(len(held), np.int8)), pa.array(np.full(len(held), width, np.int32)), *lists],
                                          ["type", "size", "indices", "values"])

    features = rows.repartition(TRAINING_PARTITIONS).select(vector("text").alias("features"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=50, standardization=False).fit(features)
    coefficients = np.zeros(BUCKETS)
    coefficients[counted] = model.coefficients.toArray()[:len(counted)]
    return coefficients, float(model.intercept)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Texts and toxicity labels of at most ``most`` documents open to training, stored.

    A third of all documents, by a checksum of the id, is held out.  Ids that labels
    repeat take the greatest label.  The labels are chosen by a hash of the id before any
    text is read, so they can be broadcast and no text moves.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return stored(docs.select("doc_id", "text").join(F.broadcast(stored(known, "toxicity-labels")), "doc_id"), "toxicity-training")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out third."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(labelled_texts(docs, load(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.scorer()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
