"""Full-text search: a written index of the corpus, and BM25 ranking from it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import match_tokens, nfc
from tessera.plans.corpus import current_documents
from tessera.session import materialize, run_dir
from tessera.sources.tables import load

POSTINGS = "token string, doc_id bigint, times bigint, length int"
K1, B = 1.2, 0.75
#: Terms of queries that every task gets at a time; more are taken in several passes.
BLOCK_TERMS = 1_000_000
#: A task holds the scores of so many queries for so many documents.
QUERIES_AT_ONCE, DOCUMENTS_AT_ONCE = 1_000, 256


def write_index(docs: DataFrame, path: str) -> None:
    """Index ``docs`` (doc_id, text) at a new path.

    ``postings`` say how often each document holds each token, ``tokens`` how many documents
    hold it, and ``corpus`` has the number of documents and their mean length.
    """
    spark, tokens = docs.sparkSession, match_tokens(nfc(F.col("text")))
    docs.select("doc_id", tokens.alias("tokens")).write.parquet(f"{path}/documents")
    held = spark.read.schema("doc_id bigint, tokens array<string>").parquet(f"{path}/documents")
    held.agg(F.count("*").alias("docs"), F.avg(F.size("tokens")).alias("mean_length")).write.parquet(f"{path}/corpus")
    each = held.select("doc_id", F.size("tokens").alias("length"), F.explode("tokens").alias("token"))
    each.groupBy("token", "doc_id").agg(F.count("*").alias("times"), F.first("length").alias("length")).write.parquet(f"{path}/postings")
    spark.read.schema(POSTINGS).parquet(f"{path}/postings").groupBy("token").agg(F.count("*").alias("docs")).write.parquet(f"{path}/tokens")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``queries`` (query_id, query): ``query_id, rank, doc_id, score``.

    Every token counts, however frequent.  Only postings of the queries' tokens are moved, and
    once for all queries: they are brought together by document.  Blocks of queries are then
    scored where the documents are, and a task passes on only each query's best k, so scores of
    pairs never become rows.  Scores have six decimals; ties go to the lower id.
    """
    asked = queries.select("query_id", F.explode(F.array_distinct(match_tokens(nfc(F.col("query"))))).alias("token"))
    corpus, n = spark.read.parquet(f"{path}/corpus").first(), F.col("docs")
    mean = float(corpus.mean_length or 1)
    known = spark.read.schema("token string, docs bigint").parquet(f"{path}/tokens").join(asked.select("token").distinct(), "token", "left_semi")
    tokens = materialize(known.select("token", F.log(1 + (corpus.docs - n + 0.5) / (n + 0.5)).alias("weight"), F.monotonically_increasing_id().alias("term")), "fulltext_tokens")
    terms = materialize(asked.join(tokens, "token").select("query_id", "term", "weight"), "fulltext_queries")
    times = F.col("times")
    part = times * (K1 + 1) / (times + K1 * (1 - B + B * F.col("length") / mean))
    held = (spark.read.schema(POSTINGS).parquet(f"{path}/postings").join(tokens.select("token", "term"), "token")
            .groupBy("doc_id").agg(F.collect_list(F.struct("term", part.alias("part"))).alias("p")))
    held = materialize(held.select("doc_id", F.col("p.term").alias("terms"), F.col("p.part").alias("parts")), "fulltext_documents")
    blocks, found = max(1, -(-terms.count() // BLOCK_TERMS)), None
    for block in range(blocks):
        best = materialize(best_of_tasks(held, terms.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block), k), "fulltext_found")
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def best_of_tasks(held: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``query_id, doc_id, score`` of the ``k`` best documents for each query within each task over ``held``.

    ``held`` has the terms of each document and their parts of a score, ``terms`` the weighted
    terms of the queries, which every task gets.
    """
    rows = terms.toPandas()
    queries, place = np.unique(rows["query_id"].to_numpy(np.int64), return_inverse=True)
    groups = []
    for low in range(0, len(queries), QUERIES_AT_ONCE):
        own = np.flatnonzero((place >= low) & (place < low + QUERIES_AT_ONCE))
        own = own[np.argsort(rows["term"].to_numpy()[own], kind="stable")]
        distinct, starts = np.unique(rows["term"].to_numpy()[own], return_index=True)
        groups.append((low, distinct, np.append(starts, len(own)), place[own] - low, rows["weight"].to_numpy()[own]))
    shared = held.sparkSession.sparkContext.broadcast((queries, groups))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = shared.value
        scores, docs = np.full((len(ids), k), -1.0), np.zeros((len(ids), k), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                piece = batch.slice(first, DOCUMENTS_AT_ONCE)
                doc, lists = piece.column("doc_id").to_numpy(), piece.column("terms")
                postings = np.repeat(np.arange(len(doc)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(), piece.column("parts").flatten().to_numpy()
                for low, *group in asked:
                    high = min(low + QUERIES_AT_ONCE, len(ids))
                    new = _scores(postings, group, (high - low, len(doc)))
                    order = np.argsort(np.argsort(doc))  # of equal scores, the lower id is the better one
                    top = np.argpartition(-(new * len(doc) - order), min(k, len(doc)) - 1, axis=1)[:, :k]
                    both = np.hstack([scores[low:high], np.take_along_axis(new, top, axis=1)]), np.hstack([docs[low:high], doc[top]])
                    least = np.lexsort((both[1], -both[0]), axis=1)[:, :k]
                    scores[low:high], docs[low:high] = (np.take_along_axis(x, least, axis=1) for x in both)
        query, at = np.nonzero(scores >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(docs[query, at]), pa.array(scores[query, at] / 1e6)], ["query_id", "doc_id", "score"])

    return held.mapInArrow(best, "query_id bigint, doc_id bigint, score double")


def _scores(postings: tuple, group: list, shape: tuple[int, int]) -> np.ndarray:
    """Scores in whole millionths of each query (row) for each document (column); -1 where no token is shared."""
    (doc, term, part), (distinct, starts, query, weight) = postings, group
    at = np.minimum(np.searchsorted(distinct, term), len(distinct) - 1)
    hit = np.flatnonzero(distinct[at] == term)
    begin, count = starts[at[hit]], starts[at[hit] + 1] - starts[at[hit]]
    posting = np.repeat(hit, count)
    asked = np.arange(len(posting)) + np.repeat(begin - np.cumsum(count) + count, count)
    total = np.bincount(query[asked] * shape[1] + doc[posting], weight[asked] * part[posting], minlength=shape[0] * shape[1]).reshape(shape)
    return np.where(total > 0, np.rint(total * 1e6), -1)


def fulltext_search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the current documents and find the ten most relevant ones for every benchmark prompt."""
    path = run_dir(spark, "fulltext_index")
    write_index(current_documents(spark, data_dir, "doc_id", "text"), path)
    prompts = load(spark, data_dir, "eval_sets").select(F.col("eval_id").alias("query_id"), F.col("prompt").alias("query"))
    return search(spark, path, prompts).withColumnRenamed("query_id", "eval_id")
