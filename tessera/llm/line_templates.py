"""Line dedup with a log-template tree.

A line is parsed to a fixed depth: its number of tokens, then its first ``LEADING`` tokens,
where tokens with digits count as variable.  Lines that share this path are split into
groups of similar lines: the ``CONSTANT`` share of a line's positions whose tokens are the
most frequent there is the constant part of its template, the others are variable fields.
A constant token is at least as frequent as any value of a field, so all lines of a template
agree on this part, whatever else has the same path.  Next to it, each distinct sequence of
tokens, again with digits generalised, is a template of its own.

A template recurs if it occurs in at least ``contexts`` documents.  Equal texts count once.
So do near copies: where ``COPIED`` of a text's tokens lie in lines that others have too, the
text counts by the least hash of these lines, which is mostly the same in all its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored, text_key
from tessera.llm.words import WHITE, pieces, range_hashes
from tessera.sources.tables import load

LEADING = 3
CONSTANT = 0.6
#: Two texts with this share of common tokens have a Jaccard similarity of 0.8.
COPIED = 8 / 9
CONTEXTS = 10

_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_LINE = "key binary, line int, whole long, leaf long, size int, words int"


def _lines(split: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each line's generalised sequence, path in the tree and number of tokens, and the words
    of its text; with ``split``, also its tokens."""

    def run(batches):
        for batch in batches:
            for words in pieces(batch.column("text"), WHITE):
                if not len(words.hashes):
                    continue
                breaks, digits = (np.concatenate([[0], np.cumsum(found)]) for found in (words.data == 10, _DIGIT[words.data]))
                variable = digits[words.ends] > digits[words.starts]
                tokens = np.where(variable, np.uint64(1), words.hashes)
                text, line = words.text_of(), breaks[words.starts]
                start = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (text[1:] != text[:-1])]))
                end, text = np.append(start[1:], len(tokens)), text[start]
                size = end - start
                # A line of numbers only has no constant part and stands for itself.
                whole = np.where(np.logical_and.reduceat(variable, start), range_hashes(words.hashes, start, end), range_hashes(tokens, start, end))
                path = range_hashes(tokens, start, start + np.minimum(size, LEADING)) ^ size.astype(np.uint64)
                columns = {"key": batch.column("key").take(pa.array(text + words.low)),
                           "line": pa.array((line[start] - breaks[words.offsets[text]]).astype(np.int32)),
                           "whole": pa.array(whole.view(np.int64)), "leaf": pa.array(path.view(np.int64)),
                           "size": pa.array(size.astype(np.int32)), "words": pa.array(np.diff(words.first)[text].astype(np.int32))}
                if split:
                    columns["tokens"] = pa.ListArray.from_arrays(pa.array(np.append(start, len(tokens)).astype(np.int32)),
                                                                 pa.array(tokens.astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _similar_lines(lines: DataFrame, contexts: int) -> DataFrame:
    """``template`` of each distinct sequence ``whole`` whose constant part is frequent."""
    sequences = stored(lines.groupBy("leaf", "whole").agg(F.first("tokens").alias("tokens"), F.count("*").alias("n")), "line-sequences")
    spots = sequences.select("leaf", "whole", "n", F.ceil(F.size("tokens") * F.lit(CONSTANT)).cast("int").alias("constant"),
                             F.posexplode("tokens").alias("at", "token"))
    frequent = stored(spots.groupBy("leaf", "at", "token").agg(F.sum("n").alias("seen")).where(F.col("seen") >= contexts), "line-tokens")
    ranked = (spots.join(frequent, ["leaf", "at", "token"]).groupBy("leaf", "whole", "constant")
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("seen")).alias("rank"), "at", "token"))).alias("ranked")))
    part = F.array_sort(F.transform(F.slice("ranked", 1, F.col("constant")), lambda x: F.struct(x["at"], x["token"])))
    return ranked.where(F.size("ranked") >= F.col("constant")).select("whole", F.xxhash64("leaf", part).alias("template"))


def recurring_lines(docs: DataFrame, contexts: int = CONTEXTS, text: str = "text") -> DataFrame:
    """``key`` (see ``text_key``) of each distinct text and ``lines``, the numbers from 0 of
    its lines whose template recurs."""
    texts = docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    lines = texts.mapInArrow(_lines(False), _LINE)
    shapes = lines.select(F.xxhash64("key").alias("text"), F.explode(F.array("whole", "leaf")).alias("shape"))
    common = stored(shapes.groupBy("shape").agg(F.count_distinct("text").alias("texts")).where(F.col("texts") >= contexts).select("shape"), "line-shapes")
    similar = _similar_lines(texts.mapInArrow(_lines(True), f"{_LINE}, tokens array<int>")
                             .join(common.withColumnRenamed("shape", "leaf"), "leaf", "left_semi"), contexts)
    templates = stored(common.select(F.col("shape").alias("whole"), F.col("shape").alias("template")).unionByName(similar), "line-templates")
    found = (lines.join(templates, "whole").groupBy("key", "words")
             .agg(F.collect_set(F.struct("line", "size", "template")).alias("found")))
    shared = F.aggregate(F.array_distinct(F.transform("found", lambda x: F.struct(x["line"], x["size"].alias("size")))), F.lit(0), lambda n, x: n + x["size"])
    source = F.when(shared >= F.col("words") * F.lit(COPIED), F.array_min(F.transform("found", lambda x: x["template"]))).otherwise(F.xxhash64("key"))
    held = stored(found.select("key", source.alias("source"), "found"), "shared-lines").select("key", "source", F.inline("found"))
    recurring = stored(held.groupBy("template").agg(F.count_distinct("source").alias("sources")).where(F.col("sources") >= contexts).select("template"), "recurring-templates")
    return held.join(recurring, "template", "left_semi").groupBy("key").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, contexts: int = CONTEXTS, text: str = "text", to: str | None = None) -> DataFrame:
    """``docs`` without the lines whose template recurs across documents.

    Every row stays, with an empty text if all its lines recur; null texts stay null.
    ``to`` names a column for the number of dropped lines, if wanted.
    """
    found = stored(recurring_lines(docs, contexts, text).select(F.col("key").alias("_line_key"), F.col("lines").alias("_lines")), "recurring-lines")
    joined = docs.join(found, text_key(docs[text]) == found["_line_key"], "left")
    kept = F.filter(F.split(docs[text], "\n", -1), lambda _, i: ~F.array_contains(found["_lines"], i))
    cleaned = F.when(found["_lines"].isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else docs[f"`{c}`"] for c in docs.columns if c != to]
    return joined.select(*columns, *([F.coalesce(F.size(found["_lines"]), F.lit(0)).cast("long").alias(to)] if to else []))


def line_template_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without recurring lines, and how many it lost."""
    return drop_recurring_lines(load(spark, data_dir, "documents").select("doc_id", "text"), to="n_dropped")
