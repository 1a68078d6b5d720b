"""Benchmark decontamination with suffix arrays over the training text.

Every piece of a document batch is a shard with its own suffix array.  Each suffix of
each benchmark item is binary-searched in every shard, one word deeper at a time, which
yields its longest verbatim match and all places where it occurs.  A match of at least
``window`` words marks the document words it covers.

Words that no benchmark item contains end every match, so stretches of known words
shorter than the shortest window are left out of the suffix array.  The benchmark is
read in blocks of bounded size, one pass over the corpus for each block (one pass for
any usual benchmark); only a block is ever held by the session or a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.storage import stored, text_key
from tessera.llm.words import PUNCTUATION, long_ranges, pieces
from tessera.sources.tables import load

#: Words of benchmark text that one pass over the corpus searches for.
BLOCK_WORDS = 2_000_000

_FOUND = "key binary, start long, end long, longest long, items array<string>"


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark rows in blocks of about ``BLOCK_WORDS`` words (six bytes each)."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["id"], row["text"]))
        size += len(row["text"])
        if size >= 6 * BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


class ItemSuffixes:
    """All suffixes of a block of items, as numbers into the block's vocabulary."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids = [i for i, _ in items]
        texts = pa.array([t for _, t in items], pa.large_string())
        found = [(p.hashes, np.diff(p.first)) for p in pieces(texts, PUNCTUATION, lower=True)]
        hashes = np.concatenate([h for h, _ in found])
        counts = np.concatenate([n for _, n in found])
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        self.item = np.repeat(np.arange(len(items)), counts)
        self.left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
        self.window = np.minimum(np.repeat(counts, counts), window)
        self.shortest = int(min(self.window, default=window))
        self.longest = int(max(counts, default=0))
        # Suffixes shorter than their item's window can't hold a whole window.
        self.start = np.flatnonzero(self.left >= self.window)
        self.words = words.astype(np.int64) + 1

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary number of each word, 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts of ``text`` in order of their first ``depth`` members at least (prefix doubling)."""
    rank, done = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while done < depth:
        follow = np.zeros(len(rank), np.int64)
        follow[:-done] = rank[done:] + 1
        pair = rank * (max(len(rank), int(rank.max(initial=0))) + 2) + follow
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        done *= 2
        if len(new) and new[-1] == len(new) - 1:
            break
    return order


def longest_matches(text: np.ndarray, order: np.ndarray, items: ItemSuffixes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary search of every item suffix: ``depth, suffix, low, high`` for each depth at
    which suffixes still match; their occurrences are ``order[low:high]``."""
    padded = np.concatenate([text, np.zeros(items.longest + 1, np.int64)])
    live = items.start
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    depth = 0
    while len(live):
        want = items.words[live + depth]
        bounds = []
        for side in (0, 1):
            a, b = low.copy(), high.copy()
            while (a < b).any():
                middle = (a + b) // 2
                word = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                right = (a < b) & (word < want + side)
                a, b = np.where(right, middle + 1, a), np.where((a < b) & ~right, middle, b)
            bounds.append(a)
        depth += 1
        found = bounds[0] < bounds[1]
        live, low, high = live[found], bounds[0][found], bounds[1][found]
        if len(live):
            yield depth, live, low, high
        more = items.left[live] > depth
        live, low, high = live[more], low[more], high[more]


def search(items: ItemSuffixes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A batch function: one row for each stretch of document words that windows cover."""

    def shard(words) -> dict[str, list]:
        number = items.numbers(words.hashes)
        known = number > 0
        edge = np.zeros(len(known) + 1, bool)
        edge[words.first] = True
        begin = known & (edge[:-1] | ~np.concatenate([[False], known[:-1]]))
        finish = known & (edge[1:] | ~np.concatenate([known[1:], [False]]))
        start, size = np.flatnonzero(begin), np.flatnonzero(finish) + 1 - np.flatnonzero(begin)
        start, size = start[size >= items.shortest], size[size >= items.shortest]
        if not len(start):
            return {}
        # The kept stretches, each followed by a 0 that ends its matches.
        place = long_ranges(start, size + 1)
        text = number[np.minimum(place, len(number) - 1)]
        text[np.cumsum(size + 1) - 1] = 0
        order = suffix_array(text, items.longest)
        cover = np.zeros(len(number) + 1, np.int64)
        of_text, longest, pairs = words.text_of(), np.zeros(words.high - words.low, np.int64), []
        for depth, suffix, low, high in longest_matches(text, order, items):
            deep = depth >= items.window[suffix]
            if not deep.any():
                continue
            suffix, low, count = suffix[deep], low[deep], (high - low)[deep]
            at = place[order[long_ranges(low, count)]]
            np.maximum.at(longest, of_text[at], depth)
            whole = np.repeat(depth == items.window[suffix], count)
            np.add.at(cover, at[whole], 1)
            np.add.at(cover, at[whole] + depth, -1)
            pairs.append(np.unique(of_text[at[whole]] * len(items.ids) + np.repeat(items.item[suffix], count)[whole]))
        if not pairs:
            return {}
        hit = np.cumsum(cover[:-1]) > 0
        begin = hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]]))
        finish = hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))
        start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        texts, which = of_text[start], np.unique(np.concatenate(pairs))
        held = np.searchsorted(which, np.arange(words.high - words.low + 1) * len(items.ids))
        names = lambda t: [items.ids[k % len(items.ids)] for k in which[held[t]:held[t + 1]]]
        lead = np.concatenate([[True], texts[1:] != texts[:-1]])
        return {"text": texts, "start": start - words.first[texts], "end": end - words.first[texts],
                "longest": longest[texts], "items": [names(t) if first else [] for t, first in zip(texts, lead)]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in pieces(batch.column("text"), PUNCTUATION, lower=True):
                if found := shard(words):
                    keys = batch.column("key").take(pa.array(found["text"] + words.low))
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(found["start"], pa.int64()), pa.array(found["end"], pa.int64()),
                         pa.array(found["longest"], pa.int64()), pa.array(found["items"], pa.list_(pa.string()))],
                        ["key", "start", "end", "longest", "items"])

    return run


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text as the search sees them."""
    counts = [np.diff(p.first) for p in pieces(texts, PUNCTUATION, lower=True)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


@F.arrow_udf(LongType())
def _covered(spans: pa.Array) -> pa.Array:
    """Number of words that at least one span covers."""
    total = []
    for row in spans:
        covered = reach = 0
        for span in sorted((s["start"], s["end"]) for s in row.as_py() or []):
            covered += max(0, span[1] - max(span[0], reach))
            reach = max(reach, span[1])
        total.append(covered)
    return pa.array(total, pa.int64())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per distinct document text that holds a benchmark window.

    Returns ``key`` (see ``text_key``), ``spans`` (covered word ranges, end exclusive),
    ``longest_match`` in words and ``items``, the ids of the matched items as sorted
    strings.  Words are runs of letters, digits and non-ASCII characters, without regard
    to ASCII case.  An item shorter than ``window`` counts as one window; items without
    words or text match nothing; items without an id mark words but aren't listed.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    texts = docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    parts = [stored(texts.mapInArrow(search(ItemSuffixes(block, window)), _FOUND), "benchmark-matches")
             for block in _blocks(items)]
    if not parts:
        parts = [texts.sparkSession.createDataFrame([], _FOUND)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # Copies of a text report the same spans; its length bounds the distinct ones.
    return found.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.max("longest").alias("longest_match"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set("items"))))).alias("items"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; null texts stay."""
    matches = stored(benchmark_matches(docs, benchmark, window, text).select(F.col("key").alias("_match_key")), "contaminated")
    clean = docs.join(matches, text_key(docs[text]) == matches["_match_key"], "left_anti")
    return clean.select(*[docs[f"`{c}`"] for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items they come from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(benchmark_matches(docs, load(spark, data_dir, "benchmark")).select(
        "key", _covered("spans").alias("n_hit"), "items", "longest_match"), "benchmark-leaks")
    counted = docs.select("doc_id", text_key(F.col("text")).alias("key"), count_words("text").alias("n_words"))
    hits = F.coalesce("n_hit", F.lit(0))
    return counted.join(found, "key", "left").select(
        "doc_id", "n_words", hits.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"), F.coalesce("longest_match", F.lit(0)).alias("longest_match"))
