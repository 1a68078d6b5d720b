"""Substring dedup by relative Lempel-Ziv factors.

Documents are parsed against a reference that holds the whole corpus, cut into blocks
by content.  Every window of ``window`` words has an anchor, the run of ``ANCHOR_WORDS``
words in it with the least hash.  Equal windows have equal anchors, so sending a
passage to the block that owns its anchor brings it together with every possible
source, without comparing each document with each block.  A block indexes its windows
and copies each one from its first other occurrence; a factor is the longest run of
windows copied from consecutive places of one source.  Windows that straddle the
boundary of two factors are looked up like all others, so coverage is exact.

Anchors and windows frequent enough to fill a block are found first by a pre-aggregated
count.  There can be only ``1 / HOT_SHARE`` of each.  Passages with hot anchors are
divided among blocks by window, and hot windows, which repeat by definition, are
marked where they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tessera.llm.storage import stored, text_key
from tessera.llm.words import WHITE, Words, long_ranges, pieces, range_hashes
from tessera.sources.tables import load

ANCHOR_WORDS = 8
#: An anchor or window is hot if it has over this share of all passages, and HOT_LEAST of them.
HOT_SHARE, HOT_LEAST = 1e-6, 2_000

_PASSAGE = "anchor long, key binary, start int, windows binary"
_CUT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType())
_FACTOR = "key binary, start int, end int, source binary, source_start int"


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def passages(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor; and the hash of every window."""
    at, hashes = words.windows(window)
    if not len(at):
        return at, at, hashes, hashes
    every = np.arange(len(words.hashes) - ANCHOR_WORDS + 1)
    grams = range_hashes(words.hashes, every, every + ANCHOR_WORDS)
    anchors = _sliding_minimum(grams, window - ANCHOR_WORDS + 1)[at]
    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at))), anchors[first], hashes


def _counter(window: int, hot: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts for each batch of anchors or, given hot anchors, of their windows."""

    def run(batches):
        for batch in batches:
            for words in pieces(batch.column("text"), WHITE):
                first, size, anchors, hashes = passages(words, window)
                if hot is not None:
                    held = np.isin(anchors, hot)
                    anchors = hashes[long_ranges(first[held], size[held])]
                values, counts = np.unique(anchors, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["value", "n"])

    return run


def _hot(texts: DataFrame, window: int, anchors: np.ndarray | None = None) -> np.ndarray:
    """Hot anchors or, given those, the hot windows among theirs; 8 MB at most."""
    counts = texts.select("text").mapInArrow(_counter(window, anchors), "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    frequent = stored(counts.where(F.col("n") >= HOT_LEAST).unionByName(
        counts.agg(F.lit(None).cast("long").alias("value"), F.sum("n").alias("n"))), "hot-passages")
    total = frequent.where("value is null").first()["n"] or 0
    rows = frequent.where((F.col("n") > total * HOT_SHARE) & F.col("value").isNotNull()).select("value").toArrow()
    return np.sort(rows["value"].to_numpy().view(np.uint64))


def _emit(window: int, hot_anchors: np.ndarray, hot_windows: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Passages of every text; hot windows as passages without an anchor."""

    def rows(batch, words, first, size, anchors, hashes, at):
        text = words.text_of()[at[first]]
        offsets = np.concatenate([[0], np.cumsum(size)]) * 8
        content = hashes[long_ranges(first, size)].tobytes()
        binary = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(content)])
        return pa.RecordBatch.from_arrays(
            [anchors, batch.column("key").take(pa.array(text + words.low)),
             pa.array((at[first] - words.first[text]).astype(np.int32)), binary.cast(pa.binary())],
            ["anchor", "key", "start", "windows"])

    def run(batches):
        for batch in batches:
            for words in pieces(batch.column("text"), WHITE):
                first, size, anchors, hashes = passages(words, window)
                if not len(first):
                    continue
                at, _ = words.windows(window)
                spread = np.isin(anchors, hot_anchors) if len(hot_anchors) else np.zeros(len(first), bool)
                yield rows(batch, words, first[~spread], size[~spread], pa.array(anchors[~spread].view(np.int64)), hashes, at)
                if spread.any():
                    single = long_ranges(first[spread], size[spread])
                    known = np.isin(hashes[single], hot_windows)
                    one = np.ones(len(single), np.int64)
                    yield rows(batch, words, single[~known], one[~known], pa.array(hashes[single[~known]].view(np.int64)), hashes, at)
                    # Runs of hot windows need no source: they are known to repeat.
                    run_start = single[known]
                    begin = np.flatnonzero(np.concatenate([[True], (np.diff(run_start) != 1) | (np.diff(at[run_start]) != 1)])) if len(run_start) else run_start
                    length = np.diff(np.append(begin, len(run_start)))
                    yield rows(batch, words, run_start[begin], length, pa.nulls(len(begin), pa.int64()), hashes, at)

    return run


def _factors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parse the passages of reference blocks, which come sorted by anchor."""

    def parse(table: pa.Table) -> pa.RecordBatch:
        windows = table["windows"].combine_chunks()
        sizes = np.diff(np.frombuffer(windows.buffers()[1], np.int32)[windows.offset:windows.offset + len(windows) + 1]) // 8
        begin = np.frombuffer(windows.buffers()[1], np.int32)[windows.offset] if len(windows) else 0
        hashes = np.frombuffer(windows.buffers()[2], np.uint8)[begin:begin + 8 * int(sizes.sum())].view(np.uint64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.repeat(table["start"].to_numpy(), sizes) + long_ranges(np.zeros(len(sizes), np.int64), sizes)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        leader = np.concatenate([[True], ~same])
        repeated = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        group = np.maximum.accumulate(np.where(leader, np.arange(len(order)), 0))
        # The source of a window is its first occurrence; that of the first, the second.
        source = np.empty(len(order), np.int64)
        source[order] = order[np.minimum(np.where(leader, group + 1, group), len(order) - 1)]
        hit = np.zeros(len(order), bool)
        hit[order] = repeated
        hit = np.flatnonzero(hit)
        if len(hit):
            near = lambda x: np.diff(x) == 1
            row_hit, from_row = row[hit], row[source[hit]]
            on = near(hit) & (np.diff(row_hit) == 0) & (np.diff(from_row) == 0) & near(place[source[hit]])
            first = np.flatnonzero(np.concatenate([[True], ~on]))
            last = np.append(first[1:], len(hit)) - 1
        else:
            first = last = row_hit = from_row = hit
        keys = table["key"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(row_hit[first])), pa.array(place[hit[first]].astype(np.int32)),
             pa.array((place[hit[last]] + window).astype(np.int32)), keys.take(pa.array(from_row[first])),
             pa.array(place[source[hit[first]]].astype(np.int32))], ["key", "start", "end", "source", "source_start"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield parse(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield parse(pa.Table.from_batches(held))

    return run


def repeated_factors(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Factors of at least ``window`` words that each document text copies from elsewhere.

    Returns ``key`` (see ``text_key``), the factor's word range ``start`` to ``end``
    (exclusive) and ``source``, ``source_start``: the text and word it is copied from
    (null for passages so common that no source was kept).  Copies inside one document
    and between rows with equal texts count.  Null and short texts have no factors.
    """
    texts = docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    hot_anchors = _hot(texts, window)
    hot_windows = _hot(texts, window, hot_anchors) if len(hot_anchors) else hot_anchors
    rows = texts.mapInArrow(_emit(window, hot_anchors, hot_windows), _PASSAGE)
    found = rows.repartition("anchor").sortWithinPartitions("anchor")
    if not len(hot_windows):
        return found.mapInArrow(_factors(window), _FACTOR)
    common = rows.where("anchor is null").select(
        "key", "start", (F.col("start") + F.length("windows") / 8 + window - 1).cast("int").alias("end"),
        F.lit(None).cast("binary").alias("source"), F.lit(None).cast("int").alias("source_start"))
    blocks = rows.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor")
    return blocks.mapInArrow(_factors(window), _FACTOR).unionByName(common)


@F.arrow_udf(_CUT)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Words left outside the spans, joined by single spaces."""
    rows = []
    for text, cuts in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        keep = np.ones(len(words) + 1, bool)
        for cut in cuts.as_py() or []:
            keep[cut["start"]:cut["end"]] = False
        kept = [w for w, k in zip(words, keep) if k]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                       pa.array([r[2] for r in rows], pa.string())], ["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with the words of repeated passages removed from ``text``.

    The remaining words are joined by single spaces.  Adds ``n_words`` and ``n_removed``
    (replacing columns of those names).  Every occurrence goes, the first included.
    Null texts become empty; rows with equal texts lose all text of ``window`` words or more.
    """
    spans = stored(repeated_factors(docs, window, text).groupBy(F.col("key").alias("_text_key"))
                   .agg(F.collect_set(F.struct("start", "end")).alias("_spans")), "repeated-spans")
    joined = docs.join(spans, text_key(docs[text]) == spans["_text_key"], "left")
    cut = joined.select(*[docs[f"`{c}`"] for c in docs.columns], _without(docs[text], spans["_spans"]).alias("_cut"))
    return cut.withColumns({"n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed"), text: F.col("_cut.text")}).drop("_cut")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining text of every document."""
    docs = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
