"""Near-duplicate documents by a MinHash LSH forest.

A document is the set of its distinct word shingles.  Equal sets are merged first.
Each distinct set gets a MinHash signature, and the forest lists all signatures in
several sorted orders, one per tree, each led by other hash functions.  Signatures that
share at least ``PREFIX`` leading hashes lie next to each other and form a region.
Regions of more than ``REGION`` members are divided where neighbours have the shortest
common prefix, so that depth adapts to density and the closest neighbours stay together.
A sketch of the whole signature picks the members of a region worth comparing, and every
proposed link is confirmed on the full sets.

The forest does not compare all members of some regions: those that were divided, those
that a partition border cuts, and dense ones (copies of one template), where it proposes
only the best partners and the most central members.  Their members go through a second,
exact search (``tessera.llm.rare_shingles``) for links between sets that are still in
different components.  So no dense group is listed pair by pair, and no link is left out.

At a similarity of exactly 0.8, two sets share no region with a probability of
(1 - 0.8^3)^16 = 1e-5; at higher similarity, less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructType

from tessera.llm.rare_shingles import crowded_pairs
from tessera.llm.storage import stored, text_key, with_keys
from tessera.llm.words import WHITE, mix, pieces, shingle_sets
from tessera.operators.components import connected_components
from tessera.sources.tables import load

TREES, PREFIX = 16, 3
REGION = 2048
#: Signature hashes that are compared, one byte of each.  Pairs whose sketches agree in a
#: share of places four standard errors (of 0.4 / sqrt(hashes)) below the threshold are
#: not worth confirming.
SKETCH = 96
HASHES = TREES * PREFIX + SKETCH

_seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _FACTOR = _seeds[:HASHES, None], _seeds[HASHES:, None] | np.uint32(1)

_PROFILE = StructType().add("n_shingles", LongType()).add("set", BinaryType()).add("signature", BinaryType())


def _signature(shingles: np.ndarray) -> bytes:
    """Leading hashes of all trees in full, then one byte of every hash."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = mix(shingles).astype(np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, ((short[None, at:at + 2048] ^ _FLIP) * _FACTOR).min(axis=1))
    return least[:TREES * PREFIX].astype(">u4").tobytes() + least[TREES * PREFIX:].astype(np.uint8).tobytes()


def _profile(size: int) -> Callable[[Column], Column]:
    """Number of shingles, a digest of their set, and its signature."""

    @F.arrow_udf(_PROFILE)
    def profile(texts: pa.Array) -> pa.Array:
        counts, digests, signatures = [], [], []
        for words in pieces(texts, WHITE, lower=True):
            for s in shingle_sets(words, size):
                counts.append(len(s))
                if not len(s):
                    digests.append(None)
                    signatures.append(None)
                    continue
                digests.append(np.array([mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes())
                signatures.append(_signature(s))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                           pa.array(signatures, pa.binary())], ["n_shingles", "set", "signature"])

    return profile


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature once per tree: its own leading hashes, then a sketch that starts at another place."""
    for batch in batches:
        if not len(batch):
            continue
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(len(batch), -1)
        lead, sketch = signature[:, :4 * PREFIX * TREES], signature[:, 4 * PREFIX * TREES:]
        for tree in range(TREES):
            label = np.concatenate([lead[:, 4 * PREFIX * tree:4 * PREFIX * (tree + 1)],
                                    np.roll(sketch, -tree * (SKETCH // TREES), axis=1)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), tree, np.int32)), pa.array([x.tobytes() for x in label], pa.binary()),
                 batch.column("set")], ["tree", "label", "set"])


def _blocks(label: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of parts of at most ``REGION`` sorted labels, cut where neighbours share the shortest prefix."""
    common = np.argmax(np.concatenate([label[1:] != label[:-1], np.ones((len(label) - 1, 1), bool)], axis=1), axis=1)
    bounds = [0]
    while len(label) - bounds[-1] > REGION:
        low = bounds[-1] + REGION // 2
        bounds.append(low + 1 + int(np.argmin(common[low:low + REGION // 2])))
    return list(zip(bounds, bounds[1:] + [len(label)]))


def _candidates(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs worth confirming from sorted signatures.

    Members of regions whose likely pairs are not all listed come with a null partner.
    """
    least = int(np.ceil(SKETCH * threshold - 4 * 0.4 * SKETCH ** 0.5))

    def likely_pairs(sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        n = len(sketch)
        agree = np.zeros((n, n), np.int16)
        for at in range(0, n, 16):
            agree[at:at + 16] = (sketch[at:at + 16, None] == sketch[None]).sum(axis=2, dtype=np.int16)
        np.fill_diagonal(agree, 0)
        likely = agree >= least
        left, right = np.nonzero(np.triu(likely))
        if len(left) <= 8 * n:
            return left, right, True
        agree[~likely] = 0
        central = np.argsort(-agree.sum(axis=1, dtype=np.int64))[:3]
        best = np.argpartition(-agree, 2, axis=1)[:, :3]
        left = np.repeat(np.arange(n), 6)
        right = np.concatenate([best, np.tile(central, (n, 1))], axis=1).ravel()
        kept = likely[left, right]
        return left[kept], right[kept], False

    def emit(rows: pa.Table, cut_before: bool, cut_after: bool) -> pa.RecordBatch:
        """Pairs of whole regions; the first and the last may go on outside ``rows`` if cut there."""
        label = np.frombuffer(b"".join(rows["label"].to_pylist()), np.uint8).reshape(len(rows), -1)
        tree, sets = rows["tree"].to_numpy(), np.array(rows["set"].to_pylist(), object)
        new = np.concatenate([[True], (tree[1:] != tree[:-1]) | (label[1:, :4 * PREFIX] != label[:-1, :4 * PREFIX]).any(axis=1)])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(rows)))
        partial = size > REGION
        partial[0] |= cut_before
        partial[-1] |= cut_after
        one, other = [], []
        for start, count, listed in zip(*(x[(size > 1) | partial] for x in (first, size, ~partial))):
            for low, high in _blocks(label[start:start + count]):
                left, right, whole = likely_pairs(label[start + low:start + high, 4 * PREFIX:]) if high - low > 1 else ([], [], True)
                one.extend(sets[start + low:start + high][left] if len(left) else [])
                other.extend(sets[start + low:start + high][right] if len(right) else [])
                if not (listed and whole):
                    one.extend(sets[start + low:start + high])
                    other.extend([None] * (high - low))
        return pa.RecordBatch.from_arrays([pa.array(one, pa.binary()), pa.array(other, pa.binary())], ["one", "other"])

    def run(batches):
        region = lambda rows, i: (rows["tree"][i].as_py(), rows["label"][i].as_py()[:4 * PREFIX])
        held, cut = None, True  # what lies before the first row is in another partition
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            if len(held) < 4 * REGION:
                continue
            # The last region may go on in the next batch; it waits unless it fills all rows held.
            end, last = len(held), region(held, -1)
            low, high = 0, end - 1
            while low < high:
                middle = (low + high) // 2
                low, high = (low, middle) if region(held, middle) == last else (middle + 1, high)
            end = low or end
            yield emit(held.slice(0, end), cut, not low)
            held, cut = held.slice(end) if low else None, not low
        if held:
            yield emit(held, cut, True)

    return run


def _similar(size: int, percent: int) -> Callable[[Column, Column], Column]:
    """True where the full shingle sets of two texts reach the threshold."""

    @F.arrow_udf(BooleanType())
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        # Central members recur in many pairs; their sets are made once for each batch.
        both = pa.concat_arrays([one, other]).dictionary_encode()
        sets = [s for words in pieces(both.dictionary, WHITE, lower=True) for s in shingle_sets(words, size)]
        number = both.indices.to_numpy()
        found = []
        for a, b in ((sets[i], sets[j]) for i, j in zip(number[:len(one)], number[len(one):])):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return similar


def _confirmed(pairs: DataFrame, content: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (one, other) of sets whose texts in ``content`` (set, text) are similar."""
    both = (pairs.join(content.select(F.col("set").alias("one"), F.col("text").alias("text_one")), "one")
            .join(content.select(F.col("set").alias("other"), F.col("text").alias("text_other")), "other"))
    return stored(both.where(_similar(size, percent)("text_one", "text_other")).select("one", "other"), "links")


def _content(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``named`` (key, set, ...) with the text of each key."""
    return with_keys(texts, named.select("key")).groupBy("key").agg(F.first("text").alias("text")).join(named, "key").drop("key")


def _components(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all ``sets`` (set, key, signature) with links."""
    listed = (sets.select("signature", "set").mapInArrow(_orders, "tree int, label binary, set binary")
              .repartitionByRange("tree", "label", "set").sortWithinPartitions("tree", "label", "set"))
    found = stored(listed.mapInArrow(_candidates(percent / 100), "one binary, other binary").select(
        F.least("one", "other").alias("one"), F.when(F.col("other").isNotNull(), F.greatest("one", "other")).alias("other")).distinct(), "candidates")
    pairs, named = found.where("other is not null"), sets.select("set", "key")
    needed = pairs.select(F.explode(F.array("one", "other")).alias("set")).distinct()
    links = _confirmed(pairs, _content(texts, stored(needed.join(named, "set"), "candidate-texts")), size, percent)
    groups = stored(connected_components(links, "one", "other"), "components")
    partial = found.where("other is null").select(F.col("one").alias("set"))
    crowd = (named.join(partial, "set").join(groups.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    content = stored(_content(texts, stored(crowd, "crowded-sets")), "crowded-texts")
    more = _confirmed(crowded_pairs(content, size, percent), content, size, percent)
    if more.isEmpty():
        return groups
    known = groups.select(F.col("node").alias("one"), F.col("component").alias("other"))
    return stored(connected_components(known.unionByName(more), "one", "other"), "components")


def _grouped(docs: DataFrame, shingle_words: int, percent: int, id: str, text: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``id``, number of shingles ``n`` and ``component``,
    the least id ``least`` of that and how many rows have it (``same``)."""
    texts = docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    profiles = stored(texts.select("key", _profile(shingle_words)(F.col("text")).alias("p")).select("key", "p.*")
                      .groupBy("key").agg(*[F.first(c).alias(c) for c in ("n_shingles", "set", "signature")]), "shingle-profiles")
    sets = stored(profiles.where("n_shingles > 0").groupBy("set").agg(F.min("key").alias("key"), F.first("signature").alias("signature")), "shingle-sets")
    groups = _components(sets, texts, shingle_words, percent)
    members = stored(profiles.join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "key", F.col("n_shingles").alias("n"), F.coalesce("component", "set").alias("component")), "members")
    ids = (docs.select(F.col(id).alias("least"), text_key(F.col(text)).alias("key")).join(members, "key")
           .where("component is not null").groupBy("component", "least").count())
    least = ids.groupBy("component").agg(F.min_by(F.struct("least", F.col("count").alias("same")), F.col("least")).alias("first"))
    # Ids and components are joined first, so that the documents are moved once.
    found = stored(members.join(least, "component", "left").select("key", "n", "component", "first.*"), "near-duplicate-groups")
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), text_key(F.col(text)).alias("key"))
    return rows.join(found, "key", "left").drop("key")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``kept`` (replacing columns of those names).

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ASCII case does not count.
    ``component_id`` is the least id that links lead to, and ``kept`` marks the row that
    has it.  Texts without words are null or blank and are linked with nothing.  Rows that
    repeat an id are compared like any others; null ids never name a component with others.
    """
    rows = _grouped(docs, shingle_words, percent, id, text)
    least_id = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    added = {"n_shingles": F.coalesce("n", F.lit(0)), "component_id": least_id, "kept": F.col("id").eqNullSafe(least_id)}
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added],
                       *[value.alias(name) for name, value in added.items()])


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the least id.

    Of several rows with that id, one stays.  Rows without words all stay.
    """
    rows = _grouped(docs, shingle_words, percent, id, text)
    first = F.col("id").eqNullSafe(F.col("least"))
    alone = rows.where(F.col("component").isNull() | (first & (F.coalesce("same", F.lit(1)) == 1)))
    repeated = rows.where(F.col("component").isNotNull() & first & (F.col("same") > 1))
    return alone.unionByName(repeated.dropDuplicates(["component"])).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=4).select("doc_id", "n_shingles", "component_id", "kept")
