"""Quality rules by distribution divergence.

A document's histogram over character classes and its histogram over common words are
compared with those of its language by Jensen-Shannon distance.  The language references
are made from the corpus itself: every document that passes the basic rules adds its
counts to the reference of the language whose common words it uses most.  Texts under
``LEAST_CHARS`` characters are not judged by their character classes.  Common words judge
texts of any length; the shorter a text, the further chance may take it from its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from tessera.llm.words import WHITE, Words, mix, pieces
from tessera.sources.tables import load

#: Frequent function words of each language.
COMMON_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las los no para por que se su un una y".split(),
    "fr": "au avec dans de des du elle en est et il la le les par pour que qui sur un une".split(),
}
#: Least characters for the class histogram, and words below which the permitted word distance grows.
LEAST_CHARS, STABLE_WORDS = 200, 70
#: Greatest distances (0 to 1) that a kept document may have.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.27, 0.3

_LANGUAGES = sorted(COMMON_WORDS)
_VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
_B = np.arange(256)
#: Lower-case, upper-case, other (non-ASCII) characters, digits, white space, punctuation, symbols.
_CLASSES = [(_B >= 97) & (_B <= 122), (_B >= 65) & (_B <= 90), _B >= 192, (_B >= 48) & (_B <= 57), WHITE,
            np.isin(_B, list(b".,;:!?'\"()-"))]
_CLASSES.append(~np.any(_CLASSES, axis=0) & (_B < 128))
_SYMBOLS = np.isin(_B, list(b"#*$%&|<>"))
BINS = len(_CLASSES) + len(_VOCABULARY) + 1

_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _common_words() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the vocabulary, also capitalized, their bins, and which languages use each word."""
    spelled = [*_VOCABULARY, *(w.capitalize() for w in _VOCABULARY)]
    number = [_VOCABULARY.index(w.lower()) for w in spelled]
    piece = next(pieces(pa.array([" ".join(spelled)]), WHITE))
    order = np.argsort(piece.hashes)
    used = np.array([[w in COMMON_WORDS[lang] for w in _VOCABULARY] for lang in _LANGUAGES])
    return piece.hashes[order], np.array(number)[order], used


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text that lie in runs of ``size`` words found there twice or more."""
    at, hashes = words.windows(size)
    own = mix(hashes + mix(words.text_of()[at].astype(np.uint64)))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = at[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(at) else at
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    for i in range(size):
        cover[twice + i + 1] = 1
    total = np.cumsum(cover)
    return total[words.first[1:]] - total[words.first[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: basic counts, histogram counts, and the number of its language."""
    known, bins, used = _common_words()
    base, counts = [np.zeros((0, len(_BASE)), np.int64)], [np.zeros((0, BINS), np.int64)]
    for words in pieces(texts, WHITE):
        texts_of_piece = [words.data[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
        lines = [_repeated_lines(t.tobytes()) for t in texts_of_piece]
        # Continuation bytes (128 to 191) are not characters of their own.
        occurs = np.stack([np.bincount(t, minlength=256) for t in texts_of_piece])
        base.append(np.stack([np.diff(words.first), occurs @ (~WHITE & ((_B < 128) | (_B >= 192))), occurs @ _SYMBOLS, lines,
                              _repeated_words(words)], axis=1))
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        common = np.flatnonzero(known[at] == words.hashes)
        n = words.high - words.low
        table = np.bincount(words.text_of()[common] * len(_VOCABULARY) + bins[at[common]], minlength=n * len(_VOCABULARY)).reshape(n, -1)
        counts.append(np.concatenate([occurs @ np.stack(_CLASSES, axis=1), table,
                                      (np.diff(words.first) - table.sum(axis=1))[:, None]], axis=1))
    base, counts = np.concatenate(base), np.concatenate(counts)
    return base, counts, (counts[:, len(_CLASSES):-1] @ used.T).argmax(axis=1)


def base_failures(base: np.ndarray) -> np.ndarray:
    """Too few words, or more than half of them in repeated runs of three."""
    return (base[:, 0] < 50) | (100 * base[:, 4] > 50 * base[:, 0])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, counts, language = measure(batch.column("text"))
        good = ~base_failures(base)
        for number, name in enumerate(_LANGUAGES):
            total = counts[good & (language == number)].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([name] * BINS), pa.array(np.arange(BINS)), pa.array(total)], ["language", "bin", "n"])


def language_references(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Histogram counts of each language over the whole corpus (languages in alphabetical order)."""
    rows = (docs.select(F.col(text).alias("text")).mapInArrow(_totals, "language string, bin long, n long")
            .groupBy("language", "bin").agg(F.sum("n").alias("n")).collect())
    references = np.ones((len(_LANGUAGES), BINS))
    for row in rows:
        references[_LANGUAGES.index(row["language"]), row["bin"]] += row["n"]
    return references


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between rows of counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = references / references.sum(axis=1, keepdims=True)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda x: np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1)
        return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


_VERDICT = StructType()
for _name in _BASE:
    _VERDICT = _VERDICT.add(_name, LongType())
_VERDICT = (_VERDICT.add("base_failed", BooleanType()).add("kept", BooleanType()).add("language", StringType())
            .add("class_distance", DoubleType()).add("word_distance", DoubleType()))


def _judge(references: np.ndarray) -> Callable[[Column], Column]:
    @F.arrow_udf(_VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        base, counts, language = measure(texts)
        split, own = len(_CLASSES), references[language]
        classes, common = distance(counts[:, :split], own[:, :split]), distance(counts[:, split:], own[:, split:])
        odd = (counts[:, :split].sum(axis=1) >= LEAST_CHARS) & (classes > MOST_CLASS_DISTANCE)
        odd |= common > MOST_WORD_DISTANCE * np.sqrt(np.maximum(1, STABLE_WORDS / np.maximum(base[:, 0], 1)))
        failed = base_failures(base)
        return pa.StructArray.from_arrays([*(pa.array(c) for c in base.T), pa.array(failed), pa.array(~failed & ~odd),
                                           pa.array([_LANGUAGES[i] for i in language], pa.string()), pa.array(classes), pa.array(common)], _VERDICT.names)

    return judge


def judge_quality(docs: DataFrame, text: str = "text", to: str = "quality") -> DataFrame:
    """``docs`` with struct column ``to``: basic counts, distances from the language and the verdict ``kept``.

    Null texts count as empty, and texts under 50 words always fail the basic rules.
    """
    return docs.withColumn(to, _judge(language_references(docs, text))(F.col(text)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic counts and the quality verdict of every document."""
    docs = judge_quality(load(spark, data_dir, "documents").select("doc_id", "text"), to="q")
    return docs.select("doc_id", *[f"q.{c}" for c in (*_BASE, "base_failed", "kept", "language", "class_distance", "word_distance")])
