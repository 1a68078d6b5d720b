"""Text normalization and tokenization as Column expressions.

Everything but Unicode composition runs as JVM regular expressions inside
whole-stage code generation.  Spark has no NFC function, so composition is an
Arrow UDF over the text column alone.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Zero-width and byte-order characters removed before anything else:
# U+FEFF, U+200B, U+200C, U+200D, U+2060.
INVISIBLE = "[\ufeff\u200b\u200c\u200d\u2060]"

LANGUAGES = ("en", "fr", "de", "es")


#: Texts of a batch that a task holds as Python strings at a time.
PIECE_ROWS = 256


def each_text(texts: pa.Array, found: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """``found`` of every text, as an array of ``kind``.

    A batch of long texts takes several times its size as Python strings, so only a piece of
    it is turned into them at a time.
    """
    pieces = [pa.array([found(t) for t in texts.slice(low, PIECE_ROWS).to_pylist()], kind) for low in range(0, len(texts), PIECE_ROWS)]
    return pa.concat_arrays(pieces) if pieces else pa.array([], kind)


@F.arrow_udf(StringType())
def nfc(texts: pa.Array) -> pa.Array:
    """Unicode NFC composition of each text (nulls stay null)."""
    return each_text(texts, lambda t: t if t is None else unicodedata.normalize("NFC", t), pa.string())


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text (Unicode white space)."""
    return text.isNull() | F.regexp_like(text, F.lit(r"(?U)^\s*$"))


def normalize_text(text: Column) -> Column:
    """Canonical text: no invisible or control characters, ``\\n`` line ends, NFC,
    single spaces, lines trimmed, no empty lines at either end."""
    t = F.regexp_replace(text, INVISIBLE, "")
    t = F.regexp_replace(t, "\r\n|\r|\u2028|\u2029", "\n")
    t = nfc(t)
    t = F.regexp_replace(t, r"[\p{Cc}&&[^\n\t]]", "")
    t = F.regexp_replace(t, r"[\t\p{Zs}]", " ")
    t = F.regexp_replace(t, " {2,}", " ")
    t = F.regexp_replace(t, "(?md)^ +| +$", "")
    return F.regexp_replace(t, r"\A\n+|\n+\z", "")


def lang_code(hint: Column) -> Column:
    """Free-text language hint to en, fr, de, es or 'und'."""
    base = F.split(F.lower(F.regexp_replace(hint, r"(?U)^\s+|\s+$", "")), "[-_]", 2)[0]
    return F.when(base.isin(*LANGUAGES), base).otherwise(F.lit("und"))


def match_tokens(text: Column) -> Column:
    """Tokens for n-gram matching: lower-cased, every character that is not a
    letter or digit read as a space.  Expects NFC text."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def words(text: Column) -> Column:
    """Words of normalized text: maximal runs of characters other than space and newline."""
    return F.filter(F.split(text, "[ \n]+"), lambda w: w != "")


def ws_tokens(text: Column) -> Column:
    """White-space separated tokens of raw text."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda w: w != "")


def n_ws_tokens(text: Column) -> Column:
    """Number of white-space separated tokens, counted without building an array."""
    return F.regexp_count(text, F.lit(r"(?U)\S+")).cast("long")
