"""Text normalization, statistics, quality rules, languages, licenses, redaction."""

import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tessera.functions.text import each_text, lang_code, normalize_text
from tessera.plans import corpus as C
from tessera.plans.corpus import detect_languages, exact_groups, quality_flags, remove_shared_lines

# Made-up texts with the irregularities the corpus holds.
ODD_TEXTS = [
    "\ufeffHello\r\nWorld\rLine\u2028three",
    "Cafe\u0301   au\tlait\u00a0 \n\n  next line  \n\n",
    "zero\u200bwidth\u2060joined\x07bell\x00",
    "\n\n  \n inner\n\n\nlines \n\n",
    "",
    "already clean\ntext",
]


def normalized(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r.t for r in df.select(normalize_text(F.col("text")).alias("t")).orderBy("doc_id").collect()]


def test_normalize_text_rules_and_idempotence(spark):
    once = normalized(spark, ODD_TEXTS)
    assert once[0] == "Hello\nWorld\nLine\nthree"
    assert once[1] == "Café au lait\n\nnext line"
    assert once[2] == "zerowidthjoinedbell"
    assert once[3] == "inner\n\n\nlines"
    assert once[4] == ""
    assert normalized(spark, once) == once
    for t in once:
        assert unicodedata.is_normalized("NFC", t)
        assert "\r" not in t and "\t" not in t and "  " not in t


def test_lang_codes(spark):
    hints = ["en", "EN", " en", "en-US", "de_CH", "und", None, "", "pt-BR", "Fr"]
    df = spark.createDataFrame([(h,) for h in hints], "h string")
    got = [r.c for r in df.select(lang_code(F.col("h")).alias("c")).collect()]
    assert got == ["en", "en", "en", "en", "de", "und", "und", "und", "und", "fr"]


def test_quality_rules_fire_by_name(spark):
    docs = spark.createDataFrame([
        (1, ""),
        (2, "short text here"),
        (3, "\n".join(["- item number %d with several words" % i for i in range(20)])),
        (4, " ".join(["alpha beta gamma delta"] * 30)),
    ], "doc_id long, text string")
    got = {r.doc_id: r.reasons for r in quality_flags(docs).collect()}
    assert got[1] == ["empty"]
    assert "too_short" in got[2]
    assert "bullets" in got[3]
    assert "top_2gram" in got[4]
    assert got[4] == sorted(got[4])


def test_exact_groups_and_shared_lines(spark):
    docs = spark.createDataFrame(
        [(i, f"Shared footer line\nbody {i}\n\nShared footer line") for i in range(6)] +
        [(10, "body 1"), (11, "body 1")], "doc_id long, text string")
    g = {r.doc_id: (r.dup_of, r.copies) for r in exact_groups(docs).collect()}
    assert g[11] == (10, 2) and g[10] == (10, 2) and g[3] == (3, 1)
    out = {r.doc_id: (r.text, r.removed) for r in remove_shared_lines(docs).collect()}
    assert out[2] == ("body 2\n", 2)
    assert out[10] == ("body 1", 0)


def test_language_detection(spark):
    docs = spark.createDataFrame([
        (1, "the cat and the dog of the house is in the garden"),
        (2, "le chat et le chien de la maison sont dans le jardin"),
        (3, "der Hund und die Katze sind nicht im Haus"),
        (4, "el perro y el gato de la casa están en el jardín con los niños"),
        (5, "zzz qqq"),
    ], "doc_id long, text string")
    got = {r.doc_id: r.lang for r in detect_languages(docs).collect()}
    assert got == {1: "en", 2: "fr", 3: "de", 4: "es", 5: "und"}


SQL_CASES = ["doc_version_upsert", "doc_version_history", "normalize_lang_hints", "docs_above_source_average",
             "corpus_stats_by_source_lang", "doc_length_stats", "doc_length_rank_in_source",
             "top_docs_per_source", "tag_cooccurrence", "dataset_split_and_mix", "all_text_union"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_corpus_jobs_match_duckdb(spark, sf001, duck, name):
    assert_matches_sql(getattr(C, name)(spark, sf001), duck, getattr(C, name.upper() + "_SQL"))


def test_clean_filter_keeps_its_own_output(spark, sf001):
    out = C.corpus_clean_and_filter(spark, sf001)
    kept = out.where("keep").select("doc_id", "source", F.lit(None).cast("string").alias("lang_hint"), "text")
    again = C.clean_and_filter(kept)
    assert again.where(~F.col("keep")).count() == 0


def test_texts_of_a_batch_are_taken_in_pieces():
    """Only a piece of a batch is held as Python strings; order and nulls stay."""
    class Batch:
        """Counts the texts that are asked for at once."""
        texts, most = pa.array([None if i % 7 == 0 else f"t{i}" for i in range(1_000)]), 0

        def __len__(self):
            return len(self.texts)

        def slice(self, low, rows):
            self.most = max(self.most, rows)
            return self.texts.slice(low, rows)

    batch = Batch()
    assert each_text(batch, lambda t: t and t.upper(), pa.string()).to_pylist() == [None if i % 7 == 0 else f"T{i}" for i in range(1_000)]
    assert batch.most <= 256 and each_text(pa.array([], pa.string()), len, pa.int64()).to_pylist() == []
